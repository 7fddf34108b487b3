"""Read diff documents: JSON objects of new IDs, removed IDs, changed rows and warnings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.operators.frames import with_pushdown_barrier
from snapgraph.sources import files
from snapgraph.sources.files import Location
from snapgraph.sources.sinks import resolve_current_version

SECTIONS = ("new_ids", "removed_ids", "changed_rows", "warnings")

_SCHEMA_TEMPLATE = """struct<
    new_ids: array<{id}>,
    removed_ids: array<{id}>,
    changed_rows: array<struct<
        id: {id}, changes: array<struct<field: {text}, old: {text}, new: {text}>>>>,
    warnings: array<struct<kind: {text}, id: {id}, message: {text}>>>"""

DOCUMENT_SCHEMA = _SCHEMA_TEMPLATE.format(id="bigint", text="string")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _parse_envelope(json_col: str) -> Column:
    """Parse a JSON document into a form that allows strict schema validation.

    The JSON reader coerces between numbers and strings, so leaf values are read as variants, which
    preserve their type. It also ignores trailing content after the first value, so the text is
    wrapped in an envelope whose last key is parsed only if there is no trailing content.
    """
    wrapped_json = F.concat(
        F.lit('{"documents": ['), json_col, F.lit('], "complete": true}')
    )
    variant_schema = _SCHEMA_TEMPLATE.format(id="variant", text="variant")
    envelope_schema = (
        f"documents array<{variant_schema}>, complete boolean, unreadable string"
    )
    return F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_valid_document(envelope_col: str) -> Column:
    def is_id(value: str) -> str:
        return (
            f"schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL[(](1?[0-8]|9),0[)])$'"
        )

    def are_strings(*values: str) -> str:
        return " AND ".join(
            f"schema_of_variant({value}) = 'STRING'" for value in values
        )

    changes_are_strings = (
        f"forall(e.changes, c -> {are_strings('c.field', 'c.old', 'c.new')})"
    )
    element_checks = {
        "new_ids": is_id("e"),
        "removed_ids": is_id("e"),
        "changed_rows": f"{is_id('e.id')} AND {changes_are_strings}",
        "warnings": f"{is_id('e.id')} AND {are_strings('e.kind', 'e.message')}",
    }
    document = f"get({envelope_col}.documents, 0)"
    checks = [
        f"{envelope_col}.unreadable IS NULL AND {envelope_col}.complete",
        f"size({envelope_col}.documents) = 1 AND {document} IS NOT NULL",
        *(
            f"({document}.{section} IS NULL OR forall({document}.{section}, e -> {check}))"
            for section, check in element_checks.items()
        ),
    ]
    return F.expr(" AND ".join(checks))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse ``diff_json`` into ``state`` and the four sections. Bad input never fails the job.

    The state is ``absent``, ``invalid`` or ``ok``. Sections are null unless the state is ``ok``; in
    a valid document, a missing section defaults to an empty array.
    """
    typed_document = F.get("envelope.documents", 0).cast(DOCUMENT_SCHEMA)
    is_valid = F.col("document").isNotNull()
    state = (
        F.when(is_valid, "ok")
        .when(F.col("diff_json").isNull(), "absent")
        .otherwise("invalid")
    )
    return (
        documents.withColumn("envelope", _parse_envelope("diff_json"))
        .withColumn(
            "document",
            with_pushdown_barrier(
                F.when(_is_valid_document("envelope"), typed_document)
            ),
        )
        .select(
            *documents.columns,
            state.alias("state"),
            *(
                F.when(is_valid, F.coalesce(f"document.{section}", F.array())).alias(
                    section
                )
                for section in SECTIONS
            ),
        )
    )


def get_rejected_documents(parsed_df: DataFrame) -> DataFrame:
    """Return absent and invalid documents, with their raw text and state, for quarantining."""
    return parsed_df.filter(F.col("state") != "ok").drop(*SECTIONS)


def read_diff(spark: SparkSession, path: Location) -> DataFrame:
    """Read ``diff_json`` from a single JSON file or a folder of JSON Lines files."""
    if files.is_folder(spark, path):
        return spark.read.text(resolve_current_version(spark, path)).toDF("diff_json")
    return spark.read.text(str(path), wholetext=True).toDF("diff_json")
