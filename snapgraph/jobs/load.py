"""Load exports and taxonomies into the typed tables that the reports read."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from snapgraph.jobs.outcome import JobResult, finish_job
from snapgraph.operators.registry import PLAIN_COLUMNS, load_registry
from snapgraph.operators.taxonomy import enrich, entries, flag_uncategorized, lookup
from snapgraph.sources.exports import Source, read_export, read_taxonomy
from snapgraph.sources.files import Location
from snapgraph.sources.sinks import write_table_with_metrics, write_table


def load_export(
    spark: SparkSession,
    export: Source,
    output: Location,
    headers: Mapping[str, str] | None = None,
    *,
    python_lists: bool = False,
) -> JobResult:
    """Normalize an export, given as a CSV path or a DataFrame, and write it to ``registry``.

    See :func:`snapgraph.read_export` for the options.
    """
    normalized_df = load_registry(
        read_export(spark, export, headers, python_lists=python_lists)
    )
    registry, metrics = write_table_with_metrics(normalized_df, output, "registry")
    n_columns = len(set(registry.columns) - {"row_no", PLAIN_COLUMNS})
    return finish_job("load", registry, **metrics, n_columns=n_columns)


def load_taxonomy(spark: SparkSession, taxonomy: Source, output: Location) -> JobResult:
    """Write ``taxonomy_lookup``. Rows with a missing level go to ``taxonomy_dropped``."""
    taxonomy_df = read_taxonomy(spark, taxonomy)
    lookup_df = write_table(lookup(taxonomy_df), output, "taxonomy_lookup")
    incomplete_df = taxonomy_df.join(entries(taxonomy_df), "line_no", "left_anti")
    _, dropped_metrics = write_table_with_metrics(
        incomplete_df, output, "taxonomy_dropped"
    )
    return finish_job("taxonomy", lookup_df, n_lines_dropped=dropped_metrics["n_rows"])


def enrich_export(
    spark: SparkSession, export: Source, taxonomy: Source, output: Location
) -> JobResult:
    """Enrich the registry with science categories and write it to ``enriched``."""
    registry = enrich(
        load_registry(read_export(spark, export)), read_taxonomy(spark, taxonomy)
    )
    flagged_df = flag_uncategorized(registry)
    uncategorized_count = F.count_if("uncategorized")
    enriched_df, metrics = write_table_with_metrics(
        flagged_df, output, "enriched", n_uncategorized=uncategorized_count
    )
    return finish_job("enrich", enriched_df, **metrics)
