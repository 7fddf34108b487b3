"""Named queries on the taxonomy and its coverage."""

from pyspark.sql import DataFrame, SparkSession

from snapgraph.jobs import load
from snapgraph.operators import taxonomy
from snapgraph.plans import inputs
from snapgraph.sources.scratch import new_scratch_path
from snapgraph.sources.sinks import write_json
from snapgraph.sources.tables import read_table

_FIELD_COLUMNS = ("row_no", "id", "science_fields")


def taxonomy_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the hand-edited taxonomy into a lookup table from science field to category."""
    return load.load_taxonomy(
        spark, inputs.taxonomy(spark, folder), new_scratch_path(spark)
    ).table


def enrich_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each partnership with its fields' categories and flag those with unmapped fields."""
    export = read_table(spark, folder, inputs.CURRENT).select(*_FIELD_COLUMNS)
    taxonomy_df = inputs.taxonomy(spark, folder)
    enriched = load.enrich_export(
        spark, export, taxonomy_df, new_scratch_path(spark)
    ).table
    return enriched.select("row_no", "id", "categories", "uncategorized")


def unmapped_fields(spark: SparkSession, folder: str) -> DataFrame:
    """List the science fields that are in use but missing from the taxonomy."""
    registry = inputs.registry(spark, folder, _FIELD_COLUMNS)
    return taxonomy.find_unmapped_fields(registry, inputs.taxonomy(spark, folder))


def misspelt_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmapped fields that are spelling variants of a taxonomy field."""
    registry = inputs.registry(spark, folder, _FIELD_COLUMNS)
    return taxonomy.suggest_field_corrections(registry, inputs.taxonomy(spark, folder))


def taxonomy_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """List the partnerships whose categories would change under the draft taxonomy."""
    registry = inputs.registry(spark, folder, _FIELD_COLUMNS)
    draft = read_table(spark, folder, "taxonomy_draft")
    return taxonomy.revision_impact(registry, inputs.taxonomy(spark, folder), draft)
