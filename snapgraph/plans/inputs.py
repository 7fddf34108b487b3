"""Input readers shared by the named queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapgraph.operators.registry import load_registry
from snapgraph.sources.tables import read_export_columns, read_table

CURRENT = "partnerships"
PREVIOUS = "partnerships_prev"


def registry(
    spark: SparkSession, folder: str, columns: Sequence[str], table_name: str = CURRENT
) -> DataFrame:
    """Read and parse the given columns of the incoming or previous export."""
    return load_registry(read_export_columns(spark, folder, table_name, columns))


def load_registry_pair(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Read and parse the given columns of both the previous and incoming exports."""
    return registry(spark, folder, columns, PREVIOUS), registry(spark, folder, columns)


def read_export_pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the previous and incoming exports as raw text."""
    return read_table(spark, folder, PREVIOUS), read_table(spark, folder, CURRENT)


def taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw taxonomy table."""
    return read_table(spark, folder, "taxonomy")


def history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the lines of all historical exports and the upload log."""
    return read_table(spark, folder, "partnership_history"), read_table(
        spark, folder, "uploads"
    )
