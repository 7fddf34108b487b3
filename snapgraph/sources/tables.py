"""Read the tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapgraph.columns import TRACKED_COLUMNS
from snapgraph.sources import files
from snapgraph.sources.files import Location

_HISTORY_COLUMNS = ("id", *TRACKED_COLUMNS, "modified", "modified_by")
_TAXONOMY_SCHEMA = "line_no bigint, category string, field string"

# Exports are not listed: their columns vary, so their schemas are inferred from the files.
SCHEMAS = {
    "partnership_history": "upload_id bigint, row_no bigint, "
    + ", ".join(f"{column} string" for column in _HISTORY_COLUMNS),
    "uploads": "upload_id bigint, uploaded_at timestamp_ntz, commit_sha string, uploaded_by string",
    "taxonomy": _TAXONOMY_SCHEMA,
    "taxonomy_draft": _TAXONOMY_SCHEMA,
    "upload_files": "file_id bigint, list_name string, uploaded_at timestamp_ntz, "
    "file_name string, csv_text string",
    "diff_documents": "doc_id bigint, list_name string, commit_sha string, "
    "created_at timestamp_ntz, diff_json string",
    "contact_searches": "search_id bigint, search_text string",
}


def table_path(folder: Location, table: str) -> str:
    """Return the path of a table in a data folder."""
    return files.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: Location, table: str) -> DataFrame:
    """Read a table from a data folder, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, table))


def read_export_columns(
    spark: SparkSession, folder: Location, export: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of an export in a data folder. Missing columns are read as null."""
    schema = ", ".join(
        f"{name} {'bigint' if name == 'row_no' else 'string'}" for name in columns
    )
    return spark.read.schema(schema).parquet(table_path(folder, export))


def read_stream(
    spark: SparkSession, path: Location, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path``, with the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_folder(spark, path):
        return reader.parquet(str(path))
    # The file source accepts only folders and globs, so a single file is passed as a glob.
    folder, separator, name = str(path).rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{name}}}")
