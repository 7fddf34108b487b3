"""Write and read versioned results.

Each write goes to a new version folder, ``<output>/<name>/v<N>``, and supersedes the previous
version once Spark marks it complete. Readers therefore never see a partial result, and nothing is
ever deleted. Concurrent writers to the same result are not supported.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from snapgraph.operators.frames import observe_metrics
from snapgraph.sources import files
from snapgraph.sources.files import Location

# RFC 4180 quoting. By default Spark escapes with a backslash and trims whitespace on write.
CSV_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_VERSION_DIGITS = 6
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


def list_complete_versions(spark: SparkSession, pattern: Location) -> list[str]:
    """List the complete versions of the results that match a path or glob, oldest first."""
    markers = files.glob(spark, files.join(pattern, _VERSION_GLOB, "_SUCCESS"))
    return sorted(marker.removesuffix("/_SUCCESS") for marker in markers)


def resolve_current_version(spark: SparkSession, path: Location) -> str:
    """Return the latest complete version under ``path``, or ``path`` itself if there is none."""
    return max(list_complete_versions(spark, path), default=str(path))


def next_version_path(spark: SparkSession, folder: Location, name: str) -> str:
    """Return the path of a result's next version, numbered after any incomplete versions too."""
    existing_versions = files.glob(spark, files.join(folder, name, _VERSION_GLOB))
    next_version = (
        max((int(path[-_VERSION_DIGITS:]) for path in existing_versions), default=0) + 1
    )
    return files.join(folder, name, f"v{next_version:0{_VERSION_DIGITS}}")


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits the ``_SUCCESS`` marker even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_table(df: DataFrame, folder: Location, name: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    path = next_version_path(df.sparkSession, folder, name)
    _create_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_with_metrics(
    df: DataFrame, folder: Location, name: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`write_table`, but also return ``n_rows`` and ``metrics``, observed on write."""
    observed_df, observation = observe_metrics(df, n_rows=F.count("*"), **metrics)
    return write_table(observed_df, folder, name), observation.get


def read_result(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    """Read the current version of a job's output table."""
    return spark.read.parquet(resolve_current_version(spark, files.join(folder, name)))


def write_json(df: DataFrame, folder: Location, name: str) -> str:
    """Write JSON Lines and return the path. Part files preserve the row order of ``df``."""
    path = next_version_path(df.sparkSession, folder, name)
    _create_writer(df).json(path, ignoreNullFields=False)
    return path


def write_csv(df: DataFrame, folder: Location, name: str) -> str:
    """Write CSV part files, each with a header, and return the path."""
    path = next_version_path(df.sparkSession, folder, name)
    _create_writer(df).options(header="true", **CSV_OPTIONS).csv(path)
    return path


def write_by_upload(df: DataFrame, folder: Location, name: str) -> DataFrame:
    """Write ``df`` partitioned by upload, superseding only those uploads, and read it back."""
    path = next_version_path(df.sparkSession, folder, name)
    _create_writer(df.withColumn("upload", F.col("upload_id"))).partitionBy(
        "upload"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).drop("upload")


def read_by_upload(
    spark: SparkSession,
    folder: Location,
    name: str,
    only: Collection[int] | None = None,
) -> DataFrame | None:
    """Read the latest partition of each upload, or of those in ``only``; None if there are none."""
    complete_versions = set(list_complete_versions(spark, files.join(folder, name)))
    latest_partitions = {}
    for path in sorted(
        files.glob(spark, files.join(folder, name, _VERSION_GLOB, "upload=*"))
    ):
        version, _, upload_id = path.rpartition("/upload=")
        if version in complete_versions and (only is None or int(upload_id) in only):
            latest_partitions[version.rpartition("/")[0], upload_id] = path
    return (
        spark.read.parquet(*latest_partitions.values()) if latest_partitions else None
    )
