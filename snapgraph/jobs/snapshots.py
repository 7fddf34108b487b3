"""Store exports bucketed and sorted by ID, so that any two can be compared without a shuffle.

An export is shuffled once, on write. This pays off when it is compared repeatedly: with the next
upload, with its own corrections after a collision, or with last year's export.

Spark reads bucketing metadata from the catalog, so each snapshot is registered as an external table
in the session catalog when it is read. No persistent metastore is required.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.functions.text import quote_text
from snapgraph.jobs.outcome import JobResult, finish_job
from snapgraph.operators import diff
from snapgraph.operators.frames import observe_metrics, create_local_df
from snapgraph.sources import files
from snapgraph.sources.exports import Source, read_export
from snapgraph.sources.files import Location
from snapgraph.sources.sinks import (
    list_complete_versions,
    next_version_path,
    read_result,
    write_table,
)

N_BUCKETS = 64

_METADATA_SCHEMA = "version string, n_buckets int, columns string"


def store_snapshot(
    spark: SparkSession,
    export: Source,
    store: Location,
    name: str,
    n_buckets: int = N_BUCKETS,
) -> JobResult:
    """Store an export's records as a named snapshot, replacing any snapshot with the same name.

    Each bucket is one file, and one task in a comparison. Use the same ``n_buckets`` for all
    snapshots in a store: mismatched counts still give correct results, but one side is shuffled.
    """
    snapshot_dir = files.join(store, name)
    path = next_version_path(spark, snapshot_dir, "records")
    records_df = diff.tracked_records(read_export(spark, export)).repartition(
        n_buckets, "id"
    )
    observed_df, observation = observe_metrics(records_df, n_records=F.count("*"))
    writer = observed_df.write.format("parquet").bucketBy(n_buckets, "id").sortBy("id")
    writer.option("path", files.qualify_path(spark, path)).saveAsTable(
        _table_name(spark, path)
    )

    metadata = {"version": path.rpartition("/")[2], "n_buckets": n_buckets}
    metadata["columns"] = ", ".join(
        f"{column} {dtype}" for column, dtype in records_df.dtypes
    )
    write_table(
        create_local_df(spark, [metadata], _METADATA_SCHEMA), snapshot_dir, "layout"
    )
    return finish_job(
        "snapshot",
        read_snapshot(spark, store, name),
        **observation.get,
        n_buckets=n_buckets,
    )


def read_snapshot(spark: SparkSession, store: Location, name: str) -> DataFrame:
    """Read a stored snapshot: ``id``, the tracked columns as strings, and ``n_rows`` per ID."""
    snapshot_dir = files.join(store, name)
    if not list_complete_versions(spark, files.join(snapshot_dir, "layout")):
        raise FileNotFoundError(f"'{store}' has no snapshot '{name}'")
    metadata = read_result(spark, snapshot_dir, "layout").first()
    path = files.join(snapshot_dir, "records", metadata.version)
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {_table_name(spark, path)} ({metadata.columns}) USING parquet
        CLUSTERED BY (id) SORTED BY (id) INTO {metadata.n_buckets} BUCKETS
        LOCATION {quote_text(files.qualify_path(spark, path))}""")
    return spark.table(_table_name(spark, path))


def compare_snapshots(
    spark: SparkSession, store: Location, old: str, new: str
) -> DataFrame:
    """Compare two stored snapshots, with the same output as :func:`snapgraph.compare`."""
    return diff.compare_records(
        read_snapshot(spark, store, old), read_snapshot(spark, store, new)
    )


def _table_name(spark: SparkSession, path: str) -> str:
    return f"snapgraph_snapshot_{sha256(files.qualify_path(spark, path).encode()).hexdigest()[:32]}"
