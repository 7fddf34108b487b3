"""Materialize intermediate tables in the cluster's shared checkpoint folder.

The tables survive executor loss, so it never restarts an iterative job or renumbers rows. They
also give Spark accurate size statistics for choosing join strategies.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from snapgraph.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, files.TemporaryFolder] = {}
_materialized_tables: WeakKeyDictionary[
    DataFrame, tuple[files.TemporaryFolder, str]
] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to its warehouse folder.

    Spark's default warehouse is on the driver's local disk. On a cluster, each executor would write
    to that path on its own machine, so a local warehouse raises ``ValueError`` there.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not context.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach; "
            f"the warehouse '{warehouse}' is on one machine"
        )
    return warehouse


def _get_application_folder(spark: SparkSession) -> files.TemporaryFolder:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        _application_folders[shared_folder] = files.TemporaryFolder(
            spark, shared_folder
        )
    return _application_folders[shared_folder]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path. Its contents are deleted when the application exits."""
    return files.join(_get_application_folder(spark).path, uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back."""
    spark = df.sparkSession
    folder = _get_application_folder(spark)
    name = uuid4().hex
    path = files.join(folder.path, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _materialized_tables[table] = folder, name
    return table


def materialize_bucketed(
    df: DataFrame, key: str, n_buckets: int, gathered: bool = False
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so joins and aggregations on ``key`` avoid a shuffle.

    Each bucket is read by one task. ``n_buckets`` is capped at the session's maximum. Set
    ``gathered`` if ``df`` is already partitioned by ``key``, to write it without repartitioning.
    """
    spark = df.sparkSession
    folder = _get_application_folder(spark)
    name = f"scratch_{uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    partitioned_df = df if gathered else df.repartition(n_buckets, key)
    writer = partitioned_df.write.bucketBy(n_buckets, key)
    writer.saveAsTable(name, "parquet", path=files.join(folder.path, name))
    table = spark.table(name)
    # The plan retains the bucket spec, so the catalog entry can be dropped. The table is external,
    # so its files are kept.
    spark.sql(f"DROP TABLE {name}")
    _materialized_tables[table] = folder, name
    return table


def release(*tables: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed; ignore other DataFrames."""
    for table in tables:
        if table in _materialized_tables:
            folder, name = _materialized_tables.pop(table)
            folder.remove(name)


@contextmanager
def on_demand(build: Callable[[], DataFrame]) -> Iterator[Callable[[], DataFrame]]:
    """Yield a thread-safe getter that lazily materializes a table, and release the table on exit.

    Concurrent callers block until it is materialized. If that fails, the next caller retries.
    """
    lock, cache = Lock(), []

    def get_or_materialize() -> DataFrame:
        with lock:
            if not cache:
                cache.append(materialize(build()))
        return cache[0]

    try:
        yield get_or_materialize
    finally:
        release(*cache)
