"""Start streaming queries with the configuration shared by all streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapgraph.sources import files
from snapgraph.sources.files import Location

# State keys are never evicted, so use RocksDB to keep them on disk and off the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def checkpoint_path(store: Location, name: str) -> str:
    """Return the checkpoint location of the named stream. Several streams can share a store."""
    return files.join(store, "progress", name)


def start(
    name: str,
    stream: DataFrame,
    store: Location,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that calls ``apply_batch``, which must be idempotent."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    with _apply_state_store_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint_path(store, name)).start()


@contextmanager
def cached(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch so that writing it to several tables does not recompute it."""
    try:
        yield batch_df.persist()
    finally:
        batch_df.unpersist()
