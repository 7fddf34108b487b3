"""Utilities for shipping code to executors and checkpointing results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.sources.scratch import materialize

_PACKAGE_ROOT = Path(__file__).resolve().parents[2]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active writes, and the config value before the first one started.
_active_writes: Counter[SparkSession] = Counter()
_original_cleanup_conf: dict[SparkSession, str] = {}
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by the executors' Python workers, even if not installed there."""
    if (
        _PACKAGE_ROOT.is_dir()
    ):  # Otherwise it was submitted as an archive, which Spark ships itself
        _add_archive(spark.sparkContext)


@cache
def _add_archive(sc: SparkContext) -> None:
    path = Path(
        SparkFiles.getRootDirectory(),
        "outgoing",
        f"{_PACKAGE_ROOT.name}-{uuid4().hex}.zip",
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    with ZipFile(path, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_ROOT.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_ROOT.parent))
    sc.addPyFile(str(path))


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and delete its upstream shuffle files.

    These files can be as large as the corpus, and Spark would otherwise keep them until its next
    garbage collection.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the config when the last concurrent write finishes."""
    with _lock:
        _original_cleanup_conf.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _original_cleanup_conf.pop(spark))


def checkpoint_with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row ID column and checkpoint ``df`` so that the IDs stay stable."""
    return checkpoint_and_cleanup(
        df.withColumn(id_col, F.monotonically_increasing_id())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
