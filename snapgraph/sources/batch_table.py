"""A merge-on-read Parquet table that jobs update in atomic, numbered batches.

Each batch is a folder and is committed once Spark writes its ``_SUCCESS`` marker. The cost of an
update therefore scales with the update rather than the table, an interrupted job leaves the table
unchanged, and rewriting a batch is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapgraph.sources import files
from snapgraph.sources.sinks import list_complete_versions, write_table

MergeFunction = Callable[[DataFrame], DataFrame]

_BATCH_NO = "_batch_no"
_FULL, _UPDATE = "full", "update"


def merge_latest_by_key(
    key_columns: Sequence[str], version_columns: Sequence[str] = ()
) -> MergeFunction:
    """Return a merge function that keeps each key's latest rows by version, then batch number."""

    def merge(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key_columns).orderBy(
            *map(F.desc, [*version_columns, _BATCH_NO])
        )
        return (
            df.withColumn("_age", F.rank().over(window)).filter("_age = 1").drop("_age")
        )

    return merge


@dataclass(frozen=True)
class BatchTable:
    """A table stored as its latest full snapshot plus the updates written since.

    ``merge`` combines rows from multiple batches and must preserve the schema; without it the
    table is append-only. Rows within a single batch must already be merged. After
    ``compact_after`` updates the table is compacted into a new snapshot, and older folders are no
    longer read.
    """

    spark: SparkSession
    path: str
    merge: MergeFunction | None = None
    compact_after: int = 32

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or None if the table was never written."""
        return max(self._current(), default=None)

    def exists(self) -> bool:
        """Return whether the table has a committed batch."""
        return self.last_batch() is not None

    def read(self, last_batch_no: int | None = None) -> DataFrame:
        """Read the table's current rows. Passing ``last_batch_no`` avoids listing all batches."""
        folders = self._current(last_batch_no).values()
        if not folders:
            raise FileNotFoundError(f"No table has been written to '{self.path}'")
        df = self.spark.read.parquet(*folders)
        if self.merge and len(folders) > 1:
            df = self.merge(df)
        return df.drop(_BATCH_NO)

    def update(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Atomically merge ``df`` into the table. ``batch_no`` defaults to the next batch number."""
        batch_no = self._write(df, _UPDATE, batch_no)
        if len(self._current(batch_no)) > self.compact_after:
            self._write(self.read(batch_no), _FULL, batch_no)

    def replace(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Overwrite the table with ``df``. Readers see the old rows until the write commits."""
        self._write(df, _FULL, batch_no)

    def _write(self, df: DataFrame, batch_type: str, batch_no: int | None) -> int:
        if batch_no is None:
            last_batch_no = self.last_batch()
            batch_no = 0 if last_batch_no is None else last_batch_no + 1
        batch_df = df.withColumn(_BATCH_NO, F.lit(batch_no).cast("bigint"))
        write_table(batch_df, self.path, f"{batch_type}_{batch_no}")
        return batch_no

    def _current(self, last_batch_no: int | None = None) -> dict[int, str]:
        """Return the committed folders that make up the table, keyed by batch number.

        Given ``last_batch_no``, this scans backwards to the latest full snapshot, so listing cost
        does not grow with the table's history. It falls back to listing all batches only if there
        is a gap in the batch numbers.
        """
        update_folders = {}
        for batch_no in (
            self._begun() if last_batch_no is None else count(last_batch_no, -1)
        ):
            if snapshot_folder := self._folder(_FULL, batch_no):
                return {batch_no: snapshot_folder, **update_folders}
            if update_folder := self._folder(_UPDATE, batch_no):
                update_folders[batch_no] = update_folder
            elif last_batch_no is not None:
                return self._current()
        return update_folders

    def _folder(self, batch_type: str, batch_no: int) -> str | None:
        committed_versions = list_complete_versions(
            self.spark, files.join(self.path, f"{batch_type}_{batch_no}")
        )
        return max(committed_versions, default=None)

    def _begun(self) -> list[int]:
        """Return all batch numbers, committed or not, in descending order."""
        folders = files.glob(
            self.spark, files.join(self.path, f"{{{_FULL},{_UPDATE}}}_*")
        )
        return sorted(
            {int(folder.rpartition("_")[2]) for folder in folders}, reverse=True
        )
