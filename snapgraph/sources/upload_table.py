"""A Parquet table that a stream writes by micro-batch and reads by upload.

The table is partitioned by upload first, ``rows/upload=<ID>/write=<batch>-<attempt>``, so reading
one upload never lists the files of others, however long the stream has run. A write is committed
by a marker in ``batches/<batch>/<attempt>``, and a retried batch supersedes its earlier attempts.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.sources import files
from snapgraph.sources.sinks import next_version_path

_WRITE_PATH_PATTERN = re.compile(r"/upload=(-?\d+)/write=(\d+)-(v\d+)\Z")


@dataclass(frozen=True)
class UploadTable:
    """A table partitioned by ``upload_id``.

    A batch appends to an upload's rows, or overwrites them if ``replaces`` is set.
    """

    spark: SparkSession
    path: str
    replaces: bool = False

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Write a batch atomically."""
        marker_folder = next_version_path(
            self.spark, files.join(self.path, "batches"), str(batch_no)
        )
        files.touch(self.spark, files.join(marker_folder, "_STARTED"))
        attempt = marker_folder.rpartition("/")[2]
        partition_columns = {
            "upload": F.col("upload_id"),
            "write": F.lit(f"{batch_no}-{attempt}"),
        }
        writer = (
            rows.withColumns(partition_columns)
            .write.mode("append")
            .partitionBy(*partition_columns)
        )
        writer.parquet(files.join(self.path, "rows"))
        files.touch(self.spark, files.join(marker_folder, "_SUCCESS"))

    def read(
        self, only: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame | None:
        """Read the committed rows, or return None if there are none.

        ``only`` filters by upload ID, and ``before`` excludes that batch and all later ones.
        """
        writes = [
            (int(match[2]), match[3], match[1], folder)
            for upload in (["*"] if only is None else only)
            for folder in files.glob(
                self.spark, f"{self.path}/rows/upload={upload}/write=*"
            )
            if (match := _WRITE_PATH_PATTERN.search(folder))
        ]
        latest_partitions = {}
        for batch_no, attempt, upload, folder in sorted(writes, reverse=True):
            key = upload if self.replaces else (upload, batch_no)
            if key not in latest_partitions and (before is None or batch_no < before):
                if files.exists(
                    self.spark, f"{self.path}/batches/{batch_no}/{attempt}/_SUCCESS"
                ):
                    latest_partitions[key] = folder
        return (
            self.spark.read.parquet(*latest_partitions.values())
            if latest_partitions
            else None
        )
