"""Deduplicate a stream by permanently tracking delivered lines, using one bit per line.

An upload's row numbers are stored as bitmaps of 32,768 bits each. A batch reads only the bitmaps
of the uploads it contains, and writes only the bits it sets. Keys that are not dense integers are
deduplicated in the state store instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.timeline import collect_upload_ids
from snapgraph.sources.upload_table import UploadTable

# Broadcast threshold. Each bitmap takes 4 KB in memory, however well it compresses on disk.
MAX_BROADCAST_BITMAPS = 1 << 14


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, emitting each key in the first batch that contains it.

    A streaming ``dropDuplicates`` does no partial aggregation before its shuffle. To limit skew,
    rows are first salted with their input partition ID and deduplicated per salt, so only one row
    per key and salt reaches the final deduplication.
    """
    salted_df = stream.withColumn("_salt", F.spark_partition_id())
    return (
        salted_df.dropDuplicates([*key, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key))
    )


@dataclass(frozen=True)
class DeliveryLog:
    """A log of the lines first delivered in each batch, keyed by ``upload_id`` and ``row_no``."""

    bitmaps: UploadTable
    max_broadcast: int = MAX_BROADCAST_BITMAPS

    def unseen(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Return the distinct lines not seen in earlier batches. A retry gets the same lines."""
        lines = batch.distinct()
        stored_bitmaps = self.bitmaps.read(
            only=collect_upload_ids(batch), before=batch_no
        )
        if stored_bitmaps is None:
            return lines
        merged_bitmaps = stored_bitmaps.groupBy("upload_id", "bucket").agg(
            F.bitmap_or_agg("bitmap")
        )
        join_strategy = (
            "broadcast" if stored_bitmaps.count() <= self.max_broadcast else "merge"
        )
        delivered_bitmaps = merged_bitmaps.toDF(
            "_upload_id", "_bucket", "_bitmap"
        ).hint(join_strategy)

        bit_position = F.bitmap_bit_position("row_no").cast("int")
        byte = F.substring("_bitmap", F.shiftright(bit_position, 3) + 1, F.lit(1))
        was_delivered = (
            (F.col("upload_id") == F.col("_upload_id"))
            & (F.bitmap_bucket_number("row_no") == F.col("_bucket"))
            & (F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit_position % 8) == 1)
        )
        return lines.join(delivered_bitmaps, was_delivered, "left_anti")

    def record(self, lines: DataFrame, batch_no: int) -> None:
        """Mark ``lines`` as delivered in the given batch."""
        buckets = lines.groupBy(
            "upload_id", F.bitmap_bucket_number("row_no").alias("bucket")
        )
        bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("row_no"))
        self.bitmaps.write(buckets.agg(bitmap.alias("bitmap")), batch_no)
