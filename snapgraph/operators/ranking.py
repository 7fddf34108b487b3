"""Distributed row numbering and top-k that avoid sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.functions.literals import collection_literal
from snapgraph.sources.scratch import materialize

# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    start: int = 1,
    group_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add consecutive row numbers, either globally or ``within`` groups of any size.

    Rows are range-partitioned evenly, so a large group spans many tasks. A row's number is its
    position within its partition plus the group's row count in preceding partitions. ``order_by``
    should have no ties, and group keys must not be null. ``group_sums`` adds per-group sums
    without an extra shuffle.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).select(
            "*",
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("_place"),
        )
    )
    if within:
        offset_df = sorted_df.join(
            _group_offsets(sorted_df, within, group_sums or {}), [*within, "_slice"]
        )
    elif group_sums:
        raise ValueError("group_sums needs the groups to be named by 'within'")
    else:
        offset_df = sorted_df.withColumn("_offset", _slice_offset(sorted_df))
    numbered_df = offset_df.withColumn(
        output_col, F.col("_offset") + F.col("_place") + start
    )
    return numbered_df.drop("_slice", "_place", "_offset")


def _slice_offset(sorted_df: DataFrame) -> Column:
    """Return the row count of all preceding partitions. Collects only one count per partition."""
    row_counts = dict(sorted_df.groupBy("_slice").count().collect())
    ordered_counts = (
        row_counts.get(partition_id, 0)
        for partition_id in range(max(row_counts, default=0))
    )
    return F.get(
        collection_literal(
            list(accumulate(ordered_counts, initial=0)), "array<bigint>"
        ),
        "_slice",
    )


def _group_offsets(
    sorted_df: DataFrame, within: Sequence[str], group_sums: Mapping[str, Column]
) -> DataFrame:
    """Compute an offset per group and partition. Each window holds at most one row per partition."""
    partition_stats_df = sorted_df.groupBy(*within, "_slice").agg(
        F.count("*").alias("_size"),
        F.min("_place").alias("_first"),
        *(F.sum(value).alias(name) for name, value in group_sums.items()),
    )
    group_window = Window.partitionBy(*within)
    preceding_rows = F.sum("_size").over(group_window.orderBy("_slice")) - F.col(
        "_size"
    )
    return partition_stats_df.select(
        *within,
        "_slice",
        (preceding_rows - F.col("_first")).alias("_offset"),
        *(F.sum(name).over(group_window).alias(name) for name in group_sums),
    )


def collect_in_chunks(
    df: DataFrame, keys: Sequence[str], item_col: str, size: int = 10_000
) -> DataFrame:
    """Collect each key's sorted values into rows of ``chunk_no`` and up to ``size`` ``items``.

    A hot key is sorted across many tasks, and row size stays bounded.
    """
    numbered_df = with_row_numbers(
        df.select(*keys, item_col), "place", [item_col], within=keys, start=0
    )
    return numbered_df.groupBy(*keys, F.expr(f"place DIV {size} AS chunk_no")).agg(
        F.sort_array(F.collect_list(item_col)).alias("items")
    )


def concat_chunks(only: Column | None = None) -> Column:
    """Return an aggregate concatenating :func:`collect_in_chunks` rows, filtered by ``only`` if set."""
    chunk = F.struct("chunk_no", "items")
    chunks = F.collect_list(chunk if only is None else F.when(only, chunk))
    return F.flatten(F.sort_array(chunks)["items"])


def top_k(df: DataFrame, score_col: str, tie_break_col: str, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring rows with a 1-based ``rank``. Each task emits at most k rows."""
    top_df = df.orderBy(F.desc(score_col), tie_break_col).limit(k)
    entry = F.struct(
        -F.col(score_col), tie_break_col, F.struct(*df.columns).alias("row")
    )
    collected_df = top_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return collected_df.select(F.posexplode("entries.row")).select(
        (F.col("pos") + 1).alias("rank"), "col.*"
    )
