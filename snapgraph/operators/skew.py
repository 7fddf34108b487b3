"""Skew-resistant joins and group aggregates for data with hot keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.sources.scratch import materialize

# Maximum number of shards per key.
MAX_SHARDS = 4096

_SALTS_PER_PARTITION = 8

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, AggregateSpec],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group aggregates to every row, like a window, without moving a whole group to one task.

    Rows are salted by ``spread_by``, which must distinguish the rows within a group. The window
    only sees one partial aggregate per salt, and its result is joined back on key and salt. Keys
    must not be null.
    """
    salted_df = _with_salt(df, spread_by)
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(merged_df, [*keys, "_salt"]).drop("_salt")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table that has one row per key and may be too large to broadcast.

    Rows are salted by ``spread_by``. Each distinct key and salt is looked up once, and the result
    is joined back on key and salt. ``how`` is ``inner`` or ``left``.
    """
    salted_df = _with_salt(df, spread_by)
    matches_df = salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted_df.join(matches_df, [*keys, "_salt"], how).drop("_salt")


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    num_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return materialize(df).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys to a potentially skewed DataFrame.

    Adaptive query execution (AQE) only splits a skewed join partition if both sides come directly
    from a shuffle. The join would reuse the aggregate's upstream shuffle, so this forces a new one.
    """
    return aggregated_df.hint("rebalance")


def shard_count(size: Column, shard_size: int) -> Column:
    """Return the number of shards for a key of the given size, capped at ``MAX_SHARDS``."""
    return F.least(F.ceil(size / shard_size), F.lit(MAX_SHARDS)).cast("int")


def sharded_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    spread_by: str,
    rows_per_shard: int,
) -> DataFrame:
    """Perform a many-to-many inner join, sharding hot keys.

    A key with little input can still produce a huge output, which AQE does not detect. Its rows in
    ``left_df`` are hashed into shards by ``spread_by``, and ``right_df`` is replicated to each shard.
    ``left_df`` is read twice and should be materialized.
    """
    shard_counts_df = left_df.groupBy(key).agg(
        shard_count(F.count("*"), rows_per_shard).alias("_shards")
    )
    hot_keys_df = materialize(shard_counts_df.filter("_shards > 1"))
    num_shards = F.coalesce("_shards", F.lit(1))
    sharded_df = left_df.join(hot_keys_df, key, "left").withColumn(
        "_shard", F.pmod(F.hash(spread_by), num_shards)
    )
    replicated_df = right_df.join(hot_keys_df, key, "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return (
        sharded_df.drop("_shards")
        .join(replicated_df.drop("_shards"), [key, "_shard"])
        .drop("_shard")
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has at most half as many partitions as cores.

    Use before expensive per-row work. Large tables have enough partitions and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )
