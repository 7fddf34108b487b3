"""Find divisions with similar sets of partners using an exact set similarity join.

The prefix and positional filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection" (WWW 2008).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.operators import partner_network
from snapgraph.operators.ranking import with_row_numbers
from snapgraph.operators.skew import sharded_join, with_group_aggregates
from snapgraph.sources.scratch import materialize

_DIVISIONS_PER_SHARD = 1024


def similar_divisions(
    registry: DataFrame, min_similarity: float = 0.3, min_partners: int = 5
) -> DataFrame:
    """Return division pairs whose partner sets have Jaccard similarity of at least ``min_similarity``.

    Each division's partners are ranked by ascending frequency. Two divisions can only reach the
    threshold if their prefixes overlap, so candidates are joined on prefixes alone. Hubs rank
    last, which keeps them from pairing up all of their divisions. There are no false negatives.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    pairs_df = (
        partner_network.links(registry).select("division", "organization").distinct()
    )
    frequency_df = with_group_aggregates(
        pairs_df, ["organization"], {"n": (F.sum, F.lit(1))}, ["division"]
    )
    ranked_df = with_row_numbers(
        frequency_df,
        "rank",
        ["n", "organization"],
        within=["division"],
        group_sums={"size": F.lit(1)},
    )
    partners_df = materialize(
        ranked_df.filter((F.col("size") >= min_partners) & (F.col("n") > 1))
    )

    overlap_df = (
        _candidate_pairs(partners_df, threshold)
        .join(
            partners_df.select(F.col("division").alias("small"), "organization"),
            "small",
        )
        .join(
            partners_df.select(F.col("division").alias("large"), "organization"),
            ["large", "organization"],
        )
        .groupBy("small", "large", "small_size", "large_size")
        .agg(F.count("*").alias("n_shared"))
    )
    union_size = F.col("small_size") + F.col("large_size") - F.col("n_shared")
    return overlap_df.filter(
        _meets_jaccard_threshold(F.col("n_shared"), threshold)
    ).select(
        F.least("small", "large").alias("division_a"),
        F.greatest("small", "large").alias("division_b"),
        "n_shared",
        (F.col("n_shared") / union_size).alias("similarity"),
    )


def _ratio_at_least(count: Column, min_ratio: Fraction, total: Column) -> Column:
    """Check ``count / total >= min_ratio`` in integer arithmetic, so boundary cases are kept."""
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _meets_jaccard_threshold(n_shared: Column, threshold: Fraction) -> Column:
    return _ratio_at_least(
        n_shared, threshold, F.col("small_size") + F.col("large_size") - n_shared
    )


def _candidate_pairs(partners_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs whose upper bound on overlap can reach the threshold.

    The overlap is exact up to the last shared prefix partner. Any further overlap is bounded by
    the shorter of the two remaining suffixes.
    """
    remaining = F.col("size") - F.col("rank") + 1

    def select_prefix(side: str, min_ratio: Fraction) -> DataFrame:
        return partners_df.filter(
            _ratio_at_least(remaining, min_ratio, F.col("size"))
        ).select(
            "organization",
            F.col("division").alias(side),
            F.col("size").alias(f"{side}_size"),
            remaining.alias(f"{side}_remaining"),
        )

    prefix_matches_df = sharded_join(
        select_prefix("large", threshold),
        select_prefix("small", 2 * threshold / (1 + threshold)),
        key="organization",
        spread_by="large",
        rows_per_shard=_DIVISIONS_PER_SHARD,
    )
    return (
        prefix_matches_df.filter(
            F.struct("small_size", "small") < F.struct("large_size", "large")
        )
        .groupBy("small", "large", "small_size", "large_size")
        .agg(
            F.expr(
                "count(*) - 1 + min(least(small_remaining, large_remaining)) AS at_most"
            )
        )
        .filter(_meets_jaccard_threshold(F.col("at_most"), threshold))
    )
