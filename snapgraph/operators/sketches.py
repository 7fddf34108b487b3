"""Approximate aggregates over the registry or its history, using fixed-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.functions import cells
from snapgraph.operators.frames import scalar_aggregate, unnest
from snapgraph.operators.registry import as_export, load_registry
from snapgraph.operators.timeline import deduplicate_lines
from snapgraph.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error of about 0.07%.
KLL_SIZE = 4000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_network_size(history: DataFrame) -> DataFrame:
    """Estimate distinct organizations, contacts and edges, both per upload and cumulatively.

    A single pass builds one sketch per upload and measure; the cumulative count is their union.
    Sketches ignore duplicates, so no shuffle is needed to deduplicate redelivered lines.
    """
    lines_df = load_registry(history).select(
        "upload_id", "organizations", "division", "contact"
    )
    mentions_df = unnest(lines_df, "organizations", "organization", keep_empty=True)
    measures = {
        "organizations": ["organization"],
        "contacts": ["contact"],
        "edges": ["division", "organization"],
    }

    def build_sketch(columns: list[str]) -> Column:
        # Hash first to give pairs a single key and to keep the sketch from skipping empty strings.
        key = F.when(F.concat(*columns).isNotNull(), F.xxhash64(*columns))
        return F.hll_sketch_agg(key, HLL_PRECISION)

    sketches_df = (
        mentions_df.groupBy("upload_id")
        .agg(*(build_sketch(columns).alias(name) for name, columns in measures.items()))
        .unpivot("upload_id", list(measures), "measure", "sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("measure").orderBy("upload_id")
    )
    return sketches_df.select(
        "upload_id",
        "measure",
        F.hll_sketch_estimate("sketch").alias("in_upload"),
        F.hll_sketch_estimate(cumulative_sketch).alias("so_far"),
    )


def estimate_amount_quantiles(registry: DataFrame) -> DataFrame:
    """Return the count, range and approximate quantiles of contract amounts by organization type.

    The sketch stores integer cents, so every estimate is an exact amount from the input.
    """
    amounts_df = registry.select(
        (cells.amount("contract_amount") * 100).cast("bigint").alias("cents"),
        "organization_types",
    ).filter(F.col("cents").isNotNull())
    type_stats_df = (
        unnest(amounts_df, F.array_distinct("organization_types"), "organization_type")
        .groupBy("organization_type")
        .agg(
            F.count("*").alias("n_amounts"),
            F.min("cents").alias("min_amount"),
            F.max("cents").alias("max_amount"),
            F.kll_sketch_agg_bigint("cents", KLL_SIZE).alias("sketch"),
        )
    )
    stats_in_cents = {
        "min_amount": F.col("min_amount"),
        "max_amount": F.col("max_amount"),
        **{
            n: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
            for n, q in QUANTILES.items()
        },
    }
    return type_stats_df.withColumns(
        {
            n: (c.cast("decimal(18, 0)") / 100).cast("decimal(18, 2)")
            for n, c in stats_in_cents.items()
        }
    ).drop("sketch")


def frequent_organizations(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the organizations that account for at least ``min_share`` of all historical mentions.

    Counts are exact. Deduplicating redelivered lines dominates the cost and the counts are
    partially aggregated in each task, so a frequency sketch would add error for negligible savings.
    """
    lines_df = deduplicate_lines(as_export(history), "organizations")
    counts_df = materialize(
        unnest(lines_df, cells.items("organizations"), "organization")
        .groupBy("organization")
        .agg(F.count("*").alias("mentions"))
    )
    return counts_df.withColumn(
        "total_mentions", scalar_aggregate(counts_df, F.sum("mentions"))
    ).filter(F.col("mentions") / F.col("total_mentions") >= min_share)
