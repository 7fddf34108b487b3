"""Corpus-wide counts of aligned token ID pairs, and per-document support derived from them."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.functions.text import quote_name
from snapgraph.llm.alignment.links import ID_BITS
from snapgraph.llm.support import buffers, cluster
from snapgraph.sources.scratch import release

# Maximum number of pair counts (17 bytes each) to broadcast to every worker.
MAX_FREQUENT_PAIRS = 1 << 21


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Return each ``pair`` linked by :func:`align`, with ``a_id``, ``b_id`` and total ``n_links``.

    ``is_best`` flags the highest count per B ID, including ties. Map-side aggregation keeps frequent
    pairs from becoming hot keys, and each B ID has at most one row per A ID.
    """
    exploded_df = aligned.select(
        F.posexplode("pairs").alias("place", "pair"), "pair_links"
    )
    counts_df = exploded_df.groupBy("pair").agg(
        F.sum(F.get("pair_links", "place")).alias("n_links")
    )
    unpacked_df = counts_df.select(
        "pair",
        F.shiftright("pair", ID_BITS).cast("int").alias("a_id"),
        (F.col("pair") % (1 << ID_BITS)).cast("int").alias("b_id"),
        "n_links",
    )
    max_links = F.max("n_links").over(Window.partitionBy("b_id"))
    return unpacked_df.withColumn("is_best", F.col("n_links") == max_links)


def best_matches(aligned: DataFrame) -> DataFrame:
    """Return the most frequently linked ``a_id`` per ``b_id``, breaking ties by smallest ID."""
    best_df = pair_counts(aligned).where("is_best")
    return best_df.groupBy("b_id").agg(
        F.min("a_id").alias("a_id"), F.max("n_links").alias("n_links")
    )


def with_support(
    aligned: DataFrame, max_frequent: int = MAX_FREQUENT_PAIRS
) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with corpus-wide support metrics for each row's links.

    ``n_best`` counts the links whose pair is the best match for its B ID, and ``count_sum`` sums the
    corpus-wide count of each link's pair. Both are 0 for rows without links. Duplicate rows are
    counted separately, and all other columns are preserved, regardless of name.

    Counts for up to ``max_frequent`` of the most frequent pairs are broadcast for a map-side lookup.
    The remaining pairs are joined, with no hot keys left. The threshold does not affect the result.
    """
    passthrough_df = aligned.drop("pairs", "pair_links", "n_best", "count_sum")
    passthrough_struct = F.struct(*map(quote_name, passthrough_df.columns))
    checkpointed_df = cluster.checkpoint_with_row_ids(
        aligned.select(passthrough_struct.alias("others"), "pairs", "pair_links"), "row"
    )
    counts_df = cluster.checkpoint_and_cleanup(pair_counts(checkpointed_df))
    partial_sums = cluster.checkpoint_and_cleanup(
        _sum_frequent_pairs(
            checkpointed_df, _collect_frequent_pairs(counts_df, max_frequent)
        )
    )
    release(checkpointed_df)

    infrequent_pairs = partial_sums.select(
        "row", F.inline(F.arrays_zip("pairs", "pair_links"))
    )
    infrequent_sums = (
        infrequent_pairs.join(counts_df, F.col("pairs") == F.col("pair"))
        .groupBy("row")
        .agg(
            F.expr("sum(pair_links * int(is_best)) AS more_best"),
            F.expr("sum(pair_links * n_links) AS more_sum"),
        )
    )
    return partial_sums.join(infrequent_sums, "row", "left").selectExpr(
        "others.*",
        "n_best + coalesce(more_best, 0) AS n_best",
        "count_sum + coalesce(more_sum, 0) AS count_sum",
    )


def _collect_frequent_pairs(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect pairs using the lowest power-of-two count threshold that keeps at most ``limit``."""
    bit_length = F.length(F.bin("n_links"))
    cutoff_bits, n_pairs = 0, 0
    for bits, size in sorted(
        counts_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        n_pairs += size
        if n_pairs > limit:
            cutoff_bits = bits
            break
    return (
        counts_df.where(bit_length > cutoff_bits)
        .select("pair", "n_links", "is_best")
        .toArrow()
    )


def _sum_frequent_pairs(df: DataFrame, frequent_pairs: pa.Table) -> DataFrame:
    """Sum the support metrics of each row's frequent pairs, and drop those pairs from its arrays."""
    cluster.ship_library(df.sparkSession)
    broadcast_counts = df.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in frequent_pairs.columns]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_index = pd.Index(broadcast_counts.value[0])
        # Unmatched pairs get index -1, which selects the zero appended here.
        n_links, is_best = (
            np.append(column, 0) for column in broadcast_counts.value[1:]
        )
        for batch in batches:
            pairs, link_counts = (
                batch[name].flatten().to_numpy() for name in ("pairs", "pair_links")
            )
            offsets = buffers.sizes_to_offsets(
                batch["pairs"].value_lengths().to_numpy()
            )
            indices = pair_index.get_indexer(pairs)
            unmatched = np.flatnonzero(indices < 0)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "n_best": np.diff(
                        buffers.sizes_to_offsets(link_counts * is_best[indices])[
                            offsets
                        ]
                    ),
                    "count_sum": np.diff(
                        buffers.sizes_to_offsets(link_counts * n_links[indices])[
                            offsets
                        ]
                    ),
                    "pairs": buffers.to_lists(
                        pairs[unmatched], np.searchsorted(unmatched, offsets)
                    ),
                    "pair_links": buffers.to_lists(
                        link_counts[unmatched], np.searchsorted(unmatched, offsets)
                    ),
                    "others": batch["others"],
                }
            )

    schema_exprs = (
        "row",
        "row AS n_best",
        "row AS count_sum",
        "pairs",
        "pair_links",
        "others",
    )
    return df.mapInArrow(process_batches, df.selectExpr(*schema_exprs).schema)
