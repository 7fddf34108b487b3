"""Exact top-k search by inner product, using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and a *tile* pairs one block of each. Every
pass computes all scores, builds a histogram per query, aggregates the histograms across tasks, and
narrows each query's score range to the bin containing its k-th highest score. Once the bin width is
1, a final pass selects the scores above that threshold and breaks ties by smallest ID.

The tiles are materialized once and bucketed, so a pass shuffles only the score ranges to them, not
the vectors. Score matrices stay local to their task, and neither side is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.llm.support import cluster
from snapgraph.operators.frames import union_all
from snapgraph.sources.scratch import materialize_bucketed, release

_SCORE_BATCH_SIZE = 1 << 21
_SCORE_SENTINEL = np.iinfo(np.int64).min
_FLOAT64_PRECISION_BITS = 53


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    Rows with a null ID, a null embedding, or a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("bigint"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    block_rows: int = 16384,
    block_bytes: int = 32 << 20,
    bits_per_pass: int = 10,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of :func:`quantize`; other columns are ignored. Ties are
    broken by smallest ``vec_id``, and a query with fewer than ``k`` candidates returns all of them.
    ``exclude_own`` excludes candidates with the same ID as the query. Shorter or empty vectors are
    zero-padded. Query rows are deduplicated, but duplicate candidate rows are ranked separately.
    A block holds about ``block_rows`` vectors, or fewer if needed to fit in ``block_bytes``.

    Raises ``ValueError`` if the vector norms are large enough that scores could overflow a long.
    """
    if min(k, block_rows, block_bytes, bits_per_pass) < 1:
        raise ValueError("k, the block sizes and bits_per_pass must be positive")
    cluster.ship_library(queries.sparkSession)
    queries = cluster.checkpoint_with_row_ids(
        queries.select("vec_id", "vector").distinct(), "query"
    )
    candidates = candidates.select("vec_id", "vector")
    query_blocks, query_norm = _compute_block_stats(queries, block_rows, block_bytes)
    candidate_blocks, candidate_norm = _compute_block_stats(
        candidates, block_rows, block_bytes
    )

    # By Cauchy-Schwarz, all scores lie in a range of width 2**bits centered on zero.
    bits = math.ceil(query_norm * candidate_norm * (1 + 1e-9)).bit_length() + 1
    if bits > 63:
        raise ValueError(
            "Scores may overflow; quantize the vectors with a smaller scale"
        )
    dtype = np.float64 if bits <= _FLOAT64_PRECISION_BITS else np.int64
    score_fn = partial(_score_tile, dtype=dtype, exclude_own=exclude_own)

    def replicate_to_tiles(df: DataFrame, axis: str, n_blocks: int) -> DataFrame:
        """Replicate rows assigned to a block on one axis across all blocks of the other ``axis``."""
        tile = F.col("x").cast("bigint") * candidate_blocks + F.col("y")
        return (
            df.withColumn(axis, _explode_block_ids(n_blocks))
            .withColumn("tile", tile)
            .drop("x", "y")
        )

    queries = queries.withColumn("x", _assign_block(query_blocks))
    tiled_candidates = replicate_to_tiles(
        candidates.withColumn("y", _assign_block(candidate_blocks)), "x", query_blocks
    )
    vectors = union_all(
        [replicate_to_tiles(queries, "y", candidate_blocks), tiled_candidates]
    )
    tiles = materialize_bucketed(
        vectors, "tile", query_blocks * candidate_blocks
    ).groupBy("tile")

    def apply_per_tile(ranges: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = (
            replicate_to_tiles(ranges, "y", candidate_blocks)
            .groupBy("tile")
            .cogroup(tiles)
        )
        return cogrouped.applyInArrow(
            lambda left, right: func(score_fn(left, right)), schema
        )

    # Invariant: the k-th score is the ``wanted``-th highest in ``[low, low + 2**bits)``.
    ranges = queries.select("query", "x").withColumns(
        {
            "low": F.lit(-(1 << bits - 1)).cast("bigint"),
            "wanted": F.lit(k).cast("bigint"),
        }
    )
    while bits:
        bin_bits = max(bits - bits_per_pass, 0)
        histogram_fn = partial(_build_histograms, bits, bin_bits)
        histograms = apply_per_tile(
            ranges, histogram_fn, "query bigint, bin bigint, n bigint"
        )
        ranges, prev_ranges = (
            cluster.checkpoint_and_cleanup(
                _narrow_score_ranges(ranges, histograms, bin_bits)
            ),
            ranges,
        )
        release(prev_ranges)
        bits = bin_bits

    top_scores = apply_per_tile(
        ranges,
        _select_top_scores,
        "query bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return top_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _compute_block_stats(
    vectors: DataFrame, block_rows: int, block_bytes: int
) -> tuple[int, float]:
    """Return the number of blocks needed for the vectors and their maximum L2 norm."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_rows, max_dim, max_squared_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    max_block_rows = max(block_bytes // (8 * (max_dim or 1)), 1)
    return max(math.ceil(n_rows / min(block_rows, max_block_rows)), 1), math.sqrt(
        max_squared_norm or 0
    )


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id", "vector"), F.lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _narrow_score_ranges(
    ranges: DataFrame, histograms: DataFrame, bin_bits: int
) -> DataFrame:
    """Narrow each range to the lowest bin that has fewer than ``wanted`` scores above it."""
    bin_desc_window = Window.partitionBy("query").orderBy(F.desc("bin"))
    selected_bins = (
        histograms.groupBy("query", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(bin_desc_window) - F.col("n"))
        .join(ranges.select("query", "wanted"), "query")
        .filter("above < wanted")
        .groupBy("query")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )
    return ranges.join(selected_bins, "query").select(
        "query",
        "x",
        (F.col("low") + F.shiftleft("bin", bin_bits)).alias("low"),
        (F.col("wanted") - F.col("above")).alias("wanted"),
    )


# A batch of query columns as NumPy arrays, the sorted candidate IDs, and the score matrix.
_ScoreBatch = tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]


def _score_tile(
    ranges: pa.Table, tile: pa.Table, dtype: type, exclude_own: bool
) -> Iterator[_ScoreBatch]:
    """Score a tile in batches of queries. Candidates are the rows where ``query`` is null."""
    if not len(ranges) or not tile["query"].null_count:
        return
    tile = tile.sort_by([("query", "ascending"), ("vec_id", "ascending")])
    candidates = tile.slice(len(tile) - tile["query"].null_count)
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _to_matrix(candidates["vector"], dtype)
    query_indices = pc.index_in(ranges["query"], tile["query"])
    batch_size = max(_SCORE_BATCH_SIZE // max(len(candidate_ids), 1024), 1)
    for offset in range(0, len(ranges), batch_size):
        batch_ranges, queries = ranges.slice(offset, batch_size), tile.take(
            query_indices.slice(offset, batch_size)
        )
        query_matrix = _to_matrix(queries["vector"], dtype)
        dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
        scores = (query_matrix[:, :dim] @ candidate_matrix[:, :dim].T).astype(np.int64)
        columns = {
            name: batch_ranges[name].to_numpy() for name in ("query", "low", "wanted")
        }
        columns["vec_id"] = queries["vec_id"].to_numpy()
        if exclude_own:
            scores[columns["vec_id"][:, None] == candidate_ids] = _SCORE_SENTINEL
        yield columns, candidate_ids, scores


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), dtype)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_histograms(
    bits: int, bin_bits: int, batches: Iterator[_ScoreBatch]
) -> pa.Table:
    """Build a histogram of each query's scores within its current range.

    Bins with at least ``wanted`` scores above them in this tile alone cannot contain the k-th
    score, so they are pruned before the shuffle.
    """
    n_bins = 1 << bits - bin_bits
    parts = []
    for queries, _, scores in batches:
        low = queries["low"]
        in_range = (scores >= low[:, None]) & (
            scores <= low[:, None] + ((1 << bits) - 1)
        )
        query_idx = np.nonzero(in_range)[0]
        flat_idx = query_idx * n_bins + (
            (scores[in_range] - low[query_idx]) >> bin_bits
        )
        counts = np.bincount(flat_idx, minlength=len(low) * n_bins).reshape(-1, n_bins)
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (n_above < queries["wanted"][:, None])
        )
        parts.append([queries["query"][query_idx], bin_idx, counts[query_idx, bin_idx]])
    return _to_arrow_table(parts, ["query", "bin", "n"])


def _select_top_scores(batches: Iterator[_ScoreBatch]) -> pa.Table:
    """Select the scores above each query's k-th score, plus up to ``wanted`` ties."""
    parts = []
    for queries, candidate_ids, scores in batches:
        tie_mask = scores == queries["low"][:, None]
        tie_mask &= tie_mask.cumsum(axis=1) <= queries["wanted"][:, None]
        query_idx, candidate_idx = np.nonzero(
            tie_mask | (scores > queries["low"][:, None])
        )
        parts.append(
            [
                queries["query"][query_idx],
                queries["vec_id"][query_idx],
                candidate_ids[candidate_idx],
                scores[query_idx, candidate_idx],
            ]
        )
    return _to_arrow_table(parts, ["query", "query_id", "vec_id", "score"])


def _to_arrow_table(parts: list[list[np.ndarray]], names: list[str]) -> pa.Table:
    return pa.table(
        list(np.hstack([np.empty((len(names), 0), np.int64), *parts])), names=names
    )
