"""Verify candidate sets against each other in tasks of bounded size.

Candidates are grouped into *cells*, such that every matching pair shares a cell. Large cells are
partitioned into *tiles*, and each task compares one tile with itself or with one other tile.
Candidate pairs are only materialized inside that task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.jaccard.sketches import (
    ShingleSets,
    SimilarityConfig,
    build_folded_sketches,
)
from snapgraph.llm.support.words import mix64
from snapgraph.operators.skew import prepare_for_skew_join

# When sizing tiles, each set counts as at least this many shingles.
_MIN_SET_WEIGHT = 256
# The work per tile can be quadratic in the number of sets, however small they are.
_MAX_SETS_PER_TILE = 384
# One in this many members of a cell's first tile is replicated to all of the cell's other tiles.
_MEMBERS_PER_ANCHOR = 16


def required_tile_count(tile_shingles: int, condition: Column | None = None) -> Column:
    """Return an aggregate for a cell's tile count, optionally filtering members by ``condition``."""
    weight = F.greatest(
        "n_shingles", F.lit(max(_MIN_SET_WEIGHT, tile_shingles // _MAX_SETS_PER_TILE))
    )
    filtered_weight = (
        weight if condition is None else F.when(condition, weight).otherwise(0)
    )
    return F.ceil(F.sum(F.least(filtered_weight, F.lit(tile_shingles))) / tile_shingles)


def assign_single_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each cell's members across its ``tiles`` for within-tile comparison.

    A few members are replicated to every tile, so a huge duplicate group connects at linear cost.
    """
    bucket = F.pmod(F.xxhash64("set"), F.col("tiles") * _MEMBERS_PER_ANCHOR)
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    tile_ids = F.when(bucket == 0, all_tiles).otherwise(
        F.array(bucket % F.col("tiles"))
    )
    assignments = members.select(
        "cell", "set", F.col("set").alias("label"), F.explode(tile_ids).alias("tile")
    )
    return assignments.withColumns({"left": F.col("tile"), "right": F.col("tile")})


def assign_tile_pairs(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Pair each cell's tiles so any two members are compared once, unless both are ``settled``."""
    is_settled = F.col("settled")
    tile = F.col("tile")
    n_open_tiles = F.col("open_tiles")
    tile_counts = members.groupBy("cell").agg(
        required_tile_count(tile_shingles, ~is_settled).alias("open_tiles"),
        required_tile_count(tile_shingles, is_settled).alias("settled_tiles"),
    )
    set_hash = F.xxhash64("set")
    tile_id = F.when(
        is_settled, n_open_tiles + F.pmod(set_hash, "settled_tiles")
    ).otherwise(F.pmod(set_hash, n_open_tiles))
    n_paired_tiles = F.when(is_settled, n_open_tiles).otherwise(
        n_open_tiles + F.col("settled_tiles")
    )
    return (
        members.join(
            prepare_for_skew_join(tile_counts.filter(n_open_tiles > 0)), "cell"
        )
        .withColumn("tile", tile_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_tiles - 1)))
        .withColumns(
            {"left": F.least(tile, "partner"), "right": F.greatest(tile, "partner")}
        )
    )


def merges(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return labels ``src`` and ``dst`` connected by verified matches; at most one row per member."""
    return _compare_tiles(
        tiles, sets, similarity, _TileComparison.merges, "src bigint, dst bigint"
    )


def links(tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all matching sets ``src`` and ``dst``, with their intersection and union sizes."""
    schema = "src bigint, dst bigint, n_shared bigint, n_union bigint"
    # Deduplicate, since the same pair of sets can appear in several cells.
    return _compare_tiles(
        tiles, sets, similarity, _TileComparison.links, schema
    ).distinct()


def _compare_tiles(
    tiles: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    compare_fn: Callable,
    schema: str,
) -> DataFrame:
    return (
        tiles.select("cell", "left", "right", "tile", "set", "label")
        .join(sets.select("set", "text"), "set")
        .groupBy("cell", "left", "right")
        .applyInArrow(
            lambda members: compare_fn(_TileComparison(members, similarity)), schema
        )
    )


class _TileComparison:
    """Compares the sets of one task. Sets with the same label are already known to be connected."""

    def __init__(self, members: pa.Table, similarity: SimilarityConfig):
        self.similarity = similarity
        sets = ShingleSets(members["text"], similarity.shingle_words)
        self.shingles = sets.numbers
        self.bounds = sets.bounds
        self.sizes = np.diff(sets.bounds)
        shingle_hashes = mix64(sets.numbers.astype(np.uint64))
        self.sketches = build_folded_sketches(shingle_hashes, sets.bounds, similarity)
        self.labels = members["label"].to_numpy().copy()
        tile_ids = members["tile"].to_numpy()
        self.on_left = tile_ids == members["left"].to_numpy()
        self.on_right = tile_ids == members["right"].to_numpy()

    def merges(self) -> pa.Table:
        original_labels = self.labels.copy()
        for left, candidates in self._near_sketches():
            while len(candidates):
                right, candidates = candidates[0], candidates[1:]
                if self._shared_if_linked(left, right):
                    self.labels[self.labels == self.labels[right]] = self.labels[left]
                    candidates = candidates[
                        self.labels[candidates] != self.labels[left]
                    ]
        is_relabeled = original_labels != self.labels
        return pa.table(
            {"src": original_labels[is_relabeled], "dst": self.labels[is_relabeled]}
        )

    def links(self) -> pa.Table:
        matches = [np.empty((4, 0), np.int64)]
        for left, candidates in self._near_sketches():
            n_shared = np.array(
                [self._shared_if_linked(left, right) for right in candidates], np.int64
            )
            n_union = self.sizes[left] + self.sizes[candidates] - n_shared
            endpoints = [
                op(self.labels[left], self.labels[candidates])
                for op in (np.minimum, np.maximum)
            ]
            matches.append(np.stack([*endpoints, n_shared, n_union])[:, n_shared > 0])
        return pa.table(
            list(np.hstack(matches)), names=["src", "dst", "n_shared", "n_union"]
        )

    def _near_sketches(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left set with the unconnected right sets within the Hamming distance bound."""
        is_pending = self.on_right.copy()
        for left in np.flatnonzero(self.on_left):
            is_pending[left] = False
            candidates = np.flatnonzero(is_pending & (self.labels != self.labels[left]))
            distance = np.bitwise_count(
                self.sketches[candidates] ^ self.sketches[left]
            ).sum(axis=1)
            within_bound = distance <= self.similarity.max_difference(
                self.sizes[left], self.sizes[candidates]
            )
            yield left, candidates[within_bound][np.argsort(distance[within_bound])]

    def _shared_if_linked(self, left: int, right: int) -> int:
        """Return the intersection size if the two sets meet the similarity threshold, else 0."""
        a, b = (
            self.shingles[self.bounds[idx] : self.bounds[idx + 1]]
            for idx in (left, right)
        )
        n_shared = np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a)
        max_difference = self.similarity.max_difference(len(a), len(b))
        return n_shared if len(a) + len(b) - 2 * n_shared <= max_difference else 0
