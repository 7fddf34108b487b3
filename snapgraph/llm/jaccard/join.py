"""Find all pairs of documents with similar shingle sets, with no false negatives.

1. Sketch every document and count the frequency of each sketch segment across the corpus.
   A document with too many unique segments cannot have a match and is pruned.
2. Deduplicate the remaining documents by shingle set, so exact duplicates add no further cost.
3. Join the sets on their rarest segments. Sets that share a join key, directly or through a close
   neighbor, form a *cell*.
4. Within each cell, filter pairs by folded sketch and verify the rest against the shingle sets.

Hashes are only used to generate candidates. Matches are verified on the shingles' actual words,
and identical sets are detected by a cryptographic digest of those words.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.graph.components import label_components
from snapgraph.llm.jaccard import tiles
from snapgraph.llm.jaccard.sketches import SketchSegments, ShingleSets, SimilarityConfig
from snapgraph.llm.support import buffers, census, cluster, documents
from snapgraph.operators.skew import prepare_for_skew_join
from snapgraph.sources.scratch import release

_SKETCH_SCHEMA = f"row {documents.ROW_KEY_TYPE}, n_shingles bigint, digest binary, text string, probes array<bigint>"


class JaccardJoin:
    """Self-join of a corpus on a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``shingle_words`` consecutive words,
    with ASCII letters lowercased. A shorter document forms a single shingle. A text that is null
    or has no words has an empty set and matches nothing. Repeated rows are treated like any other
    duplicates, and other columns are not read. Long texts are shingled without chunking, which
    takes about 30 times their size in memory.

    Results are exact at any threshold, but below about 0.7 the sketches prune few candidates. On
    average, a task holds ``block_bytes`` of text or up to twice ``tile_shingles`` shingles. For
    ``fan_out``, see :mod:`census`.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        *,
        block_bytes: int = buffers.SLICE_BYTES,
        tile_shingles: int = 1 << 20,
        fan_out: int = census.FAN_OUT,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        self._similarity = SimilarityConfig(
            shingle_words, Fraction(threshold).limit_denominator()
        )
        self._tile_shingles = tile_shingles

        layout = census.Census.of(docs, block_bytes, fan_out)
        request_fn = partial(_request_segment_counts, layout, self._similarity)
        responses = layout.answer(
            layout.each_block(docs, None, request_fn, census.MESSAGE_SCHEMA)
        )
        sketch_fn = partial(_sketch_block, self._similarity)
        sketched = cluster.checkpoint_and_cleanup(
            layout.each_block(docs, responses, sketch_fn, _SKETCH_SCHEMA)
        )

        self._alone = sketched.filter("digest IS NULL").select("row", "n_shingles")
        candidates = sketched.filter("digest IS NOT NULL")
        self._suspects = candidates.select("row", "n_shingles", "digest")
        first_value_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "text", "probes")
        )
        distinct_sets = candidates.groupBy("digest").agg(
            F.min("row").alias("first"), *first_value_aggs
        )
        self._sets = cluster.checkpoint_with_row_ids(distinct_sets, "set")
        self._members = _assign_cells(self._sets, tile_shingles)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` per row.

        ``component_id`` is the smallest ID in the row's connected component, and
        ``representative_id`` the smallest ID with an identical shingle set. Both include the row's
        own ID, and are null only if all of those IDs are null.
        """
        singletons = self._alone.withColumns(
            {"leader": F.col("row"), "first": F.col("row")}
        )
        return (
            self._grouped_suspects()
            .unionByName(singletons)
            .select(
                documents.doc_id_from_key("row").alias("doc_id"),
                "n_shingles",
                documents.doc_id_from_key("leader").alias("component_id"),
                documents.doc_id_from_key("first").alias("representative_id"),
            )
        )

    def pairs(self) -> DataFrame:
        """Return all matching representatives as ``left_id``, ``right_id`` and ``similarity``.

        The pair count is quadratic in a group's distinct near duplicates; :meth:`groups` avoids this.
        """
        members = self._members.withColumns(
            {"label": F.col("set"), "settled": F.lit(False)}
        )
        tile_pairs = tiles.assign_tile_pairs(members, self._tile_shingles)
        representatives = self._sets.select("set", "first")
        return (
            tiles.links(tile_pairs, self._sets, self._similarity)
            .join(representatives.toDF("src", "a"), "src")
            .join(representatives.toDF("dst", "b"), "dst")
            .withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
            .select(
                documents.doc_id_from_key("a").alias("left_id"),
                documents.doc_id_from_key("b").alias("right_id"),
                (F.col("n_shared") / F.col("n_union")).alias("similarity"),
            )
        )

    def verdicts(self) -> DataFrame:
        """Return each candidate ``row`` key, with ``leads`` true if it is first in its group."""
        is_leader = (F.col("row") == F.col("leader")).alias("leads")
        return self._grouped_suspects().select("row", is_leader).distinct()

    def _grouped_suspects(self) -> DataFrame:
        """Add the minimum row key of each candidate's set (``first``) and component (``leader``)."""
        sets = _with_labels(
            self._sets.select("set", "digest", "first"), self._components()
        )
        leaders = sets.groupBy("label").agg(F.min("first").alias("leader"))
        sets_with_leader = sets.join(prepare_for_skew_join(leaders), "label").select(
            "digest", "first", "leader"
        )
        return self._suspects.join(sets_with_leader, "digest").drop("digest")

    def _components(self) -> DataFrame:
        """Return a connected component ``label`` for each set (``node``) that has a match.

        The first pass compares sets within each tile, which resolves all single-tile cells. In a
        larger cell, members of the largest component are then only compared with sets outside it.
        """
        find_merge_edges = partial(
            tiles.merges, sets=self._sets, similarity=self._similarity
        )
        labels = label_components(
            find_merge_edges(tiles.assign_single_tiles(self._members))
        )
        multi_tile_members = self._members.filter("tiles > 1")
        if multi_tile_members.isEmpty():
            return labels

        multi_tile_members = _with_labels(multi_tile_members, labels)
        largest_components = (
            multi_tile_members.groupBy("cell", "label")
            .count()
            .groupBy("cell")
            .agg(F.max(F.struct("count", "label"))["label"].alias("commonest"))
        )
        members = multi_tile_members.join(
            prepare_for_skew_join(largest_components), "cell"
        ).withColumn("settled", F.col("label") == F.col("commonest"))
        new_edges = find_merge_edges(
            tiles.assign_tile_pairs(
                cluster.checkpoint_and_cleanup(members), self._tile_shingles
            )
        )
        return label_components(new_edges.union(labels.select("node", "label")))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate group; see :meth:`JaccardJoin.groups`."""
    return JaccardJoin(docs, shingle_words, threshold).groups()


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the first of each :class:`JaccardJoin` group unchanged.

    Ties between rows with the same ID and text are broken by the remaining columns. Documents
    without words belong to no group and are always kept.
    """
    leader_flags = cluster.checkpoint_and_cleanup(
        JaccardJoin(docs, shingle_words, threshold).verdicts()
    )
    flagged_docs = (
        documents.wrap(docs).select("row", "doc").join(leader_flags, "row", "left")
    )
    tiebreaker = F.col("doc").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("row").orderBy(tiebreaker))
    return (
        flagged_docs.filter("leads IS NOT FALSE")
        .withColumn("turn", row_number)
        .filter("leads IS NULL OR turn = 1")
        .select("doc.*")
    )


def _request_segment_counts(
    layout: census.Census,
    similarity: SimilarityConfig,
    block: int,
    docs: pa.Table,
    responses: None,
) -> pa.Table:
    """Build requests for the corpus-wide count of each sketch segment in the block."""
    sets = ShingleSets(docs["text"], similarity.shingle_words)
    return layout.questions(
        block, SketchSegments(sets.hashes, sets.bounds, similarity).keys
    )


def _sketch_block(
    similarity: SimilarityConfig, block: int, docs: pa.Table, responses: pa.Table
) -> pa.Table:
    """Return each document's shingle count, plus the digest, text and probe keys of candidates."""
    sets = ShingleSets(docs["text"], similarity.shingle_words)
    segments = SketchSegments(sets.hashes, sets.bounds, similarity)
    probes, doc_indices = segments.probes(census.counts(segments.keys, responses))
    n_probes = np.bincount(doc_indices, minlength=len(docs))
    digests = [
        sets.digest(doc_idx) if count else None
        for doc_idx, count in enumerate(n_probes)
    ]
    return pa.table(
        {
            "row": docs["row"],
            "n_shingles": np.diff(sets.bounds),
            "digest": pa.array(digests, pa.binary()),
            "text": pc.if_else(n_probes > 0, docs["text"], None),
            "probes": buffers.to_lists(
                probes.view(np.int64), buffers.sizes_to_offsets(n_probes)
            ),
        }
    )


def _assign_cells(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign sets to cells, returning ``cell``, ``set``, ``n_shingles`` and the ``tiles`` count.

    All sets that share a probe key go to the same cell. The cell ID is the smallest set ID among
    their neighbors, so the many probe keys of one duplicate group mostly map to the same cell.
    Full connected components would be too large: chains of chance key matches can span a corpus.
    """
    probes = sets.select("set", F.explode("probes").alias("key"))
    hubs = probes.groupBy("key").agg(
        F.min("set").alias("hub"), F.max("set").alias("last")
    )
    hub_edges = cluster.checkpoint_and_cleanup(
        probes.join(prepare_for_skew_join(hubs.filter("hub < last")), "key")
        .select("hub", "set")
        .distinct()
    )
    min_hubs = hub_edges.groupBy("set").agg(F.min("hub").alias("lowest"))
    cells = (
        hub_edges.join(min_hubs, "set")
        .groupBy("hub")
        .agg(F.min("lowest").alias("cell"))
    )
    members = (
        hub_edges.join(prepare_for_skew_join(cells), "hub")
        .select("cell", "set")
        .distinct()
        .join(sets.select("set", "n_shingles"), "set")
    )
    tile_counts = members.groupBy("cell").agg(
        tiles.required_tile_count(tile_shingles).alias("tiles")
    )
    members = cluster.checkpoint_and_cleanup(
        members.join(prepare_for_skew_join(tile_counts), "cell")
    )
    release(hub_edges)
    return members


def _with_labels(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each set's component ``label``, defaulting to its own ID if it has no matches."""
    labeled_sets = sets.join(labels.withColumnRenamed("node", "set"), "set", "left")
    return cluster.checkpoint_and_cleanup(
        labeled_sets.withColumn("label", F.coalesce("label", "set"))
    )
