"""Deduplicate sequences of lines across a corpus using content-defined chunking.

A rolling hash is computed over each text's line hashes, and the text is split at its local minima
(Bjørner, Blass and Gurevich, "Content-dependent chunking for differential
compression", 2010). Chunk boundaries depend only on nearby lines, not on their position, so
copies of a passage are split the same way wherever they occur. Chunks with the same hash are
compared byte for byte, and only the first occurrence is kept.

For a short passage, or the end of a long one, the boundaries depend on the surrounding lines, so
each copy may end up in a different chunk. A second pass handles these cases: every pair of
consecutive non-blank lines (lines containing a word) that is not inside a removed chunk is
deduplicated in the same way. These pairs cover any passage with at least two non-blank lines,
including a run of identical lines, where the rolling hash has no local minimum.

Only built-in Spark functions are used. A single duplicated line is not removed.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.functions.binding import let
from snapgraph.llm.support import cluster, documents
from snapgraph.llm.support.documents import WORD_PATTERN
from snapgraph.operators.bloom import might_contain
from snapgraph.operators.frames import with_pushdown_barrier, union_all
from snapgraph.operators.skew import prepare_for_skew_join
from snapgraph.sources.scratch import release


def extract_chunks(docs: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Split documents into chunks and return those with at least two non-blank lines.

    The result has the document's ``row`` key, the chunk's ``first`` and ``last`` line (0-based)
    and its ``text``. The rolling hash covers ``window`` lines, and a chunk starts where it is the
    minimum within ``radius`` lines. Chunks are therefore longer than ``radius`` lines and average
    ``2 * radius + 1`` lines.
    """
    if window < 1 or radius < 1:
        raise ValueError("window and radius must be at least one line")
    chunks = _explode_from_lines(
        docs, lambda lines: _split_into_chunks(lines, window, radius)
    )
    return chunks.filter("worded_lines > 1").drop("worded_lines")


def find_duplicate_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Find duplicate chunks, then duplicate short runs not contained in those chunks.

    Returns ``row``, ``first``, ``last``, ``original_id`` and ``is_chunk`` for every occurrence
    after the first. A short run may overlap other runs or the end of a chunk.
    """
    hashed = (
        extract_chunks(docs, window, radius)
        .withColumn("hash", F.xxhash64("text"))
        .drop("text")
    )
    chunk_dups = _find_duplicate_runs(hashed, docs)

    covered = chunk_dups.selectExpr(
        "row AS owner", "explode(sequence(first, last)) AS line", "last AS end"
    )
    is_covered = F.expr("row = owner AND first = line AND last <= end")
    uncovered = _extract_short_runs(docs, 2 * radius + 1).join(
        covered.hint("merge"), is_covered, "left_anti"
    )
    run_dups = _find_duplicate_runs(uncovered, docs)
    return chunk_dups.selectExpr("*", "true AS is_chunk").union(
        run_dups.selectExpr("*", "false")
    )


def _find_duplicate_runs(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the hashed line runs that are byte-identical to an earlier run."""
    duplicate_hashes = runs.groupBy("hash").count().filter("count > 1").select("hash")
    matches = cluster.checkpoint_and_cleanup(
        runs.join(prepare_for_skew_join(duplicate_hashes), "hash", "left_semi")
    )
    candidates = cluster.checkpoint_and_cleanup(_with_text(matches, docs))

    position = F.struct("row", "first")
    originals = candidates.groupBy("hash", "text").agg(
        F.min(position).alias("original")
    )
    duplicates = cluster.checkpoint_and_cleanup(
        candidates.join(prepare_for_skew_join(originals), ["hash", "text"])
        .filter(position != F.col("original"))
        .select(
            "row",
            "first",
            "last",
            documents.doc_id_from_key("original.row").alias("original_id"),
        )
    )
    release(matches, candidates)
    return duplicates


def dedup_lines(docs: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed_lines`` and the deduplicated ``text`` per row.

    ``n_chunk_lines`` counts the lines removed as part of whole chunks. Lines are split on ``\\n``
    and compared without normalization. The first occurrence of a chunk, by document and then by
    line, is kept. Rows with the same ID and text count as one document and get the same result.
    Null text is returned as an empty string, other columns are not read, and runtime is linear in
    the text length.
    """

    def count_lines(column_name: str) -> Column:
        return F.coalesce(F.array_size(column_name), F.lit(0)).cast("bigint")

    return _remove_duplicate_lines(docs, window, radius).select(
        documents.doc_id_from_key("row").alias("doc_id"),
        F.size(F.split("text", "\n")).cast("bigint").alias("n_lines"),
        count_lines("removed").alias("n_removed_lines"),
        F.coalesce("shortened", "text").alias("text"),
        count_lines("removed_in_chunks").alias("n_chunk_lines"),
    )


def remove_repeated_lines(
    docs: DataFrame, window: int = 2, radius: int = 1, min_words: int = 1
) -> DataFrame:
    """Deduplicate each document's text as in :func:`dedup_lines`, preserving all columns.

    Documents reduced to fewer than ``min_words`` words are dropped. Documents with no removed
    lines are returned unchanged, even if their text is short, null or empty.
    """
    deduped = _remove_duplicate_lines(docs, window, radius)
    is_long_enough = F.regexp_count("shortened", F.lit(WORD_PATTERN)) >= min_words
    return documents.unwrap(
        deduped.filter(F.coalesce(is_long_enough, F.lit(True))), F.col("shortened")
    )


def _extract_short_runs(docs: DataFrame, padded_length: int) -> DataFrame:
    """Return ``row``, ``first``, ``last`` and ``hash`` for runs with exactly two non-blank lines.

    The two lines may be separated by any number of blank lines. Each run is also emitted with
    every combination of surrounding blank lines that fits within ``padded_length`` lines.
    """
    max_padding = padded_length - 2
    paddings = [
        (before, total - before)
        for total in range(max_padding + 1)
        for before in range(total + 1)
    ]

    def build_padded_runs(
        lines: Column, non_blank: Column, before: int, after: int
    ) -> Column:
        def build_run(line_index: Column, i: Column) -> Column:
            first = line_index - before
            last = F.get(non_blank, i + 1) + after
            is_valid = first > F.coalesce(F.get(non_blank, i - 1), F.lit(-1))
            is_valid &= last < F.coalesce(F.get(non_blank, i + 2), F.size(lines))
            if before or after:
                is_valid &= last - first < padded_length
            text_hash = F.xxhash64(
                F.array_join(_slice_lines(lines, first, last), "\n")
            ).alias("hash")
            return F.when(
                is_valid, F.struct(first.alias("first"), last.alias("last"), text_hash)
            )

        return F.transform(non_blank, build_run)

    def build_runs(lines: Column) -> Column:
        non_blank = F.filter(
            _array_indices(lines), lambda i: F.get(lines, i).rlike(WORD_PATTERN)
        )
        return let(
            non_blank,
            lambda indices: F.concat(
                *(build_padded_runs(lines, indices, *pad) for pad in paddings)
            ),
        )

    return _explode_from_lines(docs, build_runs).filter("first IS NOT NULL")


def _with_text(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each run's ``text`` by joining back to its source document."""
    runs_by_doc = runs.groupBy("row").agg(
        F.collect_set(F.struct("first", "last", "hash")).alias("runs")
    )

    def attach_text(lines: Column) -> Column:
        def extract_text(run: Column) -> Column:
            return F.array_join(_slice_lines(lines, run["first"], run["last"]), "\n")

        return F.transform("runs", lambda run: run.withField("text", extract_text(run)))

    texts = docs.select(documents.row_key(), documents.text())
    joined = texts.filter(_may_contain_runs(runs)).join(
        runs_by_doc.hint("merge"), "row"
    )
    return joined.select("row", F.inline_outer(let(F.split("text", "\n"), attach_text)))


def _may_contain_runs(runs: DataFrame) -> Column:
    """Build a Bloom filter predicate so that only documents that may contain a run are shuffled."""
    return might_contain(
        cluster.checkpoint_and_cleanup(runs.select("row").distinct()), ["row"]
    )


def _explode_from_lines(
    docs: DataFrame, extract: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``extract`` to each document's lines and emit one row per struct, keyed by ``row``."""
    structs = let(F.split(documents.text(), "\n"), extract)
    # With an inner explode, Spark would infer a non-empty filter and process every text twice.
    return docs.select(documents.row_key(), "text").select(
        "row", F.inline_outer(structs)
    )


def _remove_duplicate_lines(docs: DataFrame, window: int, radius: int) -> DataFrame:
    """Return wrapped documents with ``removed`` lines and ``shortened`` text, null if unchanged."""

    def collect_line_indices(condition: Column) -> Column:
        runs = F.collect_set(F.when(condition, F.sequence("first", "last")))
        return F.array_distinct(F.flatten(runs))

    duplicates = find_duplicate_chunks(docs, window, radius)
    removals = duplicates.groupBy("row").agg(
        collect_line_indices(F.lit(True)).alias("removed"),
        collect_line_indices(F.col("is_chunk")).alias("removed_in_chunks"),
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(_array_indices(lines), F.col("removed"))
        return F.array_join(
            F.transform(remaining_indices, lambda i: F.get(lines, i)), "\n"
        )

    shortened = F.when(
        F.col("removed").isNotNull(), let(F.split("text", "\n"), join_remaining_lines)
    )
    wrapped = documents.wrap(docs)
    may_have_duplicates = _may_contain_runs(duplicates)
    # The removals grow with the corpus, so use a sort-merge join, not a broadcast or hash join.
    joined = wrapped.filter(may_have_duplicates).join(
        removals.hint("merge"), "row", "left"
    )
    deduped = joined.withColumn("shortened", with_pushdown_barrier(shortened))
    return union_all([deduped, wrapped.filter(~may_have_duplicates)])


def _array_indices(items: Column) -> Column:
    return F.transform(items, lambda _, i: i)


def _slice_lines(lines: Column, first: Column, last: Column) -> Column:
    return F.transform(F.sequence(first, last), lambda i: F.get(lines, i))


def _split_into_chunks(lines: Column, window: int, radius: int) -> Column:
    """Split an array of lines into an array of chunks."""

    def build_chunk(first: Column, last: Column) -> Column:
        chunk_lines = _slice_lines(lines, first, last)
        return F.struct(
            first.alias("first"),
            last.alias("last"),
            F.array_join(chunk_lines, "\n").alias("text"),
            F.size(F.filter(chunk_lines, lambda line: line.rlike(WORD_PATTERN))).alias(
                "worded_lines"
            ),
        )

    def split_at(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: build_chunk(
                start, F.coalesce(F.get(starts, i + 1), F.size(lines)) - 1
            ),
        )

    rolling_hashes = let(
        F.transform(lines, lambda line: F.xxhash64(line)),
        lambda h: _rolling_hash(h, window),
    )
    return let(
        let(rolling_hashes, lambda hashes: _find_chunk_starts(hashes, radius)), split_at
    )


def _rolling_hash(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` lines ending at each line."""

    def rotate_hash(i: Column, lag: int) -> Column:
        value = F.coalesce(F.get(hashes, i - lag), F.lit(0))
        shift = lag % 64
        return F.shiftleft(value, shift).bitwiseOR(
            F.shiftrightunsigned(value, (64 - shift) % 64)
        )

    return F.transform(
        hashes,
        lambda line_hash, i: reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_hash(i, lag)),
            range(1, window),
            line_hash,
        ),
    )


def _find_chunk_starts(hashes: Column, radius: int) -> Column:
    """Return index 0 and the indices whose hash is a strict local minimum within ``radius``."""

    def is_local_minimum(i: Column) -> Column:
        offsets = [offset for offset in range(-radius, radius + 1) if offset]
        return reduce(
            and_, (F.get(hashes, i) < F.get(hashes, i + offset) for offset in offsets)
        )

    return F.filter(
        _array_indices(hashes),
        lambda i: (i == 0) | ((i > radius) & is_local_minimum(i)),
    )
