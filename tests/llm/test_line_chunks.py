import random
import re
from itertools import combinations, pairwise

import xxhash
from pyspark.sql import functions as F

from snapgraph.llm import line_chunks, queries
from snapgraph.llm.support.documents import WORD_PATTERN
from tests.helpers import get_physical_plan, collect_dicts, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collected,
    make_docs,
    sort_rows,
    random_words,
)


def random_lines(rng, count):
    return [" ".join(random_words(rng, 6)) for _ in range(count)]


def chunks_of(lines):
    """Return each chunk's first and last line index, splitting before local minima of the rolling hash."""
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
    rotated = [0, *((value << 1 | value >> 63) % 2**64 for value in hashes)]
    rolling = [
        ((current ^ previous) + 2**63) % 2**64
        for current, previous in zip(hashes, rotated)
    ]
    boundaries = [
        i
        for i in range(2, len(lines) - 1)
        if rolling[i - 1] > rolling[i] < rolling[i + 1]
    ]
    return [(first, end - 1) for first, end in pairwise([0, *boundaries, len(lines)])]


def short_runs_of(lines):
    non_blank = [i for i, line in enumerate(lines) if re.search(WORD_PATTERN, line)]
    nearby_pairs = {(i, i + step) for step in (1, 2) for i in range(len(lines) - step)}
    return sorted(nearby_pairs.union(pairwise(non_blank)))


def find_duplicate_lines(lines, get_runs):
    seen = set()
    removed = {doc_id: set() for doc_id in lines}
    for doc_id, doc_lines in sorted(lines.items()):
        for first, last in get_runs(doc_lines):
            run = tuple(doc_lines[first : last + 1])
            if (
                run in seen
                and sum(bool(re.search(WORD_PATTERN, line)) for line in run) > 1
            ):
                removed[doc_id].update(range(first, last + 1))
            seen.add(run)
    return removed


def deduplicate_lines(rows):
    lines = {doc_id: text.split("\n") for doc_id, text in rows}
    chunk_dups = find_duplicate_lines(lines, chunks_of)
    short_run_dups = find_duplicate_lines(lines, short_runs_of)
    for doc_id, doc_lines in lines.items():
        removed = chunk_dups[doc_id] | short_run_dups[doc_id]
        remaining = [line for i, line in enumerate(doc_lines) if i not in removed]
        yield doc_id, len(doc_lines), len(removed), "\n".join(remaining), len(
            chunk_dups[doc_id]
        )


def test_chunks_cover_long_text_and_are_shift_resistant(spark):
    lines = random_lines(random.Random(1), 50_000)
    docs = make_docs(spark, [(1, "\n".join(lines)), (2, "\n".join(["new", *lines]))])
    chunks = sorted(
        collected(line_chunks.extract_chunks(docs), "row.doc_id", "first", "text")
    )
    original, shifted = (
        [text for doc_id, _, text in chunks if doc_id == target_id]
        for target_id in (1, 2)
    )
    assert "\n".join(original) == "\n".join(lines)
    assert 2.9 < len(lines) / len(original) < 3.1
    assert len(set(original) - set(shifted)) <= 2


def test_keeps_only_first_occurrence_of_shifted_passage(spark, like_a_cluster):
    rng = random.Random(2)
    passage = random_lines(rng, 40)
    unique_lines = {doc_id: random_lines(rng, doc_id + 3) for doc_id in range(30)}
    rows = [
        (n, "\n".join(lines[:n] + passage + lines[n:]))
        for n, lines in unique_lines.items()
    ]
    rows.append((30, "\n".join(3 * random_lines(rng, 20))))
    docs = make_docs(spark, rows)
    actual = sorted(collected(line_chunks.dedup_lines(docs)))
    assert actual == sorted(deduplicate_lines(rows))
    assert actual[0][2] == 0 and all(
        n_chunk_lines >= 25 for *_, n_chunk_lines in actual[1:]
    )
    assert all(
        set(unique_lines[n]) <= set(text.split("\n"))
        for n, _, _, text, _ in actual[:30]
    )


def test_removes_short_boilerplate_regardless_of_chunk_boundaries(spark):
    rng = random.Random(3)
    notice = random_lines(rng, 2)
    footer = random_lines(rng, 3)
    unique_lines = [random_lines(rng, 8) for _ in range(100)]
    rows = [
        (n, "\n".join(lines[:4] + notice + lines[4:] + footer))
        for n, lines in enumerate(unique_lines)
    ]
    actual = sorted(
        collected(line_chunks.dedup_lines(make_docs(spark, rows)), "doc_id", "text")
    )
    assert actual == [rows[0], *enumerate(map("\n".join, unique_lines[1:]), 1)]


def test_fully_removes_single_duplicate_passage_of_any_length_and_spacing(spark):
    rng = random.Random(4)
    rows, expected = [], []
    for n in range(56):
        passage = ("\n" * (1 + n % 4)).join(random_lines(rng, 2 + n % 7))
        lines_a = random_lines(rng, 6)
        lines_b = random_lines(rng, 6)
        rows.append((2 * n, "\n".join([*lines_a[:3], passage, *lines_a[3:]])))
        rows.append(
            (
                2 * n + 1,
                "\n".join([*lines_b[: n % 3 * 3], passage, *lines_b[n % 3 * 3 :]]),
            )
        )
        expected += [rows[-2], (2 * n + 1, "\n".join(lines_b))]
    actual = line_chunks.dedup_lines(make_docs(spark, rows))
    assert sorted(collected(actual, "doc_id", "text")) == expected


def test_remaining_words_match_brute_force(spark):
    rng = random.Random(5)
    choices = [*"abcdefghijkl", *6 * [""], " "]
    texts = [rng.choices(choices, k=rng.randint(1, 20)) for _ in range(60)]
    seen, expected = set(), []
    for lines in texts:
        removed = set()
        for first, end in combinations(range(len(lines) + 1), 2):
            run = "\n".join(lines[first:end])
            if run in seen and len(run.split()) > 1:
                removed.update(range(first, end))
            seen.add(run)
        expected.append(
            " ".join(lines[i] for i in range(len(lines)) if i not in removed).split()
        )
    actual = line_chunks.dedup_lines(make_docs(spark, enumerate(map("\n".join, texts))))
    assert [
        text.split() for _, text in sorted(collected(actual, "doc_id", "text"))
    ] == expected


def test_collapses_three_or_more_consecutive_identical_lines(spark):
    counts = (3, 4, 181)
    rows = [
        (n, "\n".join([f"head {n}", *n * [f"echo {n}"], f"tail {n}"]))
        for n in (2, *counts)
    ]
    actual = line_chunks.dedup_lines(make_docs(spark, rows))
    assert sorted(collected(actual, "doc_id", "n_removed_lines", "text")) == [
        (2, 0, rows[0][1]),
        *((n, n - 1, f"head {n}\necho {n}\ntail {n}") for n in counts),
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("bigint"))
    docs = make_docs(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nb")])
    actual = line_chunks.dedup_lines(docs)
    assert collected(actual, "doc_id", "text") == [(1, "a\nb"), (2, "a\nB"), (3, "")]


def test_preserves_edge_case_rows_single_lines_and_extra_columns(spark):
    preserved_rows = [
        *EDGE_CASE_ROWS,
        (1, "a\nb"),
        (1, "a\nb"),
        (3, "alone\n\n"),
        (4, "alone\n\n"),
    ]
    docs = make_docs(spark, [*preserved_rows, (2, "a\nb"), (None, "a\nb")])
    deduplicated = line_chunks.remove_repeated_lines(
        docs.selectExpr("*", "1 AS removed", "2 AS `a.b`")
    )
    assert deduplicated.columns == ["doc_id", "text", "removed", "a.b"]
    assert collected(deduplicated) == sort_rows((*row, 1, 2) for row in preserved_rows)
    assert collected(line_chunks.dedup_lines(make_docs(spark, []))) == []


def test_query_matches_reference_on_sample_data(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_folder, "documents")
    ]
    actual = queries.deduplicated_lines(spark, sample_folder)
    assert collected(actual) == sort_rows(deduplicate_lines(rows))
    assert any(row["n_chunk_lines"] for row in collect_dicts(actual))
    assert not re.search("Python|Arrow", get_physical_plan(actual))
