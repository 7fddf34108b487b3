"""Tests for the corpus pipeline. All texts and the email address are synthetic."""

import random
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from snapgraph.llm import queries
from snapgraph.llm.support.cluster import checkpoint_and_cleanup
from snapgraph.llm.tokens.vocabulary import tokenizer_path
from tests.helpers import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collected,
    make_docs,
    apply_random_edits,
    sort_rows,
    random_words,
)

OTHER_COLUMNS = [
    "CAST(NULL AS STRING) AS lang",
    "'hot' AS source",
    "CAST(length(text) AS BIGINT) AS n_chars",
    *(
        f"7 AS {name}"
        for name in ("row", "doc", "kept", "leads", "found", "length", "ids")
    ),
]


def make_synthetic_corpus():
    rng = random.Random(1)
    passage = [" ".join(random_words(rng, 8)) for _ in range(30)]
    doc_words = [random_words(rng, 300) for _ in range(6)]
    lines = [" ".join(random_words(rng, 10)) for _ in range(40)]
    return {
        "clean": " ".join(doc_words[0]),
        "junk": " | ".join(doc_words[1]),
        "first with passage": "\n".join([" ".join(doc_words[2]), *passage]),
        "later with passage": "\n".join([*passage, " ".join(doc_words[3])]),
        "original": " ".join(doc_words[4]),
        "near copy": " ".join(apply_random_edits(rng, doc_words[4], 2)),
        "personal": " ".join([*doc_words[5], "jo@example.org"]),
        "many lines": "\n".join(lines),
        "near copy of lines": "\n".join(
            [*lines[:20], "one line of its own", *lines[21:]]
        ),
        "longer than a sequence": " ".join(random_words(rng, 3000)),
    }


def extract_pieces(sequences):
    """Yield the document ID and token IDs of every piece in the packed sequences."""
    for row in collect_dicts(sequences):
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) <= queries.SEQUENCE_TOKENS
        yield from zip(
            row["doc_ids"], map(np.ndarray.tolist, np.split(ids, row["offsets"][1:]))
        )


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.PACKING_TOKENIZER)))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        ids.append(queries.END_OF_DOCUMENT_ID)
        for start in range(0, len(ids), queries.SEQUENCE_TOKENS):
            yield doc_id, ids[start : start + queries.SEQUENCE_TOKENS]


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = make_synthetic_corpus()
    names = list(texts)
    docs = make_docs(spark, list(enumerate(texts.values()))).selectExpr(
        "*", *OTHER_COLUMNS
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    snapshots = [texts]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = checkpoint_and_cleanup(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs, rows = result, collect_dicts(result)
        assert all(row["n_chars"] == len(row["text"]) for row in rows)
        snapshots.append({names[row["doc_id"]]: row["text"] for row in rows})
    assert [
        (
            set(before) - set(after),
            {name for name in after if after[name] != before[name]},
        )
        for before, after in pairwise(snapshots)
    ] == [
        ({"junk"}, set()),
        ({"near copy of lines"}, {"later with passage"}),
        ({"near copy"}, set()),
        (set(), {"personal"}),
    ]

    redacted = [(names.index(name), text) for name, text in snapshots[-1].items()]
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert sort_rows(extract_pieces(sequences)) == sort_rows(expected_pieces(redacted))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage, rows):
    docs = make_docs(spark, rows).selectExpr("*", *OTHER_COLUMNS)
    result = stage(spark, docs, "unused")
    if name == "packing":
        assert sort_rows(extract_pieces(result)) == sort_rows(expected_pieces(rows))
    else:
        expected = {"quality_rules": [], "near_duplicates": set(rows)}.get(name, rows)
        assert result.dtypes == docs.dtypes
        assert collected(result, "doc_id", "text") == sort_rows(expected)
