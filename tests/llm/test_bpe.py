import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snapgraph.llm import queries
from snapgraph.llm.tokens import bpe
from snapgraph.llm.tokens.merges import MergeTable
from snapgraph.llm.tokens.vocabulary import ChunkEncoder, tokenizer_path
from tests.helpers import read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, collected, make_docs, sort_rows

TOKENIZER_FILES = [queries.BYTE_TOKENIZER, queries.PACKING_TOKENIZER]


def encode_with_library(tokenizer_json, texts):
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def encode_with_encoder(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def make_edge_case_texts():
    """Generate texts that mix whitespace variants, special tokens and random code points."""
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　",
        " ",
        "\n",
        "a",
        "aaaa",
        "The",
        "'s",
        "'",
        "12",
    ]
    fragments += [".", ",", ")"]
    fragments += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "é",
        "é",
        "ΟΣ",
        "İ",
        "日本",
        "😀",
        "===",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(4000)]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts += ["'s ".join(map(chr, rng.choices(code_points, k=8))) for _ in range(1000)]
    return [*texts, "a" * 50_001, " " * 20_000, "".join(rng.choices("acgt", k=50_000))]


@pytest.mark.parametrize("encoder", [bpe.BpeCodec, ChunkEncoder])
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_library(name, encoder):
    tokenizer_json = tokenizer_path(name).read_text("utf-8")
    texts = make_edge_case_texts()
    instance = encoder(tokenizer_json)
    assert encode_with_encoder(instance, texts[:2000]) + encode_with_encoder(
        instance, texts[2000:]
    ) == encode_with_library(tokenizer_json, texts)


def make_latin_texts():
    """Generate texts from the Latin Unicode blocks, including their non-letter characters."""
    rng = random.Random(2)
    chars = [*map(chr, range(0x41, 0x250)), *40 * "aeT×÷é", *60 * " \n.,"]
    return ["".join(rng.choices(chars, k=rng.randrange(40))) for _ in range(5000)]


def with_word_as_token(settings):
    token = {"content": "ae", "id": settings["model"]["vocab"]["ae"]}
    settings["added_tokens"].append(settings["added_tokens"][-1] | token)


def with_token_that_takes_spaces(settings):
    with_word_as_token(settings)
    settings["added_tokens"][-1]["lstrip"] = True


def with_decomposed_accents(settings):
    settings["normalizer"] = {"type": "NFD"}


@pytest.mark.parametrize(
    "change",
    [None, with_word_as_token, with_token_that_takes_spaces, with_decomposed_accents],
)
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_latin_text_encoding_respects_tokenizer_config(name, change):
    settings = json.loads(tokenizer_path(name).read_text("utf-8"))
    if change:
        change(settings)
    tokenizer_json = json.dumps(settings)
    texts = make_latin_texts()
    assert encode_with_encoder(
        bpe.fastest_encoder(tokenizer_json), texts
    ) == encode_with_library(tokenizer_json, texts)


@pytest.mark.parametrize(
    "texts", [[""], ["plain"], ["!?"], ["\n"], ["é"], ["end\n", "start"]]
)
def test_encodes_batches_with_single_chunk_type(texts):
    tokenizer_json = tokenizer_path(queries.PACKING_TOKENIZER).read_text("utf-8")
    assert encode_with_encoder(
        bpe.BpeCodec(tokenizer_json), texts
    ) == encode_with_library(tokenizer_json, texts)


def test_skips_chunking_when_tokenizer_adds_prefix_space():
    settings = json.loads(tokenizer_path(queries.BYTE_TOKENIZER).read_text("utf-8"))
    settings["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(settings)
    texts = ["one\ntwo three", ""]
    assert encode_with_encoder(
        ChunkEncoder(tokenizer_json), texts
    ) == encode_with_library(tokenizer_json, texts)


def test_merges_apply_by_rank_then_left_to_right_within_words():
    a, b, ab, aa, aaaa = range(5)
    table = MergeTable(np.array([(a, b, ab), (a, a, aa), (aa, aa, aaaa)]), 5)
    tokens, offsets = table.apply(
        np.array([a, a, b, a, a, a, a, a, b]), np.array([0, 3, 8, 9])
    )
    assert (tokens.tolist(), offsets.tolist()) == ([a, ab, aaaa, a, b], [0, 2, 4, 5])


def test_encode_decode_round_trip(spark):
    path = tokenizer_path(queries.BYTE_TOKENIZER)
    rows = [*EDGE_CASE_ROWS, (1, "long text<|endoftext|> " * 50_000)]
    encoded = bpe.encode(make_docs(spark, rows).selectExpr("*", "1 AS ids"), path)
    assert collected(bpe.decode(encoded, path)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert collected(bpe.decode(bpe.encode(make_docs(spark, []), path), path)) == []


def test_decoding_arbitrary_ids_matches_library(spark):
    path = tokenizer_path(queries.BYTE_TOKENIZER)
    rng = random.Random(2)
    reference_tokenizer = Tokenizer.from_file(str(path))
    rows = [
        (doc_id, rng.choices([*range(300), 50256, 60000], k=12))
        for doc_id in range(200)
    ]
    expected = [
        (doc_id, reference_tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in rows
    ]
    rows += [(-1, None), (-2, [None, 64, -7])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), path
    )
    assert collected(decoded) == sort_rows([*expected, (-1, ""), (-2, "a")])


def test_query_matches_reference_on_sample_data(spark, sample_folder):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_folder, "documents")
    }
    tokenizer_json = tokenizer_path(queries.BYTE_TOKENIZER).read_text("utf-8")
    assert collected(queries.token_round_trip(spark, sample_folder)) == sort_rows(
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in zip(
            texts, encode_with_library(tokenizer_json, list(texts.values()))
        )
    )
