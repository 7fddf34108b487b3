"""Align the tokens of two tokenizers using as-of joins on their byte offsets.

Two tokens overlap if and only if one starts within the other. An as-of join matches each token's
start offset to the other tokenizer's token that covers it, and the union of both join directions
gives all *links* (overlapping token pairs). A *group* is a minimal span that both tokenizers decode
to the same bytes; it ends wherever two linked tokens end at the same offset.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.alignment import spellers
from snapgraph.llm.support import buffers, documents

# A token ID pair is packed into one integer: A's ID shifted left by this many bits, plus B's ID.
ID_BITS = 32

_SCHEMA = """doc_id bigint, a_ids array<int>, b_ids array<int>, link_a array<int>,
    link_b array<int>, n_groups bigint, groups string, pairs array<bigint>, pair_links array<int>"""

# Each byte of text takes about 100 bytes of memory in the token and link tables.
_SLICE_BYTES = 1 << 20
_SPACE_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")

# Delimiters after an ID in ``groups``: between IDs, between A and B, between groups, at the end.
_ID_SUFFIXES = (",", "|", ";", "")


def align(
    docs: DataFrame, tokenizer_a: str | Path, tokenizer_b: str | Path
) -> DataFrame:
    """Tokenize each text, prefixed with a space, with both tokenizers and align the tokens.

    Each output row contains:

    - ``doc_id``, ``a_ids`` and ``b_ids``.
    - ``link_a`` and ``link_b``: zero-based indices of all overlapping token pairs, in text order.
    - ``n_groups``, and ``groups`` with their token IDs, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``pairs``: distinct linked ID pairs, ascending, and ``pair_links``: the link count of each.

    Each tokenizer is a byte-level BPE ``.json`` file or a SentencePiece ``.model``. A text yields
    no tokens if it is null or empty, or does not round-trip byte for byte through both tokenizers.
    Duplicate rows are preserved, other columns are not read, and empty input gives empty output.
    No shuffle is required. Long texts are aligned in chunks split at word boundaries, unless
    either tokenizer has tokens that span words.
    """
    broadcasts = [
        spellers.share(docs.sparkSession, path) for path in (tokenizer_a, tokenizer_b)
    ]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches, _SLICE_BYTES):
            tokenizers = list(map(spellers.in_this_worker, broadcasts))
            # Only the last text in a slice can exceed the slice size.
            n_short = len(batch) - (batch["text"][-1].as_buffer().size > _SLICE_BYTES)
            for rows, align_fn in (
                (batch[:n_short], _align_texts),
                (batch[n_short:], _align_long_text),
            ):
                if len(rows):
                    yield pa.record_batch(
                        {"doc_id": rows["doc_id"], **align_fn(rows["text"], tokenizers)}
                    )

    prefixed_text = F.when(
        documents.text() != "", F.concat(F.lit(" "), documents.text())
    ).otherwise("")
    return docs.select(documents.doc_id(), prefixed_text.alias("text")).mapInArrow(
        align_partition, _SCHEMA
    )


@dataclass(frozen=True)
class _TokenBatch:
    """One tokenizer's output for a batch of texts. Byte offsets are cumulative across texts."""

    ids: np.ndarray
    n_ids: int
    bounds: np.ndarray
    docs: np.ndarray
    offsets: np.ndarray

    def table(self, index_col: str) -> pd.DataFrame:
        columns = {
            "doc": self.docs,
            "start": self.offsets[:-1],
            index_col: np.arange(len(self.ids)),
        }
        return pd.DataFrame(columns, copy=False)


def _tokenize(
    texts: pa.Array, tokenizers: list[spellers.TokenizerAdapter]
) -> Iterator[_TokenBatch]:
    """Yield each tokenizer's tokens for the texts that round-trip through all tokenizers."""
    encoded = [tokenizer.encode(texts) for tokenizer in tokenizers]
    is_lossless = np.ones(len(texts), bool)
    token_sizes = []
    for tokenizer, (ids, bounds) in zip(tokenizers, encoded, strict=True):
        data, offsets = buffers.from_binary(tokenizer.spellings.take(ids))
        decoded = buffers.to_binary(data, offsets[bounds])
        is_lossless &= pc.equal(decoded, texts.cast(pa.binary())).to_numpy(False)
        token_sizes.append(np.diff(offsets))
    for tokenizer, (ids, bounds), sizes in zip(
        tokenizers, encoded, token_sizes, strict=True
    ):
        is_valid = np.repeat(is_lossless, np.diff(bounds))
        bounds = buffers.sizes_to_offsets(np.diff(bounds) * is_lossless)
        doc_indices = buffers.parent_indices(bounds)
        offsets = buffers.sizes_to_offsets(sizes[is_valid])
        yield _TokenBatch(
            ids[is_valid].view(np.int32),
            len(tokenizer.spellings),
            bounds,
            doc_indices,
            offsets,
        )


def _align_long_text(
    texts: pa.Array, tokenizers: list[spellers.TokenizerAdapter]
) -> dict:
    """Align a single long text chunk by chunk and concatenate the results."""
    can_split = all(tokenizer.cuts_after_words for tokenizer in tokenizers)
    parts = []
    for chunk in _split_text(texts[0].as_py()) if can_split else texts.to_pylist():
        parts.append(pa.record_batch(_align_texts(pa.array([chunk]), tokenizers)))
        if not parts[-1]["n_groups"][0].as_py():
            return _align_texts(pa.array([""]), tokenizers)

    def concat_column(name: str, offset_by: str | None = None) -> np.ndarray:
        sizes = [len(part[offset_by].values) if offset_by else 0 for part in parts]
        parts_with_offsets = zip(parts, buffers.sizes_to_offsets(sizes).tolist())
        return np.concatenate(
            [
                part[name].values.to_numpy() + offset
                for part, offset in parts_with_offsets
            ]
        )

    def to_single_row(values: np.ndarray | pa.Array) -> pa.Array:
        return buffers.to_lists(values, [0, len(values)])

    pairs, pair_indices = np.unique(concat_column("pairs"), return_inverse=True)
    return {
        "a_ids": to_single_row(concat_column("a_ids")),
        "b_ids": to_single_row(concat_column("b_ids")),
        "link_a": to_single_row(concat_column("link_a", offset_by="a_ids")),
        "link_b": to_single_row(concat_column("link_b", offset_by="b_ids")),
        "n_groups": [sum(part["n_groups"][0].as_py() for part in parts)],
        "groups": pc.binary_join(
            to_single_row(pa.concat_arrays([part["groups"] for part in parts])), ";"
        ),
        "pairs": to_single_row(pairs),
        "pair_links": to_single_row(
            np.bincount(pair_indices, concat_column("pair_links")).astype(np.int32)
        ),
    }


def _split_text(text: str) -> Iterator[str]:
    start = 0
    while boundary := _SPACE_BETWEEN_WORDS.search(text, start + _SLICE_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _align_texts(texts: pa.Array, tokenizers: list[spellers.TokenizerAdapter]) -> dict:
    a, b = _tokenize(texts, tokenizers)
    link_a, link_b = _find_links(a, b)
    link_bounds = np.searchsorted(link_a, a.bounds)
    doc_indices = a.docs[link_a]
    group_ends = np.flatnonzero(a.offsets[link_a + 1] == b.offsets[link_b + 1])
    return {
        "a_ids": buffers.to_lists(a.ids, a.bounds),
        "b_ids": buffers.to_lists(b.ids, b.bounds),
        "link_a": buffers.to_lists(
            (link_a - a.bounds[doc_indices]).astype(np.int32), link_bounds
        ),
        "link_b": buffers.to_lists(
            (link_b - b.bounds[doc_indices]).astype(np.int32), link_bounds
        ),
        "n_groups": np.diff(np.searchsorted(group_ends, link_bounds)),
        "groups": _format_groups(a, b, link_a[group_ends], link_b[group_ends]),
        **_count_pairs(a, b, link_a, link_b),
    }


def _find_links(a: _TokenBatch, b: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of each link, in text order."""
    a_tokens, b_tokens = a.table("a"), b.table("b")
    asof_joins = (
        pd.merge_asof(left, right, on="start", by="doc", direction="backward")
        for left, right in ((a_tokens, b_tokens), (b_tokens, a_tokens))
    )
    packed_links = [
        joined["a"].to_numpy() << 32 | joined["b"].to_numpy() for joined in asof_joins
    ]
    # A stable sort merges the two sorted halves in linear time.
    links = np.sort(np.concatenate(packed_links), kind="stable")
    links = links[np.diff(links, prepend=-1) > 0]
    return links >> 32, links & 0xFFFFFFFF


@cache
def _build_id_strings(n_ids: int) -> pa.Array:
    return pa.array(
        [f"{token_id}{suffix}" for token_id in range(n_ids) for suffix in _ID_SUFFIXES]
    )


def _format_groups(
    a: _TokenBatch, b: _TokenBatch, last_a: np.ndarray, last_b: np.ndarray
) -> pa.Array:
    """Build each text's ``groups`` string from the indices of each group's last A and B tokens."""
    entries_a = a.ids * len(_ID_SUFFIXES)
    entries_b = b.ids * len(_ID_SUFFIXES)
    is_last_group = last_b + 1 == b.bounds[b.docs[last_b] + 1]
    entries_a[last_a] += _ID_SUFFIXES.index("|")
    entries_b[last_b] += np.where(
        is_last_group, _ID_SUFFIXES.index(""), _ID_SUFFIXES.index(";")
    )

    group_sizes = np.column_stack(
        [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
    )
    is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
    entries = np.empty(len(is_a), np.int32)
    entries[is_a], entries[~is_a] = entries_a, entries_b
    data, offsets = buffers.from_binary(
        _build_id_strings(max(a.n_ids, b.n_ids)).take(entries)
    )
    return buffers.to_binary(data, offsets[a.bounds + b.bounds]).view(pa.string())


def _count_pairs(
    a: _TokenBatch, b: _TokenBatch, link_a: np.ndarray, link_b: np.ndarray
) -> dict[str, pa.Array]:
    keys = (a.docs[link_a] * a.n_ids + a.ids[link_a]) * b.n_ids + b.ids[link_b]
    keys, n_links = np.unique(keys, return_counts=True)
    keys, b_ids = np.divmod(keys, b.n_ids)
    doc_indices, a_ids = np.divmod(keys, a.n_ids)
    bounds = np.searchsorted(doc_indices, np.arange(len(a.bounds)))
    return {
        "pairs": buffers.to_lists(a_ids << ID_BITS | b_ids, bounds),
        "pair_links": buffers.to_lists(n_links.astype(np.int32), bounds),
    }
