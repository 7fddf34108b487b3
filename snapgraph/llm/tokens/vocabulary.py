"""Load tokenizer files and encode text, deduplicating words within each batch.

Natural language repeats words so often that copying their IDs is many times faster than re-encoding
them. Texts are therefore split into *chunks* (a word and its leading whitespace) at boundaries where
the tokenizer itself would split, and only the distinct chunks of a batch are encoded. No chunks are
cached across batches, so worker memory does not grow with the corpus vocabulary.
"""

import json
import os
import string
from array import array
from collections.abc import Callable
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from snapgraph.llm.support import buffers, cluster

_CHUNK_BATCH_SIZE = 1 << 16

_TRAILING_PUNCTUATION = frozenset(".,:;!?)")
_LETTER, _STOP, _SPACE = 1, 2, 3
_BYTE_CLASS_TABLE = np.zeros(256, np.uint8)
_BYTE_CLASS_TABLE[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASS_TABLE[list(map(ord, _TRAILING_PUNCTUATION))] = _STOP
_BYTE_CLASS_TABLE[list(string.whitespace.encode())] = _SPACE
_ACCENTED_CONTINUATION_BYTES = [
    char.encode()[1] for char in map(chr, range(0xC0, 0x100)) if char.isalpha()
]

# Pre-tokenizer patterns whose matches never contain whitespace, or trailing punctuation after a letter.
_WORD_PATTERNS = frozenset(
    [r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"]
)

_encoder_cache: WeakKeyDictionary[Broadcast, "ChunkEncoder"] = WeakKeyDictionary()


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def share(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` file, so executors do not need a local copy."""
    cluster.ship_library(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def get_worker_encoder(
    encoder_factory: Callable[[str], "ChunkEncoder"], file: Broadcast
) -> "ChunkEncoder":
    """Return the encoder for a broadcast file, cached until the worker drops the broadcast."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if file not in _encoder_cache:
        _encoder_cache[file] = encoder_factory(file.value)
    return _encoder_cache[file]


class ChunkEncoder:
    """Encoder backed by ``tokenizers`` that adds no special tokens and does not truncate or pad."""

    def __init__(self, file: str):
        self.library = Tokenizer.from_str(file)
        self.library.no_truncation()
        self.library.no_padding()
        self._cuts_after_words = _cuts_after_words(json.loads(file))

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each UTF-8 chunk into a binary value of uint32 token IDs."""
        texts = [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
        encodings = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, offsets = buffers.from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_after_words:
            is_boundary[_find_word_boundaries(data)] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = buffers.to_binary(data, boundaries).dictionary_encode()
        encoded_batches = [
            self.encode_chunks(chunks.dictionary.slice(start, _CHUNK_BATCH_SIZE))
            for start in range(0, len(chunks.dictionary), _CHUNK_BATCH_SIZE)
        ]
        encoded = (
            pa.chunked_array(encoded_batches, pa.binary())
            .cast(pa.large_binary())
            .combine_chunks()
        )
        ids, chunk_offsets = buffers.from_binary(
            encoded.take(chunks.indices), np.uint32
        )
        return ids, chunk_offsets[np.searchsorted(boundaries, offsets)]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of each byte. Both bytes of a letter in U+00C0 to U+00FF count as letters."""
    classes = _BYTE_CLASS_TABLE[data]
    lead_indices = np.flatnonzero(data[:-1] == 0xC3)
    lead_indices = lead_indices[
        np.isin(data[lead_indices + 1], _ACCENTED_CONTINUATION_BYTES)
    ]
    classes[lead_indices] = classes[lead_indices + 1] = _LETTER
    return classes


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the text can safely be split.

    These are where a whitespace run definitely starts, where trailing punctuation follows a letter,
    and where a letter follows a single newline.
    """
    classes = _classify_bytes(data)
    candidates = np.flatnonzero(classes[1:] >= _STOP) + 1
    # In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or with E1 to E3 (three bytes).
    two_back = data.take(candidates - 2, mode="clip")
    three_back = data.take(candidates - 3, mode="clip")
    follows_word = (
        (data[candidates - 1] > 0x20)
        & (two_back != 0xC2)
        & (three_back >> 2 != 0xE0 >> 2)
    )
    word_ends = candidates[
        (classes[candidates - 1] == _LETTER)
        | (follows_word & (classes[candidates] == _SPACE))
    ]
    line_starts = word_ends[data[word_ends] == ord("\n")] + 1
    return np.append(
        word_ends, line_starts[classes.take(line_starts, mode="clip") == _LETTER]
    )


def _cuts_after_words(file: dict) -> bool:
    """Return whether the tokenizer is known to produce the same IDs for a text and for its chunks."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return [] if component is None else component.get(key, [component])

    def preserves_word_boundaries(step: dict) -> bool:
        if step["type"] == "Replace":
            return (step["pattern"], step["content"]) == ({"Regex": r"\s+"}, " ")
        return step["type"] in ("NFC", "Lowercase")

    def splits_words(step: dict) -> bool:
        if step["type"] == "Split":
            drops_unmatched = step["invert"] and step["behavior"] == "Removed"
            return drops_unmatched and step["pattern"].get("Regex") in _WORD_PATTERNS
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True) and not step["add_prefix_space"]
        return False

    def is_single_word(token: dict) -> bool:
        content = token["content"]
        consumes_newline = token["lstrip"] and content[:1].isalpha()
        needs_context = consumes_newline or token["rstrip"] or token["single_word"]
        return (
            content.split() == [content]
            and _TRAILING_PUNCTUATION.isdisjoint(content)
            and not needs_context
        )

    pre_tokenizers = get_steps(file["pre_tokenizer"], "pretokenizers")
    return (
        all(
            map(preserves_word_boundaries, get_steps(file["normalizer"], "normalizers"))
        )
        and any(map(splits_words, pre_tokenizers[:1]))
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(map(is_single_word, file["added_tokens"]))
    )
