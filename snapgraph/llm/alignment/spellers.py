"""Adapters that expose token IDs and token bytes for byte-level BPE and SentencePiece tokenizers.

``encode`` takes texts with a leading space and returns their token IDs and per-text offsets.
Special tokens are not added, and special token strings in the input are treated as ordinary text.
"""

import json
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from snapgraph.llm.support import buffers, cluster
from snapgraph.llm.tokens import bpe

_SPACE_MARKER = "\u2581"
_CHUNKS_PER_BATCH = 1 << 16


class ByteLevelTokenizer(bpe.BpeCodec):
    """Adapter for a byte-level BPE file from the ``tokenizers`` library."""

    def __init__(self, file: bytes):
        super().__init__(json.dumps({**json.loads(file), "added_tokens": []}))
        self.spellings, self.cuts_after_words = self._spellings, self._cuts_after_words


class SentencePieceTokenizer:
    """Adapter for a SentencePiece model that adds a leading space to its input."""

    def __init__(self, file: bytes):
        self._model = SentencePieceProcessor(model_proto=file)
        if self._model.normalize("a") != f"{_SPACE_MARKER}a":
            raise ValueError(
                "Only SentencePiece models that add a leading space are supported"
            )
        token_bytes = [
            self._spelling(token_id) for token_id in range(self._model.get_piece_size())
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        preserves_spaces = self._model.normalize(" a  ") == "  a  ".replace(
            " ", _SPACE_MARKER
        )
        spans_words = any(b" " in token.lstrip(b" ") for token in token_bytes)
        self.cuts_after_words = preserves_spaces and not spans_words

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace(_SPACE_MARKER, " ").encode()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts, encoding each distinct word only once if no piece spans words."""
        data, offsets = buffers.from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_after_words:
            is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
            # Don't split off a trailing space: the model would receive an empty string.
            is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = buffers.to_binary(data, boundaries).dictionary_encode()
        words = pc.binary_slice(chunks.dictionary, 1, len(data))
        id_list_type = pa.list_(pa.uint32())
        encoded_batches = [
            self._model.encode(
                words[start : start + _CHUNKS_PER_BATCH].to_pylist(), num_threads=1
            )
            for start in range(0, len(words), _CHUNKS_PER_BATCH)
        ]
        encoded = (
            pa.chunked_array(encoded_batches, id_list_type)
            .combine_chunks()
            .take(chunks.indices)
        )
        chunk_bounds = encoded.offsets.to_numpy().astype(np.int64)
        return (
            encoded.flatten().to_numpy(),
            chunk_bounds[np.searchsorted(boundaries, offsets)],
        )


TokenizerAdapter = ByteLevelTokenizer | SentencePieceTokenizer

_TOKENIZERS_BY_EXTENSION = {
    ".json": ByteLevelTokenizer,
    ".model": SentencePieceTokenizer,
}
_tokenizer_cache: WeakKeyDictionary[Broadcast, TokenizerAdapter] = WeakKeyDictionary()


def share(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast a ``.json`` or ``.model`` tokenizer file so executors don't need a local copy."""
    path = Path(path)
    if path.suffix not in _TOKENIZERS_BY_EXTENSION:
        raise ValueError(
            f"Expected a tokenizer file ending in one of {list(_TOKENIZERS_BY_EXTENSION)}, not '{path}'"
        )
    cluster.ship_library(spark)
    return spark.sparkContext.broadcast((path.suffix, path.read_bytes()))


def in_this_worker(file: Broadcast) -> TokenizerAdapter:
    """Return the tokenizer for a broadcast file, cached until the worker drops the broadcast."""
    if file not in _tokenizer_cache:
        suffix, content = file.value
        _tokenizer_cache[file] = _TOKENIZERS_BY_EXTENSION[suffix](content)
    return _tokenizer_cache[file]
