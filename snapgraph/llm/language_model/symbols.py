"""Tokenize texts and map the tokens to the symbol IDs used by the network.

A text's tokens are its words, with ASCII letters lowercased, followed by an end token (the empty
string). The most frequent tokens get their own symbols. All others are bucketed into suffix
classes, since a token's last bytes hint at its language and part of speech.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapgraph.llm.support import buffers
from snapgraph.llm.support.words import WordIndex

_SUFFIX_BYTES = 3
_MAX_TOKEN_BYTES = 32


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all texts as bounded-length byte strings, and each text's offsets.

    An overlong token is replaced by a space (which no word contains), its digest and its suffix,
    so it can be counted, held in memory and mapped to a symbol like any other token.
    """
    words = WordIndex(pc.ascii_lower(texts))
    lengths = np.insert(words.ends - words.starts, words.bounds[1:], 0)
    tokens = buffers.to_binary(
        words.data[words.in_word], buffers.sizes_to_offsets(lengths)
    )
    is_long = lengths > _MAX_TOKEN_BYTES
    if is_long.any():
        long_tokens = tokens.filter(is_long).to_pylist()
        hashed_tokens = [
            b" " + sha256(t).digest()[:16] + t[-_SUFFIX_BYTES:] for t in long_tokens
        ]
        tokens = pc.replace_with_mask(tokens, is_long, pa.array(hashed_tokens))
    return tokens, words.bounds + np.arange(len(words.bounds))


def get_suffix_classes(tokens: pa.Array, n_classes: int) -> np.ndarray:
    """Hash each token's last bytes into one of ``n_classes`` buckets."""
    data, offsets = buffers.from_binary(tokens)
    data = np.append(data, np.zeros(_SUFFIX_BYTES, np.uint8))
    lengths = np.diff(offsets)
    hashes = np.zeros(len(tokens), np.int64)
    for i in range(1, _SUFFIX_BYTES + 1):
        hashes = hashes * 257 + data[offsets[1:] - i] * (lengths >= i)
    return hashes % n_classes


@dataclass(frozen=True)
class Vocabulary:
    """The ``common`` tokens by descending frequency, then ``ending_classes`` suffix classes."""

    common: pa.Array
    ending_classes: int

    def __len__(self) -> int:
        return len(self.common) + self.ending_classes

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Return the symbol ID of each token."""
        ids = pc.index_in(tokens, self.common).fill_null(-1).to_numpy()
        return np.where(
            ids >= 0,
            ids,
            len(self.common) + get_suffix_classes(tokens, self.ending_classes),
        )
