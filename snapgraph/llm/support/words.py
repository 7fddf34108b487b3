"""Vectorized word tokenization and n-gram fingerprinting for batches of texts.

Hashes are fast but not collision-resistant, so they are only used to rule out matches. Matches are
confirmed with exact IDs within a task, or with cryptographic digests across tasks.
"""

from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from snapgraph.llm.support import buffers

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The first 128 bits of a SHA-256 digest.
DIGEST_DTYPE = np.dtype("S16")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_TYPICAL_WORD_BYTES = 32
_DIGEST_BATCH_SIZE = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` hashes using prefix doubling."""
    for step in _doubling_steps(length):
        hashes = mix64(hashes[:-step] * HASH_MULTIPLIER + hashes[step:])
    return hashes


def exact_window_ids(ids: np.ndarray, length: int) -> np.ndarray:
    """Assign an ID to every sliding window of ``length`` 32-bit IDs, equal iff the windows match."""
    for step in _doubling_steps(length):
        packed_pairs = ids[:-step].astype(np.int64) << 32 | ids[step:]
        ids = pa.array(packed_pairs).dictionary_encode().indices.to_numpy()
    return ids


def _doubling_steps(length: int) -> list[int]:
    return [
        min(1 << level, length - (1 << level))
        for level in range((length - 1).bit_length())
    ]


class WordIndex:
    """Byte offsets of the words in a batch of non-null texts, stored as UTF-8 in ``data``.

    Word ``i`` spans ``starts[i]:ends[i]``. Text ``t`` spans ``text_starts[t]:text_ends[t]`` and
    contains the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        # Padding separates the texts and allows the last word to be read eight bytes at a time.
        empty = pa.scalar("", texts.type)
        padding = pa.scalar(" " * 8, texts.type)
        self.data, offsets = buffers.from_binary(
            pc.binary_join_element_wise(texts, empty, padding)
        )
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = offsets[:-1]
        self.text_ends = offsets[1:] - 8
        self.bounds = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
        pending = np.arange(len(self))
        for offset in range(0, _TYPICAL_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    @cached_property
    def spaced(self) -> pa.Array:
        """Each word followed by a single space, so that equal word sequences have equal bytes."""
        data = self.data.copy()
        keep_mask = self.in_word.copy()
        data[self.ends], keep_mask[self.ends] = 0x20, True
        return buffers.to_binary(
            data[keep_mask], buffers.sizes_to_offsets(self.ends - self.starts + 1)
        )

    def window_digests(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the :data:`DIGEST_DTYPE` digest of the ``length``-word window at each start."""
        data, offsets = buffers.from_binary(self.spaced)
        text = memoryview(data)
        digests = np.empty(len(starts), DIGEST_DTYPE)
        for batch_start in range(0, len(starts), _DIGEST_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _DIGEST_BATCH_SIZE)
            spans = zip(
                offsets[starts[batch]].tolist(),
                offsets[starts[batch] + length].tolist(),
            )
            full_digests = b"".join(
                [sha256(text[start:end]).digest() for start, end in spans]
            )
            digests[batch] = np.frombuffer(full_digests, DIGEST_DTYPE)[::2]
        return digests


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """For each word, return the number of words from it to the end of its text, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
