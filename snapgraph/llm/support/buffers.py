"""Ragged arrays as flat NumPy values plus offsets: item ``i`` spans ``offsets[i:i + 2]``."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text converted to arrays at a time. The arrays use tens of times as much memory.
SLICE_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the offsets of items with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its item."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def from_binary(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat elements and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    elements = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return elements, (offsets - offsets[0]) // elements.itemsize


def to_binary(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each item into a binary value, which Spark transfers much faster than an array."""
    byte_offsets = np.asarray(offsets, np.int64) * elements.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(elements)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def to_lists(elements: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per item."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``text_bytes`` bytes of ``text``."""
    for batch in batches:
        starts = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        split_points = np.flatnonzero(np.diff(starts // text_bytes, prepend=-1))
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)
            # Arrow would otherwise retain the memory used for this slice for the worker's lifetime.
            pa.default_memory_pool().release_unused()
