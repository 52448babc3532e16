"""Helpers for ragged arrays: many short sequences stored as one flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's intermediate arrays are tens of times larger than its input text.
SLICE_BYTES = 2 << 20


def runs(sizes: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling under `batch_size` plus its last item."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // batch_size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def iter_text_slices(
    texts: pa.Array, batch_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in batches of about `batch_bytes` bytes, treating null as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    for batch_slice in runs(pc.binary_length(texts).to_numpy(), batch_bytes):
        yield texts[batch_slice]
    # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Sorting is faster than hashing for fixed-width integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), dtype=bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat `data` and its offsets."""
    offset_buf = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buf, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, truncated or zero-padded to `width`."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
