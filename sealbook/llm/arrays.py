"""Array helpers for executor-side code. A ragged array is stored as flat values and row sizes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 4 << 20

# Estimated per-row overhead, so that blocks of empty texts are also bounded in size.
ROW_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices of whole texts, about ``block_bytes`` per slice, to bound memory usage."""
    starts = offsets(byte_lengths(texts) + ROW_BYTES)[:-1]
    boundaries = np.flatnonzero(np.diff(starts // block_bytes, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(texts)])
    ]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in block_slices(batch[column], block_bytes):
            yield batch[block_slice]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each row of a ragged array as one binary value."""
    bounds = (offsets(sizes) * values.itemsize).astype(np.int32)
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> np.ndarray:
    """Reinterpret the bytes of a binary or string column as one flat array of ``dtype``."""
    parts = [np.empty(0, np.uint8)]
    for chunk in filter(len, pa.chunked_array(column).cast(pa.large_binary()).chunks):
        _, bounds, data = chunk.buffers()
        start, stop = np.frombuffer(bounds, np.int64)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        parts.append(np.frombuffer(data or b"", np.uint8)[start:stop])
    return (parts[1] if len(parts) == 2 else np.concatenate(parts)).view(dtype)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = byte_lengths(words) > 0
    parents = pc.list_parent_indices(word_lists).to_numpy()
    return words.filter(is_nonempty), np.bincount(
        parents[is_nonempty], minlength=len(texts)
    )


def hash_each(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def hash_repeated_strings(strings: pa.Array) -> np.ndarray:
    """Like ``hash_each``, but hash each distinct string once. Suits low-cardinality input."""
    encoded = strings.dictionary_encode()
    return hash_each(encoded.dictionary)[encoded.indices.to_numpy()]


def combine(*arrays: np.ndarray | int) -> np.ndarray:
    """Combine arrays element-wise into well-mixed 64-bit hashes. Argument order matters."""
    mixed = np.zeros(1, np.uint64)
    for array in arrays:
        mixed = (mixed ^ (mixed >> 29)) * _GOLDEN_GAMMA + np.asarray(array).astype(
            np.uint64, copy=False
        )
    mixed = (mixed ^ (mixed >> 30)) * _MIX_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_2
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, window_offsets: Iterable[int]) -> np.ndarray:
    """Hash the values at ``window_offsets`` from each position, zero-padding past the end."""
    window_offsets = list(window_offsets)
    padded = np.concatenate([hashes, np.zeros(max(window_offsets), np.uint64)])
    return combine(
        *(padded[offset : offset + len(hashes)] for offset in window_offsets)
    )


def window_starts(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every window that fits within one row, and the window count per row."""
    window_counts = np.maximum(sizes - length + 1, 0)
    return concat_ranges(offsets(sizes)[:-1], window_counts), window_counts


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    return pd.Series(values, copy=False).duplicated(keep=False).to_numpy()


def is_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each value."""
    return ~pd.Series(values, copy=False).duplicated().to_numpy()
