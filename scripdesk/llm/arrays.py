"""NumPy and Arrow helpers for tasks that process hashed words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        for start, end in chunk_bounds_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def chunk_bounds_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds of consecutive chunks that exceed ``target_size`` by at most their last element."""
    return find_run_bounds((np.cumsum(sizes) - sizes) // target_size)


def find_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, end) bounds of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of distinct words, flattened word indices into them, and each text's word count."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    lengths = np.bincount(
        token_lists.value_parent_indices().to_numpy()[is_nonempty], minlength=len(texts)
    )
    return hashes, encoded.indices.to_numpy()[is_nonempty], lengths


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash with the next word's hash, using the Fibonacci hashing multiplier."""
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(
        0x9E3779B97F4A7C15
    ) + next_hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return np.asarray(pc.list_flatten(column))


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack flat values into a binary column, which Spark can transfer without per-element processing."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def from_binary_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a flat NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
