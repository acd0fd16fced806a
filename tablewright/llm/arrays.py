"""Vectorised NumPy operations on ragged arrays, stored as flat values and the start offset of each segment."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The five primes of the XXH64 hash function.
_XXHASH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SPARK_SEED = 42


def xxhash64(values: np.ndarray) -> np.ndarray:
    """Hash bigints exactly as Spark's `xxhash64` does, so that Python tasks and SQL queries produce the same keys."""
    prime1, prime2, prime3, prime4, prime5 = _XXHASH_PRIMES
    state = (_rotate_left(values.view(np.uint64) * prime2, 31) * prime1) ^ (
        prime5 + np.uint64(_SPARK_SEED + 8)
    )
    return mix64(_rotate_left(state, 27) * prime1 + prime4).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a uint64 bijection in which each output bit depends on every input bit."""
    mixed = values ^ (values >> 33)
    mixed *= _XXHASH_PRIMES[1]
    mixed ^= mixed >> 29
    mixed *= _XXHASH_PRIMES[2]
    mixed ^= mixed >> 32
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer into a new hash."""
    return mix64(hashes + (values.astype(np.uint64) + 1) * _XXHASH_PRIMES[0])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes. The result is indexed by window start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        window_hashes *= _XXHASH_PRIMES[0]
        window_hashes += hashes[shift : shift + num_windows]
    return mix64(window_hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's segment ID and its position within that segment."""
    segment_ids = lengths_to_segment_ids(lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def batch_binary_search(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each [low, high) range for the first position where `predicate` holds, or `high` if there is none.

    The predicate receives the indices of the active ranges and the position to test in each.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) >> 1
        is_match = predicate(active, mid)
        high[active[is_match]] = mid[is_match]
        low[active[~is_match]] = mid[~is_match] + 1
        active = active[low[active] < high[active]]
    return low


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning the codes and distinct values. Unlike `np.unique`, this does not sort."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array in which each element holds the raw bytes of one segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
