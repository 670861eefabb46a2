"""NumPy helpers for hashing and for flat arrays of contiguous groups."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of equal-length unsigned integer columns."""
    first, *rest = columns
    hashes = mix64(first)
    for column in rest:
        hashes = mix64(hashes ^ column)
    return hashes


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of rows that differ from the previous row, including the first row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def iter_group_spans(column: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end of each run of equal values."""
    return pairwise([*find_group_starts(column).tolist(), len(column)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return a stable argsort of shard ids. Downcasting them lets NumPy use a radix sort."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def to_list_array(
    values: np.ndarray | pa.Array, offsets: Iterable[int]
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
