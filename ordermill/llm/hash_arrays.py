"""A read-only map from 64-bit hashes to count vectors, stored as memory-mapped sorted arrays.

Each shard is an Arrow file. The leading bits of a hash select a slot of about a dozen entries, and
the next 32 bits are stored in sorted order. The false positive rate is therefore about three per
billion lookups, regardless of map size. Count vectors are dictionary-encoded, so each entry takes
about six bytes.
"""

import fcntl
import shutil
import uuid
from dataclasses import dataclass, replace
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import SparkFiles

from ordermill.llm.arrays import (
    iter_group_spans,
    hash_rows,
    to_list_array,
    sizes_to_offsets,
    argsort_by_shard,
)
from ordermill.storage.folders import arrow_location

# Half of Linux's default per-process limit on memory maps (vm.max_map_count).
MAX_MAPPED_SHARDS = 32_768


class _Shard(NamedTuple):
    slots: (
        np.ndarray
    )  # start offset of each slot in ``suffixes``, plus the final end offset
    suffixes: np.ndarray  # the stored bits of each hash
    codes: np.ndarray  # each hash's index into the distinct count vectors
    rows: (
        np.ndarray
    )  # distinct count vectors, one per row, flattened in column-major order


@dataclass(frozen=True)
class HashArrays:
    """A handle to a sharded map: its location, shard count and number of counts per hash."""

    folder: str
    n_shards: int
    width: int

    def moved_into(self, parent: str) -> "HashArrays":
        """Return a handle to this map after its folder has been moved under ``parent``."""
        return replace(self, folder=f"{parent}/{self.folder.rpartition('/')[2]}")

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash."""
        return hashes % self.n_shards

    def write_shard(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard from ascending ``hashes`` and a ``counts`` matrix with a column per hash.

        The write is atomic and idempotent: a retried task produces identical bytes.
        """
        slot_bits = max(1, len(hashes).bit_length() - 4)
        slots, suffixes = _split(hashes, slot_bits)
        _, unique_indices, codes = np.unique(
            hash_rows(counts), return_index=True, return_inverse=True
        )
        arrays = _Shard(
            slots=sizes_to_offsets(np.bincount(slots, minlength=1 << slot_bits)).astype(
                np.int32
            ),
            suffixes=suffixes,
            codes=codes.astype(np.min_scalar_type(len(unique_indices))),
            rows=counts[:, unique_indices].astype(np.int64).ravel(),
        )
        batch = pa.record_batch(
            [to_list_array(a, [0, len(a)]) for a in arrays], list(_Shard._fields)
        )
        fs, folder = arrow_location(self.folder)
        fs.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, f"{folder}/{shard}.arrow")

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return a matrix with a column of counts per hash, using zeros for missing hashes."""
        # Deduplicate and sort so each hash is looked up once and each shard is read sequentially.
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        order = argsort_by_shard(self.shard_of(unique_hashes))
        keys = unique_hashes[order]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        shard_ids = self.shard_of(keys)
        counts = np.zeros((self.width, len(keys)), np.int64)
        for start, end in iter_group_spans(shard_ids):
            shard = self._open(shard_ids[start])
            key_indices, entry_indices = _search_shard(shard, keys[start:end])
            count_vectors = shard.rows.reshape(self.width, -1)
            counts[:, start + key_indices] = count_vectors.take(
                shard.codes[entry_indices], axis=1
            )
        return counts.take(inverse_order[codes], axis=1)

    def first_counts(self, shard: int) -> np.ndarray:
        """Return the first count of every entry in a shard."""
        arrays = self._open(shard)
        return arrays.rows[arrays.codes]

    def _open(self, shard: int) -> _Shard:
        return _map_shard(f"{self.folder}/{shard}.arrow")


def mappable_path(uri: str) -> str:
    """Return a local path for ``uri``, downloading the file to this executor if it is remote.

    Downloads are cached in the SparkFiles directory, so all workers on an executor share one copy
    and its memory pages. A new executor downloads the file again.
    """
    fs, path = arrow_location(uri)
    if isinstance(fs, LocalFileSystem):
        return path
    cache_path = Path(
        SparkFiles.getRootDirectory(), uuid.uuid5(uuid.NAMESPACE_URL, uri).hex
    )
    with cache_path.with_suffix(".lock").open("w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not cache_path.exists():
            temp_path = cache_path.with_suffix(".draft")
            with fs.open_input_stream(path) as remote, temp_path.open("wb") as file:
                shutil.copyfileobj(remote, file)
            temp_path.rename(cache_path)
    return str(cache_path)


def _split(hashes: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    leading_bits = hashes >> (32 - slot_bits)
    return (leading_bits >> 32).astype(np.int64), leading_bits.astype(np.uint32)


def _search_shard(shard: _Shard, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search. Return the indices of matched hashes and of their entries."""
    slots, targets = _split(hashes, (len(shard.slots) - 1).bit_length() - 1)
    low = shard.slots[slots].astype(np.int64)
    high = shard.slots[slots + 1] - 1
    non_empty = np.flatnonzero(low <= high)
    low = low[non_empty]
    high = high[non_empty]
    targets = targets[non_empty]
    for bit in reversed(range(int((high - low).max(initial=0)).bit_length())):
        probe = np.minimum(low + (1 << bit), high)
        low += (probe - low) * (shard.suffixes[probe] <= targets)
    is_found = shard.suffixes[low] == targets
    return non_empty[is_found], low[is_found]


@lru_cache(MAX_MAPPED_SHARDS)
def _map_shard(uri: str) -> _Shard:
    with pa.memory_map(mappable_path(uri)) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return _Shard(*(column.values.to_numpy() for column in batch.columns))
