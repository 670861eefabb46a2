"""Shuffle narrow integer records in compressed blocks instead of row by row.

A corpus has about as many distinct n-grams as words. As Spark rows they take several times the
size of the text, so each task packs all records for the same shard into a single binary value.
"""

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.arrays import (
    iter_group_spans,
    find_group_starts,
    mix64,
    sizes_to_offsets,
    argsort_by_shard,
)

BLOCK_SCHEMA = "shard int, block binary"
# With more shards than this, a task would have only a few records per shard.
MAX_DIRECT_SHARDS = 16_384
# Above this many shards, a task processes several shards sequentially.
MAX_TASKS = 200_000

type Reducer = Callable[[int, np.ndarray], Iterable[pa.RecordBatch]]


class BlockShuffle:
    """Shuffles records, given as columns of 64-bit integers, to the task for their shard.

    High shard counts use a two-stage shuffle to keep blocks large at any scale: a task sends all
    records for a range of shards to one relay shard in that range, which forwards them.
    """

    def __init__(self, n_shards: int) -> None:
        self.n_shards = n_shards
        self._span = math.isqrt(n_shards) if n_shards > MAX_DIRECT_SHARDS else 1

    def scatter(
        self, shards: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows.

        Records compress best when sorted by the first column.
        """
        if self._span == 1:
            return pack(shards, columns)
        range_starts = (shards // self._span * self._span).astype(np.uint64)
        # Seed the hash from the records so that a retried task chooses the same relays.
        hashes = mix64(range_starts + mix64(columns[0]).sum())
        relays = range_starts + hashes % np.minimum(
            self._span, self.n_shards - range_starts
        )
        return pack(relays, [*columns, shards])

    def reduce(
        self,
        blocks: DataFrame,
        n_columns: int,
        reducer: Reducer,
        schema: str = BLOCK_SCHEMA,
    ) -> DataFrame:
        """Shuffle blocks and call ``reducer`` with each shard's id and records, even if empty."""
        if self._span > 1:
            blocks = self._by_shard(blocks, n_columns + 1, _relay_records, BLOCK_SCHEMA)
        return self._by_shard(blocks, n_columns, reducer, schema)

    def _by_shard(
        self, blocks: DataFrame, n_columns: int, reducer: Reducer, schema: str
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def reduce_shard(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            records = unpack_blocks(group["block"].drop_null().to_pylist(), n_columns)
            return pa.Table.from_batches(reducer(key[0].as_py(), records), arrow_schema)

        all_shards = blocks.sparkSession.range(self.n_shards, numPartitions=1)
        padded = blocks.union(all_shards.selectExpr("int(id)", "NULL"))
        # Blocks are small but expensive to process, so AQE must not coalesce these partitions.
        partitioned = padded.repartitionById(min(self.n_shards, MAX_TASKS), "shard")
        return partitioned.groupBy("shard").applyInArrow(reduce_shard, schema)


def pack(shards: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Pack records into one compressed block per shard, delta-encoding the first column.

    Values are split into byte planes by significance, and all-zero high-order planes are omitted.
    """
    order = argsort_by_shard(shards)
    shards, starts = shards[order], find_group_starts(shards[order])
    first_column = columns[0][order].astype(np.uint64)
    deltas = np.diff(first_column, prepend=np.uint64(0))
    deltas[starts] = first_column[starts]
    planes = [
        _to_byte_planes(deltas),
        *(_to_byte_planes(column[order]) for column in columns[1:]),
    ]
    widths = bytes(map(len, planes))
    stacked = np.concatenate(planes)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [
        widths + compress(stacked[:, a:b].tobytes())
        for a, b in iter_group_spans(shards)
    ]
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def unpack_blocks(blocks: Iterable[bytes], n_columns: int) -> np.ndarray:
    """Decode blocks into an unsigned integer matrix of shape ``(n_columns, n_records)``."""
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed = [
        (block[:n_columns], decompress(block[n_columns:])) for block in blocks
    ]
    offsets = sizes_to_offsets(
        np.array([len(data) // sum(widths) for widths, data in decompressed], int)
    )
    columns = np.zeros((n_columns, offsets[-1]), "<u8")
    byte_view = columns.view(np.uint8).reshape(*columns.shape, 8)
    for (widths, data), start, end in zip(decompressed, offsets, offsets[1:]):
        planes = iter(np.frombuffer(data, np.uint8).reshape(-1, end - start))
        for column, width in enumerate(widths):
            for byte in range(width):
                byte_view[column, start:end, byte] = next(planes)
        np.cumsum(columns[0, start:end], out=columns[0, start:end])
    return columns


def _relay_records(_relay: int, records: np.ndarray) -> list[pa.RecordBatch]:
    *columns, shards = records.take(np.argsort(records[0]), axis=1)
    return [pack(shards, columns)]


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    values = column.astype("<u8", copy=False)
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
