"""Pack tokenized documents into training sequences with bounded-space online bin packing.

Each partition keeps a bounded number of windows (bins) open. A piece goes into the best-fitting
window. If none has room, a new one is opened and, at the limit, the fullest is emitted; see Csirik
and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001). Only the windows
still open at the end of a partition are shuffled, to be merged with those of adjacent partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.frames import Batches, map_chunks
from ordermill.llm.tokens import ID_BYTES, WorkerLocal, pack_ids, text_encoder
from ordermill.llm.words import utf8_values
from ordermill.storage.folders import checkpoint

# Number of partitions whose leftover windows are merged by one task.
MERGED_PARTITIONS = 16
# A sequence id consists of the partition id, a flag bit for merged leftovers, and a counter.
PARTITION_SHIFT = 33
SEQUENCES_PER_BATCH = 512

_PLACEMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PLACEMENT_FIELDS, pa.int64()))),
        "is_leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


@dataclass
class Window:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Best-fit bin packer with at most ``max_open`` open windows of ``capacity`` tokens.

    ``open`` lists the open windows, fullest first.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self.capacity = capacity
        self.max_open = max_open
        self.open: list[Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack the pieces in input order, yielding each window as it is closed."""
        room_key = attrgetter("room")
        for piece in pieces:
            index = bisect_left(self.open, piece.length, key=room_key)
            window = (
                self.open.pop(index)
                if index < len(self.open)
                else Window(self.capacity)
            )
            window.pieces.append(piece)
            window.room -= piece.length
            if not window.room:
                yield window
                continue
            if len(self.open) == self.max_open:
                yield self.open.pop(0)
            insort(self.open, window, key=room_key)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 256,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and pack the tokens densely into sequences.

    Returns one row per sequence: a unique ``sequence_id``, up to ``capacity`` unpadded
    ``token_ids`` (see :mod:`ordermill.llm.tokens`), and its ``pieces`` in order. Only documents
    that exceed ``capacity`` are split, into full sequences and a remainder that is packed normally.

    A null or empty text produces only the end id. Every row is packed, even if its integer id is
    null or duplicated. Best-fit ties go to the least recently updated window. Other columns are
    not read, and empty input returns no rows. The layout depends on the input partitioning.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = documents.sparkSession.sparkContext.broadcast(
        WorkerLocal(text_encoder, tokenizer_json)
    )

    def pack_partition(chunks: Batches) -> Batches:
        packer = BestFitPacker(capacity, open_windows)
        pieces = _tokenize_into_pieces(
            chunks, encoder.value.own, pack_ids([end_id]), capacity
        )
        sequence_ids = count(TaskContext.get().partitionId() << PARTITION_SHIFT)
        yield from _build_sequence_batches(
            packer.pack(pieces), sequence_ids, is_leftover=False
        )
        yield from _build_sequence_batches(packer.open, sequence_ids, is_leftover=True)

    def merge_leftovers(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        order = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        pieces = [
            Piece(**row)
            for row in table.sort_by(order).select(Piece._fields).to_pylist()
        ]
        packer = BestFitPacker(capacity, MERGED_PARTITIONS * open_windows)
        windows = [*packer.pack(pieces), *packer.open]
        sequence_ids = count((2 * key[0].as_py() + 1) << (PARTITION_SHIFT - 1))
        return pa.Table.from_batches(
            _build_sequence_batches(windows, sequence_ids, is_leftover=False)
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA).toDDL()
    texts = documents.select(F.col(id_col).cast("long"), text_col).toDF(
        "doc_id", "text"
    )
    # Checkpoint so that texts are tokenized once and executor loss cannot change any placement.
    packed = checkpoint(
        map_chunks(texts, pack_partition, schema), partition_by="is_leftover"
    )

    merge_group = F.expr(
        f"shiftright(sequence_id, {PARTITION_SHIFT}) div {MERGED_PARTITIONS}"
    )
    leftovers = explode_pieces(packed.where("is_leftover")).groupBy(merge_group)
    merged = leftovers.applyInArrow(merge_leftovers, schema)
    return packed.where("NOT is_leftover").union(merged).drop("is_leftover")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``token_ids`` sliced from the packed sequence.

    ``start`` is the piece's token offset in the document, and ``offset`` is that in the sequence.
    """
    token_ids = F.expr(
        f"substring(token_ids, offset * {ID_BYTES} + 1, length * {ID_BYTES})"
    )
    pieces = sequences.select("sequence_id", F.inline("pieces"), "token_ids")
    return pieces.withColumn("token_ids", token_ids)


def _tokenize_into_pieces(
    chunks: Batches, encode: Callable[[bytes], bytes], end_token: bytes, capacity: int
) -> Iterator[Piece]:
    for chunk in chunks:
        for doc_id, text in zip(
            chunk["doc_id"].to_pylist(), utf8_values(chunk["text"])
        ):
            token_ids = encode(text) + end_token
            n_tokens = len(token_ids) // ID_BYTES
            for start in range(0, n_tokens, capacity):
                piece_bytes = token_ids[
                    start * ID_BYTES : (start + capacity) * ID_BYTES
                ]
                yield Piece(
                    doc_id, start, len(piece_bytes) // ID_BYTES, n_tokens, piece_bytes
                )


def _build_sequence_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], is_leftover: bool
) -> Batches:
    for batch in batched(windows, SEQUENCES_PER_BATCH):
        columns = [
            [next(sequence_ids) for _ in batch],
            [b"".join(piece.token_ids for piece in window.pieces) for window in batch],
            [list(_iter_placements(window)) for window in batch],
            [is_leftover] * len(batch),
        ]
        yield pa.record_batch(columns, schema=_SEQUENCE_SCHEMA)


def _iter_placements(window: Window) -> Iterator[tuple]:
    offset = 0
    for piece in window.pieces:
        yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset
        offset += piece.length
