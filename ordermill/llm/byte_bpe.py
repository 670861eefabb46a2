"""Byte-level BPE using a rank table, in roughly linear time in the longest pre-token's length.

BPE repeatedly merges the adjacent tokens whose concatenated bytes have the lowest rank. Rescanning
for that pair after each merge is quadratic, which stalls on a line of dashes or a base64 blob. This
implementation keeps tokens in a linked list and candidate merges in a bucket queue keyed by rank.
A three-level bitmap finds the lowest non-empty bucket. Entries invalidated by a merge are deleted
lazily: they stay in the queue and are skipped when popped.
"""

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.llm.arrays import to_list_array, sizes_to_offsets
from ordermill.llm.frames import Batches, map_chunks, temp_column_name
from ordermill.llm.tokens import ID_BYTES, PieceCache
from ordermill.llm.words import utf8_values

# The published pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class RankQueue:
    """A bucket priority queue of positions, keyed by rank.

    Each set bit in ``low`` marks a non-empty bucket. Each set bit in ``middle`` and ``top`` marks a
    non-zero word in the level below.
    """

    def __init__(self, n_ranks: int) -> None:
        self.buckets: defaultdict[int, list[int]] = defaultdict(list)
        self.low = [0] * (n_ranks // 64 + 1)
        self.middle = [0] * (n_ranks // 64**2 + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        """Add an entry. Safe to call while the queue is being drained."""
        bucket = self.buckets[rank]
        if not bucket:
            self.low[rank >> 6] |= 1 << (rank & 63)
            self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)
        heappush(bucket, position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop entries by lowest rank, then leftmost position, until the queue is empty."""
        buckets = self.buckets
        low = self.low
        middle = self.middle
        while top := self.top:
            # ``word & -word`` isolates the lowest set bit, and ``word & word - 1`` clears it.
            mid_idx = (top & -top).bit_length() - 1
            low_idx = (
                mid_idx << 6 | (middle[mid_idx] & -middle[mid_idx]).bit_length() - 1
            )
            rank = low_idx << 6 | (low[low_idx] & -low[low_idx]).bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                low[low_idx] &= low[low_idx] - 1
                if not low[low_idx]:
                    middle[mid_idx] &= middle[mid_idx] - 1
                    if not middle[mid_idx]:
                        self.top &= top - 1
            yield rank, position


class BytePairCodec:
    """A BPE encoder and decoder built from a rank file with a base64 token and rank per line."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        fields = rank_file.split()
        self.ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in self.ranks.items()}
        tokens = [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]
        self._tokens = pa.array(tokens, pa.binary())
        self._lengths = [len(token or b"") for token in tokens]
        self._split = regex.compile(pattern).findall
        self._queue = RankQueue(len(tokens))
        self._cache = PieceCache(lambda piece: self.merge(piece.encode()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, merging each split pattern match independently."""
        packed = [
            b"".join(
                map(self._cache.__getitem__, self._split(text.decode(errors="replace")))
            )
            for text in utf8_values(texts)
        ]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // ID_BYTES
        return to_list_array(
            np.frombuffer(b"".join(packed), "<i4"), sizes_to_offsets(sizes)
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        joined = pc.binary_join(to_list_array(tokens, sizes_to_offsets(sizes)), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    def merge(self, piece: bytes) -> list[int]:
        """Merge one pre-token into token ids. Tokens are indexed by their starting byte offset."""
        get_rank = self.ranks.get
        lengths = self._lengths
        push = self._queue.push
        size = len(piece)
        if (piece_rank := get_rank(piece)) is not None:
            return [piece_rank]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        for left in range(size - 1):
            if (rank := get_rank(piece[left : left + 2])) is not None:
                push(rank, left)

        for rank, left in self._queue.drain():
            right = next_pos[left]
            end = next_pos[right]
            if end - left != lengths[rank]:
                continue
            # Point the unlinked right token past the end of the piece to invalidate its entries.
            next_pos[left], prev_pos[end], next_pos[right] = end, left, size
            if left and (rank := get_rank(piece[prev_pos[left] : end])) is not None:
                push(rank, prev_pos[left])
            if (
                end < size
                and (rank := get_rank(piece[left : next_pos[end]])) is not None
            ):
                push(rank, left)

        ids, left = [], 0
        while left < size:
            ids.append(get_rank(piece[left : next_pos[left]]))
            left = next_pos[left]
        return ids


def encode_texts(
    documents: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    *,
    round_trip: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with untruncated ``token_ids``, plus ``decoded`` if ``round_trip``.

    Special token strings are encoded as ordinary text. Pairs of equal rank merge leftmost first.
    Null or empty text produces an empty array. All rows are preserved and there is no shuffle.
    Other columns pass through unless their name collides with an output column.
    """

    def encode(codec: BytePairCodec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if round_trip else [ids]

    result_ddl = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return _apply_codec(documents, text_col, encode, result_ddl, ranks_path, pattern)


def decode_ids(
    df: DataFrame, ranks_path: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Replace the token id column with a binary ``decoded`` column.

    The output is binary because a truncated sequence may end mid-character. An empty array decodes
    to empty bytes. A null array, or one containing a null or out-of-vocabulary id, decodes to null.
    """

    def decode(codec: BytePairCodec, ids: pa.Array) -> list[pa.Array]:
        return [codec.decode(ids)]

    return _apply_codec(
        df, ids_col, decode, "decoded binary", ranks_path, SPLIT_PATTERN
    )


def _apply_codec(
    df: DataFrame,
    input_col: str,
    convert: Callable[[BytePairCodec, pa.Array], list[pa.Array]],
    result_ddl: str,
    ranks_path: str,
    pattern: str,
) -> DataFrame:
    ranks = df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    result_fields = StructType.fromDDL(result_ddl)
    input_df = df.withColumn(temp_column_name(), F.col(input_col)).drop(
        input_col, *result_fields.names
    )
    schema = StructType([*input_df.schema[:-1], *result_fields])
    # Use temporary names, since ``mapInArrow`` parses a dot in a column name as a nested field path.
    input_df = input_df.toDF(*(temp_column_name() for _ in input_df.columns))

    def convert_chunks(chunks: Batches) -> Batches:
        codec = _get_codec(ranks.value, pattern)
        for chunk in chunks:
            *passthrough, values = chunk.columns
            yield pa.record_batch([*passthrough, *convert(codec, values)], schema.names)

    return map_chunks(input_df, convert_chunks, schema.toDDL(), input_df.columns[-1])


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    """Return a codec cached per worker, so its pre-token cache is reused across tasks."""
    return BytePairCodec(rank_file, pattern)
