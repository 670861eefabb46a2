"""Tests that sequence packing preserves all tokens, keeps padding low and bounds open windows."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm import tokens
from ordermill.llm.packing import BestFitPacker, Piece, pack_documents, explode_pieces
from ordermill.llm.tokens import (
    ID_TYPE,
    PieceCache,
    pack_ids,
    text_encoder,
    resolve_tokenizer_path,
)
from ordermill.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

WORD_BPE_FILE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [*" \n\x0b\u0301ΣÀÿß.,!&", "'s", " Word", *EDGE_CASE_TEXTS[1:]]


def get_piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def test_packer_selects_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(capacity=10, max_open=2)
    closed_windows = packer.pack(
        Piece(0, 0, length, length, b"") for length in (5, 7, 2, 10, 6, 4, 8)
    )
    assert get_piece_lengths(closed_windows) == [[10], [7, 2], [6, 4]]
    assert get_piece_lengths(packer.open) == [[8], [5]]


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_on_full_texts(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encode = text_encoder(tokenizer.to_str())

    @settings(deadline=None, database=None)
    @given(st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_FRAGMENTS)))
    def assert_matches_tokenizer(fragments):
        text = "".join(fragments)
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == pack_ids(expected)

    assert_matches_tokenizer()


def test_cache_is_bounded_and_retains_oldest_entries(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_PIECES", 8)
    cache = PieceCache(lambda word: [len(word)])
    words = ["x" * size for size in range(1, 60)]
    assert [cache[word] for word in words] == [pack_ids([len(word)]) for word in words]
    assert len(cache) <= 8 and "x" in cache


def test_every_token_is_packed_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(n % 290, n % 47 + 1) for n in range(300)),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts), "start", "pieces", "offset"
    ).repartition(20)
    sequences_df = pack_documents(
        documents_df,
        resolve_tokenizer_path(WORD_BPE_FILE),
        1,
        capacity=128,
        open_windows=4,
    )
    rows = sequences_df.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        end_offsets = np.cumsum([piece.length for piece in row.pieces])
        assert [piece.offset for piece in row.pieces] == [0, *end_offsets[:-1]]
        assert len(np.frombuffer(row.token_ids, ID_TYPE)) == end_offsets[-1] <= 128

    tokens_by_doc = defaultdict(list)
    for piece in explode_pieces(sequences_df).orderBy("doc_id", "start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.length == min(128, piece.doc_tokens - piece.start)
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, ID_TYPE).tolist()
    encode = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE_FILE)).encode
    assert list(tokens_by_doc.values()) == [
        [*encode(text or "").ids, 1] for text in texts
    ]


def test_partial_windows_are_compacted_across_partitions(spark):
    documents_df = create_documents_df(
        spark, [generate_text(n, n % 23 + 1) for n in range(160)]
    ).repartition(16)
    sequences = pack_documents(
        documents_df, resolve_tokenizer_path(WORD_BPE_FILE), 1, capacity=512
    ).collect()
    n_tokens = sum(piece.length for row in sequences for piece in row.pieces)
    assert len(sequences) == math.ceil(n_tokens / 512)


def test_packs_documents_with_null_and_duplicate_ids(spark):
    documents_df = create_local_dataframe(
        spark, [(None, "a"), (7, "a"), (7, "a")], "doc_id int, text string"
    )
    pieces_df = explode_pieces(
        pack_documents(documents_df, resolve_tokenizer_path(WORD_BPE_FILE), 1)
    )
    assert collect_sorted_rows(pieces_df, "doc_id", "length") == [
        (None, 2),
        (7, 2),
        (7, 2),
    ]
    assert pieces_df.select("sequence_id").distinct().count() == 1


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), resolve_tokenizer_path(WORD_BPE_FILE), 1
        ).collect()
        == []
    )
