"""Tests that byte-level BPE encoding matches tiktoken and decoding is lossless."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    RankQueue,
    decode_ids,
    encode_texts,
)
from ordermill.llm.tokens import resolve_tokenizer_path
from ordermill.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(ranks_path):
    return BytePairCodec(Path(ranks_path).read_bytes())


def build_tiktoken_encoder(codec):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": codec.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def expected(codec):
    return build_tiktoken_encoder(codec)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 5))))
def test_queue_drains_by_rank_then_position(entries):
    queue = RankQueue(300_000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"])
        | st.sampled_from("  \n'staé1\x1c")
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected, text):
    token_ids = codec.encode(pa.array([text]))
    assert token_ids.to_pylist() == [expected(text)]
    assert codec.decode(token_ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize("alphabet", ["a", "-=", " ", "etaoin", "漢字あ😀"])
def test_long_pre_tokens_match_tiktoken(codec, expected, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=30_000))
    assert codec.encode(pa.array([text])).to_pylist() == [expected(text)]


def test_merge_can_enable_lower_rank_merge():
    rng = random.Random(1)
    for _ in range(30):
        random_tokens = dict.fromkeys(
            bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
        )
        tokens = [*(bytes([byte]) for byte in range(256)), *random_tokens]
        lines = (
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
        codec = BytePairCodec(b"\n".join(lines))
        texts = ["".join(rng.choices("ab", k=size)) for size in range(1, 60)]
        assert codec.encode(pa.array(texts)).to_pylist() == list(
            map(build_tiktoken_encoder(codec), texts)
        )


def test_dataframe_rows_round_trip_without_truncation(spark, ranks_path, expected):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000, "east"), "same", "same"]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts), "token_ids", "decoded"
    )
    encoded_df = encode_texts(documents_df, ranks_path)
    assert [row.token_ids for row in encoded_df.collect()] == [
        expected(text or "") for text in texts
    ]
    expected_rows = [
        (doc_id, "mine", (text or "").encode()) for doc_id, text in enumerate(texts)
    ]
    assert decode_ids(encoded_df, ranks_path).collect() == expected_rows


def test_invalid_token_ids_decode_to_null(spark, ranks_path):
    token_ids_df = create_local_dataframe(
        spark, zip([[], None, [None], [-1], [64, 10**9]]), "token_ids array<long>"
    )
    assert [row.decoded for row in decode_ids(token_ids_df, ranks_path).collect()] == [
        b"",
        *[None] * 4,
    ]


def test_empty_input_returns_no_rows(spark, ranks_path):
    assert (
        encode_texts(
            create_documents_df(spark, []), ranks_path, round_trip=True
        ).collect()
        == []
    )
