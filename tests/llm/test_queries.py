"""Integration tests for the corpus queries using reference SQL, held-out labels and round trips."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermill.llm import queries
from tests.llm.support import run_reference_sql
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(datasets):
    return datasets["sf0.01"]


@pytest.fixture(scope="module")
def tables(folder):
    table_names = "documents", "labels", "embeddings"
    return {name: pq.read_table(f"{folder}/{name}.parquet") for name in table_names}


def index_by_doc_id(table, column):
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def compute_true_fraction(flags):
    counts = Counter(flags)
    return counts[True] / counts.total()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, "text_counts"),
        (queries.nearest_vectors, "nearest_vectors"),
        (queries.near_duplicates, "near_duplicates"),
        (queries.language_model_scores, "unigram_scores"),
    ],
)
def test_exact_columns_match_reference_sql(spark, folder, tables, query, statement):
    training_ids = [
        doc_id
        for doc_id in tables["documents"]["doc_id"].to_pylist()
        if crc32(b"%d" % doc_id) % 10
    ]
    expected = run_reference_sql(
        statement, training_ids=pa.table({"doc_id": training_ids}), **tables
    )
    assert_same_rows(
        query(spark, folder).select(*expected.column_names).toArrow(), expected
    )


def test_predicts_held_out_quality_labels(spark, folder, tables):
    labels = index_by_doc_id(tables["labels"], "quality")
    held_out_rows = queries.quality_scores(spark, folder).where("held_out").collect()
    assert (
        compute_true_fraction(
            labels[doc_id] == predicted
            for doc_id, *_, predicted in held_out_rows
            if doc_id in labels
        )
        > 0.95
    )


def test_predicts_held_out_languages(spark, folder, tables):
    languages = index_by_doc_id(tables["documents"], "lang")
    held_out_rows = (
        queries.predicted_languages(spark, folder).where("held_out").collect()
    )
    assert (
        compute_true_fraction(
            languages[row.doc_id] == row.lang_pred for row in held_out_rows
        )
        > 0.99
    )


def test_sharding_and_token_round_trip_preserve_text(spark, folder, tables):
    texts = {
        doc_id: text.encode()
        for doc_id, text in sorted(index_by_doc_id(tables["documents"], "text").items())
    }
    stored_rows = collect_sorted_rows(
        queries.shuffled_shards(spark, folder), "doc_id", "size", "text_crc32"
    )
    assert stored_rows == [
        (doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts.items()
    ]
    decoded_rows = collect_sorted_rows(
        queries.token_round_trip(spark, folder), "doc_id", "decoded_sha256"
    )
    assert decoded_rows == [
        (doc_id, sha256(text).hexdigest()) for doc_id, text in texts.items()
    ]


def test_packing_leaves_under_one_percent_of_padding(spark, folder):
    pieces = queries.packed_pieces(spark, folder).collect()
    n_sequences = len({row.sequence_id for row in pieces})
    assert sum(row.length for row in pieces) > 0.99 * 2048 * n_sequences
