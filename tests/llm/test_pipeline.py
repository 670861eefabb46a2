"""Tests that each corpus pipeline stage filters out exactly the expected rows."""

import pytest

from corpus_pipeline import PIPELINE_STAGES, keep_known_languages, run
from ordermill.session import create_local_dataframe
from ordermill.storage.folders import checkpoint
from tests.llm.support import (
    generate_low_quality_text,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
CLEAN_ROWS = [
    (n, generate_text(n, 150, lang), lang)
    for n, lang in enumerate(["north", "south"] * 30)
]
CLEAN_ROWS += [
    (60, generate_text(60, 150), None),
    (61, generate_text(61, 20_000), "north"),
]
UNKNOWN_LANGUAGE_TEXT = generate_text(200, 150).translate(
    str.maketrans("aeiukrtslvnh", "yywqxjfqwxcf")
)
DROPPED_ROWS_BY_STAGE = {
    "quality_classifier": [
        (n, generate_low_quality_text(n), "north") for n in range(100, 112)
    ]
    + [(112, None, None)],
    "language_id": [(200, UNKNOWN_LANGUAGE_TEXT, None)],
    "jaccard_join": [
        (300, *CLEAN_ROWS[1][1:]),
        (301, CLEAN_ROWS[2][1] + " Ka.", "north"),
        CLEAN_ROWS[3],
    ],
}
ALL_ROWS = CLEAN_ROWS + [row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows]


def dataset(spark, dataset_dir, rows):
    labels = [(n, 1) for n in range(40)] + [(n, 0) for n in range(100, 109)]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{dataset_dir}/labels.parquet"
    )
    create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{dataset_dir}/documents.parquet"
    )
    return str(dataset_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    dataset_dir = dataset(spark, tmp_path, [])
    remaining_rows = list(ALL_ROWS)
    conflicting_columns = "kept", "score", "lang_pred", "document", "component_id"
    documents_df = add_conflicting_columns(
        create_local_dataframe(spark, ALL_ROWS, DOCUMENTS_SCHEMA), *conflicting_columns
    )
    for name, stage in PIPELINE_STAGES[:-1]:
        documents_df, input_columns = (
            checkpoint(stage(spark, documents_df, dataset_dir)),
            documents_df.columns,
        )
        for row in DROPPED_ROWS_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert documents_df.columns == input_columns
        assert collect_sorted_rows(
            documents_df, "doc_id", *conflicting_columns
        ) == sorted((row[0], *["mine"] * 5) for row in remaining_rows)


@pytest.mark.parametrize(
    ("rows", "kept"), [(ALL_ROWS, CLEAN_ROWS), ([], [])], ids=["mixed", "empty"]
)
def test_packs_only_clean_documents(spark, tmp_path, rows, kept):
    first_pieces_df = run(spark, dataset(spark, tmp_path, rows)).where("start = 0")
    assert collect_sorted_rows(first_pieces_df, "doc_id") == [row[:1] for row in kept]


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    documents_df = create_local_dataframe(
        spark, [(1, "word", None), (2, "42", None), (3, None, None)], DOCUMENTS_SCHEMA
    )
    assert collect_sorted_rows(
        keep_known_languages(spark, documents_df, ""), "doc_id"
    ) == [(1,)]
