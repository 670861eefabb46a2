"""Tests that data quality checks pass on valid models and fail on synthetic invalid data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ordermill.models.catalog import LAYERS, Relations
from ordermill.quality import checks, violations
from ordermill.quality.monitoring import source_freshness
from ordermill.quality.report import has_errors, quality_report
from ordermill.quality.suites import ALL_CHECKS, merge_suites
from ordermill.registry import QUERIES
from ordermill.session import create_local_dataframe, map_concurrently
from ordermill.storage.folders import checkpoint
from tests.support import (
    line,
    build_model_relations,
    get_run_timestamp,
    order,
    collect_sorted_rows,
    write_dataset,
)


@pytest.fixture(scope="module")
def sound(spark):
    models = build_model_relations(
        spark, [order("S1"), order("S2", [line("B1")], customer_id="K2")]
    )
    return dict(
        zip(
            LAYERS,
            map_concurrently(spark, checkpoint, [models[name] for name in LAYERS]),
        )
    )


def inject_invalid_rows(relation_name, df):
    """Append duplicate rows, all-null rows and rows with invalid values to a relation."""

    def build_invalid_column(column, dtype):
        if dtype == "string":
            return F.lit(f"only in {relation_name}").alias(column)
        return (
            F.lit(-1).alias(column)
            if dtype.startswith(("bigint", "decimal"))
            else column
        )

    boolean_columns = [column for column, dtype in df.dtypes if dtype == "boolean"]
    null_df = df.select(
        *(F.lit(None).cast(dtype).alias(column) for column, dtype in df.dtypes)
    )
    invalid_df = df.select(*(build_invalid_column(*field) for field in df.dtypes))
    return (
        df.union(df)
        .union(null_df)
        .union(invalid_df.withColumns(dict.fromkeys(boolean_columns, F.lit(True))))
    )


def test_valid_models_pass_all_102_checks(sound):
    assert collect_sorted_rows(quality_report(sound), "status") == [("pass",)] * 102


def test_invalid_rows_fail_all_checks_except_boolean_accepted_values(sound):
    report_df = quality_report(
        {name: inject_invalid_rows(name, df) for name, df in sound.items()}
    )
    assert set(
        collect_sorted_rows(
            report_df.where("status = 'pass'"), "check_type", "column_name"
        )
    ) == {
        ("accepted_values", flag)
        for flag in (
            "is_valid_phone",
            "is_valid_email",
            "has_valid_contact",
            "is_top_seller",
        )
    }


def test_report_failure_counts_match_violation_queries(spark):
    rows = [("a", 1), ("a", 1), ("a", 0), ("b", -1), ("", None), (None, 2), (None, 2)]
    child_df = create_local_dataframe(spark, rows, "key string, n int")
    parent_df = create_local_dataframe(spark, [("b",), ("b",), (None,)], "key string")
    cases = [
        (*checks.not_null("key"), violations.check_not_null(child_df, "key"), 2),
        (checks.unique("key"), violations.check_unique(child_df, "key"), 1),
        (
            checks.unique_combination("key", "n"),
            violations.check_unique_combination(child_df, ["key", "n"]),
            2,
        ),
        (
            checks.accepted_values("key", ["b"]),
            violations.check_accepted_values(child_df, "key", ["b"]),
            2,
        ),
        (
            checks.accepted_range("n", 0, inclusive=False),
            violations.check_accepted_range(child_df, "n", 0, inclusive=False),
            2,
        ),
        (
            checks.relationship("key", "parent"),
            violations.check_relationship(child_df, "key", parent_df),
            4,
        ),
    ]
    suite = {"child": [check for check, _, _ in cases]}
    report_df = quality_report({"child": child_df, "parent": parent_df}, suite)
    expected = {check.check_type: failures for check, _, failures in cases}
    assert dict(collect_sorted_rows(report_df, "check_type", "failures")) == expected
    assert {
        check.check_type: violations_df.count() for check, violations_df, _ in cases
    } == expected


def test_checks_on_same_key_count_failures_independently(spark):
    keys_by_relation = {"top": "aab", "middle": "bccd", "bottom": "addde"}
    relations = {
        name: create_local_dataframe(spark, zip(keys), "key string")
        for name, keys in keys_by_relation.items()
    }
    base_checks = [checks.unique("key"), checks.accepted_values("key", ["a"])]
    suite = {
        "top": base_checks,
        "middle": [*base_checks, checks.relationship("key", "top")],
        "bottom": [*base_checks, checks.relationship("key", "middle")],
    }
    assert collect_sorted_rows(
        quality_report(relations, suite), "relation", "check_type", "failures"
    ) == [
        ("bottom", "accepted_values", 2),
        ("bottom", "relationships", 2),
        ("bottom", "unique", 1),
        ("middle", "accepted_values", 3),
        ("middle", "relationships", 3),
        ("middle", "unique", 1),
        ("top", "accepted_values", 1),
        ("top", "unique", 1),
    ]


def test_flags_weeks_without_top_seller_and_allows_ties(spark):
    rows = [(1, True), (1, True), (2, False), (2, None), (None, False)]
    weekly_df = create_local_dataframe(
        spark, rows, "week_start int, is_top_seller boolean"
    )
    assert collect_sorted_rows(
        violations.check_week_has_top_seller(weekly_df), "week_start"
    ) == [(None,), (2,)]


def test_custom_checks_extend_suite_and_only_errors_fail_it(sound):
    warn_check = checks.RowCheck(
        "small_order", "order_total", "order_total < 50", severity="warn"
    )
    error_check = checks.QueryCheck(
        "one_customer", "", lambda df: df.where("customer_id = 'K2'")
    )
    assert not has_errors(quality_report(sound, {"fct_order": [warn_check]}))
    assert has_errors(quality_report(sound, {"fct_order": [error_check]}))
    assert (
        sum(
            map(
                len,
                merge_suites(
                    ALL_CHECKS, {"fct_order": [warn_check, error_check]}
                ).values(),
            )
        )
        == 104
    )


def test_rejects_unknown_severity():
    with pytest.raises(ValueError, match="severity"):
        checks.unique("order_id", severity="fatal")


def test_freshness_status_changes_one_full_second_past_each_threshold(spark):
    ages = {
        "ahead": -0.5,
        "day": 86400.9,
        "older": 86401,
        "two days": 172800.9,
        "stale": 172801,
    }
    rows_by_source = {
        name: [(get_run_timestamp(5) - timedelta(seconds=age),)]
        for name, age in ages.items()
    }
    sources = {
        name: (create_local_dataframe(spark, rows, "at timestamp"), "at")
        for name, rows in (rows_by_source | {"never": []}).items()
    }
    assert collect_sorted_rows(
        source_freshness(sources, get_run_timestamp(5)), "age_seconds", "status"
    ) == [
        (None, "error"),
        (-1, "pass"),
        (86400, "pass"),
        (86401, "warn"),
        (172800, "warn"),
        (172801, "error"),
    ]


def test_both_reconciliations_detect_line_missing_from_stored_fact(
    spark, tmp_path, monkeypatch
):
    orders = [order("S1", [line(), line()], order_total="20")]
    dataset_dir = write_dataset(tmp_path, {"order_extract": orders})
    original_line_fact = Relations.line_fact
    monkeypatch.setattr(
        Relations,
        "line_fact",
        lambda self: original_line_fact(self).where("line_number = 0"),
    )
    assert collect_sorted_rows(QUERIES["reconcile_layers"](spark, dataset_dir)) == [
        (20, 10, 10, 10, False)
    ]
    assert collect_sorted_rows(
        QUERIES["check_totals_reconcile"](spark, dataset_dir)
    ) == [(2, 1, 2, 1, 20, 10)]


def test_reports_handle_quantity_totals_beyond_bigint_range(spark, tmp_path):
    large_quantity_lines = [line(quantity=5 * 10**18)]
    orders = [
        order("S1", large_quantity_lines),
        order("S2", large_quantity_lines, order_date="2025-04-02"),
    ]
    dataset_dir = write_dataset(tmp_path, {"order_extract": orders})
    query_names = (
        "top_by_metric",
        "quality_report",
        "trusted_weekly_sales",
        "check_totals_reconcile",
    )
    top_rows, *other_results = map_concurrently(
        spark,
        lambda name: collect_sorted_rows(QUERIES[name](spark, dataset_dir)),
        query_names,
    )
    assert [value for *_, value in top_rows] == [10**19, 10**20]
    assert list(map(len, other_results)) == [102, 2, 0]
