"""Validate approximate aggregates, forecasts and segments against exact values and holdout weeks."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from ordermill.quality.queries import approx_feed_profile
from ordermill.reports import queries, sales
from ordermill.reports.forecast import forecast_from_report, weekly_units_forecast
from ordermill.reports.segments import customer_segments
from ordermill.reports.weekly import fill_week_gaps
from ordermill.schemas import ORDER_COLUMNS
from ordermill.session import create_local_dataframe
from tests.support import (
    build_model_relations,
    order,
    collect_sorted_rows,
    run_reference_sql,
)

parametrize_datasets = pytest.mark.parametrize("name", ["awkward", "sf0.01", "empty"])


def index_by_key(df, num_key_columns):
    """Index rows by their first ``num_key_columns`` values, asserting that the keys are unique."""
    rows = collect_sorted_rows(df)
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def is_close_count(estimate, values):
    exact = len(set(values) - {None})
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@parametrize_datasets
def test_approx_reach_is_within_five_percent_at_every_grouping_level(
    spark, datasets, name
):
    groups = defaultdict(list)
    for line in run_reference_sql(datasets[name], "fct_order_item").to_pylist():
        week = line["week_start"]
        product = line["product_id"]
        groups["week_product", week, product].append(line)
        groups["week", week, None].append(line)
        groups["product", None, product].append(line)
        groups["total", None, None].append(line)
    estimates = index_by_key(queries.approx_weekly_reach(spark, datasets[name]), 3)
    assert estimates.keys() == groups.keys()
    for key, (line_count, approx_orders, approx_customers) in estimates.items():
        assert line_count == len(groups[key])
        assert is_close_count(approx_orders, (line["order_id"] for line in groups[key]))
        assert is_close_count(
            approx_customers, (line["customer_id"] for line in groups[key])
        )


def test_approx_reach_is_within_tolerance_after_merging_large_sketches(spark):
    lines_df = spark.range(300_000).selectExpr(
        "id % 3 AS week_start",
        "id % 2 AS product_id",
        "string(id) AS order_id",
        "string(id % 60000) AS customer_id",
    )
    for row in sales.approx_weekly_reach(lines_df).collect():
        assert row.approx_orders == pytest.approx(row.line_count, rel=0.05)
        assert row.approx_customers == pytest.approx(row.line_count / 5, rel=0.05)


@parametrize_datasets
def test_approx_quantiles_are_observed_totals_within_rank_tolerance(
    spark, datasets, name
):
    totals_by_week = defaultdict(list)
    for row in (
        run_reference_sql(datasets[name], "stg_orders")
        .sort_by("order_total")
        .to_pylist()
    ):
        if row["order_total"] is not None:
            order_date = row["order_date"]
            totals_by_week[
                (order_date and order_date - timedelta(days=order_date.weekday()),)
            ].append(row["order_total"])
    estimates = index_by_key(
        queries.approx_order_value_quantiles(spark, datasets[name]), 1
    )
    assert estimates.keys() == totals_by_week.keys()
    for week, (n, *quantiles) in estimates.items():
        assert n == len(totals_by_week[week])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(totals_by_week[week], value),
                bisect_right(totals_by_week[week], value),
            )
            assert any(
                abs(rank + 1 - probability * n) <= 0.005 * n + 1 for rank in ranks
            )


@parametrize_datasets
def test_feed_profile_is_exact_except_for_distinct_counts(spark, datasets, name):
    column_values = defaultdict(list)
    for row in run_reference_sql(datasets[name], "feed_rows").to_pylist():
        for column in ORDER_COLUMNS:
            column_values[row["_loaded_at"], column].append(row[column])
    profiles = index_by_key(approx_feed_profile(spark, datasets[name]), 2)
    assert profiles.keys() == column_values.keys()
    for key, values in column_values.items():
        non_null_values = [value for value in values if value is not None]
        blank_count = sum(not text.strip(" ") for text in non_null_values)
        max_length = max(map(len, non_null_values), default=None)
        assert profiles[key][:4] == (
            len(values),
            values.count(None),
            blank_count,
            max_length,
        )
        assert is_close_count(profiles[key][4], non_null_values)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_forecast_outperforms_mean_baseline_on_holdout_weeks(spark, datasets, name):
    filled_pdf = run_reference_sql(datasets[name], "fill_week_gaps").to_pandas()
    units = filled_pdf.pivot(
        index="product_id", columns="week_start", values="total_quantity"
    )
    rows = index_by_key(queries.weekly_units_forecast(spark, datasets[name]), 2)
    assert list(rows) == [
        (product, week) for product in units.index for week in units.columns[-8:]
    ]
    actual, baseline, forecast = np.array(list(rows.values())).T
    assert actual.tolist() == units.values[:, -8:].ravel().tolist()
    assert baseline == pytest.approx(units.values[:, :-8].mean(axis=1).repeat(8))
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert abs(forecast - actual).sum() < abs(baseline - actual).sum()


def test_forecast_from_sparse_report_matches_gap_filled_forecast(spark):
    weeks = [date(2021, 1, 4) + timedelta(weeks=week) for week in range(200)]
    rows = [(f"P{n}", week, week.month * n) for n in (1, 2, 3) for week in weeks[::n]]
    rows.append(("stray", date(1900, 1, 1), 7))
    report_df = create_local_dataframe(
        spark, rows, "product_id string, week_start date, total_quantity bigint"
    )
    expected_df = weekly_units_forecast(fill_week_gaps(report_df, ["total_quantity"]))
    assert collect_sorted_rows(forecast_from_report(report_df)) == collect_sorted_rows(
        expected_df
    )


def test_forecast_captures_seasonality_without_holdout_leakage(spark):
    seasonal_units = [100 if week % 52 >= 36 else 10 for week in range(152)]
    series = {
        "seasonal": seasonal_units,
        "other outcome": [*seasonal_units[:-8], *[9999] * 8],
        "returns": [-3] * 20,
        "nine weeks": [4, *[0] * 8],
        "eight weeks": [4] * 8,
    }
    rows = [
        (product, date(2023, 1, 2) + timedelta(weeks=week), units)
        for product, values in series.items()
        for week, units in enumerate(values)
    ]
    filled_df = create_local_dataframe(
        spark, rows, "product_id string, week_start date, total_quantity bigint"
    )
    assert set(
        collect_sorted_rows(
            weekly_units_forecast(filled_df), "product_id", "forecast_units"
        )
    ) == {
        ("seasonal", 100),
        ("other outcome", 100),
        ("returns", 0),
        ("nine weeks", 4),
    }


@pytest.mark.parametrize("name", ["awkward", "sf0.01"])
def test_segments_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, datasets, name
):
    orders_by_customer = defaultdict(list)
    for row in run_reference_sql(datasets[name], "stg_orders").to_pylist():
        if row["customer_id"] is not None and row["order_date"]:
            orders_by_customer[(row["customer_id"],)].append(
                (row["order_date"], row["order_total"] or 0)
            )
    latest_date = max(
        order_date for rows in orders_by_customer.values() for order_date, _ in rows
    )
    customers = index_by_key(queries.customer_segments(spark, datasets[name]), 1)
    assert {key: row[:3] for key, row in customers.items()} == {
        key: (
            (latest_date - max(rows)[0]).days,
            len(rows),
            sum(total for _, total in rows),
        )
        for key, rows in orders_by_customer.items()
    }

    recency, frequency, spend, segment = np.array(
        list(customers.values()), dtype=float
    ).T
    features = np.column_stack([recency, np.log(frequency), np.log1p(spend.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segment.astype(int)]
    assert assigned_sq_distances.sum() <= 0.5 * (features**2).sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


def test_segments_do_not_depend_on_partitioning(spark):
    rows = [
        order(f"S{n}", customer_id=f"K{n * n % 41}", order_total=str(n**2))
        for n in range(90)
    ]
    orders_df = build_model_relations(spark, rows)["stg_orders"]
    assert collect_sorted_rows(customer_segments(orders_df)) == collect_sorted_rows(
        customer_segments(orders_df.repartition(3))
    )


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_segments_handle_too_few_or_identical_customers(spark, customers):
    rows = [order(f"S{n}", customer_id=f"K{n}") for n in range(customers)]
    segments_df = customer_segments(build_model_relations(spark, rows)["stg_orders"])
    assert collect_sorted_rows(segments_df, "segment") == [(0,)] * customers
