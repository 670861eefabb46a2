"""Forecast weekly units per product and evaluate the forecast on holdout weeks.

Most products have intermittent demand, where a median outperforms a mean; a few are high-volume
and seasonal. Several simple models are therefore backtested, and each product uses the one with
the lowest error on its recent history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import cast_units
from ordermill.reports.weekly import fill_week_gaps
from ordermill.storage.folders import checkpoint

WEEKS_PER_YEAR = 52
# Lookback window of each median model, in weeks. Ties go to the longest window.
MEDIAN_WINDOWS = (52, 26, 8)
# The seasonal model averages this many weeks centered on the same week of the prior year, then
# scales the result by year-over-year growth over the latest GROWTH_WINDOW weeks.
SEASON_WINDOW = 5
GROWTH_WINDOW = 26
NUM_BACKTESTS = 6


def forecast_from_report(weekly: DataFrame, horizon: int = 8) -> DataFrame:
    """Run :func:`weekly_units_forecast` on a weekly report, bounding the history length.

    Older weeks only affect the total, so they are collapsed into one to tolerate outlier dates.
    """
    valid_sales = weekly.where("week_start IS NOT NULL AND product_id IS NOT NULL")
    epoch_day = F.unix_date("week_start").alias("day")
    sales = checkpoint(valid_sales.select(epoch_day, "product_id", "total_quantity"))
    min_day, max_day = sales.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), 0)"
    ).first()
    lookback_weeks = WEEKS_PER_YEAR + GROWTH_WINDOW + (NUM_BACKTESTS + 1) * horizon
    cutoff_day = max(min_day, max_day - 7 * lookback_weeks)
    clamped_week = F.expr(
        f"date_from_unix_date(greatest(day, {cutoff_day})) AS week_start"
    )
    total_quantity = F.expr(f"sum({cast_units('total_quantity')}) AS total_quantity")
    gap_filled = fill_week_gaps(
        sales.groupBy(clamped_week, "product_id").agg(total_quantity),
        ["total_quantity"],
    )
    return weekly_units_forecast(
        gap_filled, horizon, folded_weeks=(cutoff_day - min_day) // 7
    )


def weekly_units_forecast(
    gap_filled: DataFrame, horizon: int = 8, folded_weeks: int = 0
) -> DataFrame:
    """Forecast the last ``horizon`` weeks of ``fill_week_gaps`` output using only earlier weeks.

    ``baseline_units`` is the benchmark: the product's mean over those earlier weeks.
    ``folded_weeks`` is the number of preceding weeks whose units are included in the first week.
    """
    if not 1 <= horizon <= WEEKS_PER_YEAR - SEASON_WINDOW:
        raise ValueError(f"the horizon is 1 to {WEEKS_PER_YEAR - SEASON_WINDOW} weeks")
    # Collect each product's weeks into an array. Trial 0 is the final forecast; each further trial
    # is a backtest that starts one horizon earlier, so its actuals are known.
    trials = (
        gap_filled.groupBy("product_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(week_start, total_quantity))) AS weeks"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {NUM_BACKTESTS})) AS trial")
        .selectExpr("*", f"size(weeks) - {horizon} * (trial + 1) AS known")
        .where("known > 0")
        .selectExpr("*", "slice(weeks.total_quantity, 1, known) AS past")
    )
    forecast_exprs = [
        *(_median_forecast_expr(window, horizon) for window in MEDIAN_WINDOWS),
        _seasonal_forecast_expr(horizon),
    ]
    predictions = trials.selectExpr(
        "product_id",
        "trial",
        f"slice(weeks, known + 1, {horizon}) AS ahead",
        f"{_array_sum_expr('past')} / (known + {folded_weeks}) AS baseline_units",
        f"array({', '.join(forecast_exprs)}) AS forecasts",
    )
    abs_error_template = "zip_with(forecasts[{}], ahead.total_quantity, (guess, units) -> abs(guess - units))"
    errors = F.array(
        *(
            F.sum(
                F.expr(
                    f"if(trial > 0, {_array_sum_expr(abs_error_template.format(index))}, 0)"
                ).cast("decimal(38,6)")
            ).over(Window.partitionBy("product_id"))
            for index in range(len(forecast_exprs))
        )
    )
    best_forecast = F.element_at(
        "forecasts", F.array_position(errors, F.array_min(errors)).cast("int")
    )
    return (
        predictions.withColumn("best", best_forecast)
        .where("trial = 0")
        .selectExpr("*", "posexplode(ahead) AS (step, week)")
        .selectExpr(
            "product_id",
            "week.week_start",
            "bigint(week.total_quantity) AS actual_units",
            "baseline_units",
            "greatest(best[step], 0) AS forecast_units",
        )
    )


def _array_sum_expr(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (so_far, value) -> so_far + value)"


def _median_forecast_expr(window: int, horizon: int) -> str:
    n = f"least(known, {window})"
    sorted_units = f"sort_array(slice(past, -{n}, {n}))"
    return f"array_repeat(double({sorted_units}[({n} - 1) DIV 2]), {horizon})"


def _seasonal_forecast_expr(horizon: int) -> str:
    recent_sum = _array_sum_expr(f"slice(past, -{GROWTH_WINDOW}, {GROWTH_WINDOW})")
    prior_year_sum = _array_sum_expr(
        f"slice(past, -{WEEKS_PER_YEAR + GROWTH_WINDOW}, {GROWTH_WINDOW})"
    )
    growth = f"coalesce(try_divide({recent_sum}, {prior_year_sum}), 1)"
    seasonal_sum = _array_sum_expr(
        f"slice(past, step - {WEEKS_PER_YEAR + SEASON_WINDOW // 2}, {SEASON_WINDOW})"
    )
    return f"""
        if(known < {WEEKS_PER_YEAR + GROWTH_WINDOW},
           {_median_forecast_expr(MEDIAN_WINDOWS[0], horizon)},
           transform(sequence(0, {horizon - 1}), step -> {seasonal_sum} / {SEASON_WINDOW} * {growth}))"""
