"""Top-down forecasting of weekly demand per product.

Most products sell too intermittently to estimate seasonality. The total line count is therefore
forecast first, allocated by each product's recent share, and multiplied by the product's typical
units per line. Weeks are indexed relative to the cutoff: negative weeks are the training data.
"""

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.plans.models.training import report_metrics
from tillhouse.plans.silver.lines import PURCHASE_FILTER, read_lines
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

DEMAND_FORECAST = "demand_forecast"

_HALF_LIVES = (2, 6, 18, 54)
_LEVEL_WEEKS = 8
_WEEKS_PER_YEAR = 52
# Added to the numerator and denominator of the seasonal ratio to stabilize it at low line counts.
_PRIOR_LINES = 50

# Maps each training week to its total line count across all products.
WeeklyTotals = dict[int, int]


def _aggregate_weekly_sales(lines: DataFrame, cutoff_date: Column) -> DataFrame:
    """Aggregate line count, total units and maximum line quantity by product and week."""
    week = F.floor(F.datediff("invoicedate", cutoff_date) / 7).alias("week")
    return (
        lines.filter(PURCHASE_FILTER)
        .filter(F.isnotnull("stockcode"))
        .groupBy("stockcode", week)
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.max("quantity").alias("largest"),
        )
    )


def _forecast_total_lines(totals: WeeklyTotals, week: int) -> float:
    """Return the recent weekly average, scaled by the prior year's seasonal ratio if available."""

    def trailing_mean(end: int) -> float:
        start = max(end - _LEVEL_WEEKS, min(totals, default=-1))
        return fmean(totals.get(past_week, 0) for past_week in range(start, end))

    if min(totals, default=0) > -_WEEKS_PER_YEAR - _LEVEL_WEEKS:
        return trailing_mean(0)
    return (
        trailing_mean(0)
        * (totals.get(week - _WEEKS_PER_YEAR, 0) + _PRIOR_LINES)
        / (trailing_mean(-_WEEKS_PER_YEAR) + _PRIOR_LINES)
    )


def _decayed_product_share(totals: WeeklyTotals, half_life: int, end: int) -> Column:
    """Return a product's exponentially weighted share of all lines before week ``end``.

    Weeks in which the product did not sell add only to the denominator, so they count as 0.
    """
    decay = 0.5 ** (1 / half_life)
    weighted_total = sum(
        lines * decay**-week for week, lines in totals.items() if week < end
    )
    weighted_lines = F.when(
        F.col("week") < end, F.col("lines") * F.pow(F.lit(decay), -F.col("week"))
    )
    return sum_or_zero(weighted_lines) / (weighted_total or 1.0)


def _select_half_life(weekly_sales: DataFrame, totals: WeeklyTotals, weeks: int) -> int:
    """Select the half-life with the lowest allocation error on the last training ``weeks``."""
    holdout_total = sum(totals.get(week, 0) for week in range(-weeks, 0))
    actual_lines = sum_or_zero(
        F.when(F.col("week").between(-weeks, -1), F.col("lines"))
    )
    errors = {
        f"error_{half_life}": F.abs(
            _decayed_product_share(totals, half_life, -weeks) * holdout_total
            - actual_lines
        )
        for half_life in _HALF_LIVES
    }
    product_errors = weekly_sales.groupBy("stockcode").agg(
        *(e.alias(name) for name, e in errors.items())
    )
    total_errors = product_errors.agg(
        *(F.round(sum_or_zero(name), 6) for name in errors)
    ).first()
    return min(zip(total_errors, _HALF_LIVES))[1]


def _build_forecasts(weekly_sales: DataFrame, weeks: int) -> DataFrame:
    """Return forecast, actual and ``last_week`` units for each known product and forecast week."""
    week = F.col("week")
    # Safe to collect: there is only one row per training week.
    totals = dict(
        sorted(weekly_sales.filter(week < 0).groupBy(week).sum("lines").collect())
    )

    def sum_week_units(week_index: int) -> Column:
        return sum_or_zero(F.when(week == week_index, F.col("units")))

    line_count, units = (
        F.sum(F.when(week < 0, F.col(name))) for name in ("lines", "units")
    )
    max_quantity = F.max(F.when(week < 0, F.col("largest")))
    # Exclude each product's largest line so that a single bulk order cannot dominate its forecast.
    units_per_line = F.coalesce(
        F.try_divide(units - max_quantity, line_count - 1), max_quantity
    )
    share = _decayed_product_share(
        totals, _select_half_life(weekly_sales, totals, weeks), end=0
    )
    products = weekly_sales.groupBy("stockcode").agg(
        (share * units_per_line).alias("units_per_shop_line"),
        sum_week_units(-1).alias("last_week"),
        F.array(*map(sum_week_units, range(weeks))).alias("actual"),
    )
    total_lines = F.get(
        F.lit(
            [_forecast_total_lines(totals, week_index) for week_index in range(weeks)]
        ),
        week,
    )
    return (
        products.filter(F.isnotnull("units_per_shop_line"))
        .select("*", F.posexplode("actual").alias("week", "actual_units"))
        .withColumn(
            "forecast_units", F.round(F.col("units_per_shop_line") * total_lines, 4)
        )
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: str = "2024-12-02",
    weeks: int = 4,
) -> DataFrame:
    """Forecast units for ``weeks`` weeks from ``cutoff`` for every product sold before that date.

    ``actual_units`` holds observed sales. The error is stored with a naive last-week baseline's.
    """
    cutoff_date = F.lit(date.fromisoformat(cutoff))
    week_start = F.date_add(cutoff_date, 7 * F.col("week")).alias("week_start")
    with Warehouse(spark, warehouse_dir).commit() as commit:
        weekly_sales = _aggregate_weekly_sales(
            read_lines(spark, data_dir), cutoff_date
        ).filter(F.col("week") < weeks)
        forecasts = _build_forecasts(materialize(weekly_sales), weeks)
        errors = forecasts.selectExpr(
            "sum(abs(forecast_units - actual_units)) AS absolute_error",
            "sum(abs(last_week - actual_units)) AS baseline_absolute_error",
        )
        report_metrics(commit, DEMAND_FORECAST, errors)
        result = forecasts.select(
            "stockcode", week_start, "actual_units", "forecast_units"
        )
        return commit.replace(DEMAND_FORECAST, result)
