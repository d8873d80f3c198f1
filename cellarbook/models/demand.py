"""Forecast weekly units sold per SKU using a top-down approach.

Most SKUs have sales too sparse to estimate their own seasonality. Total market demand is therefore forecast first,
as its recent level times a seasonal factor from the same weeks last year, and then allocated to SKUs by share.

Outliers such as a mistyped quantity or an order on a trace with hundreds of confirmations must not inflate demand. Levels
are therefore medians of weekly totals, and each SKU is weighted by its order count times its geometric mean order size.
"""

from __future__ import annotations

import statistics
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expm1,
    floor,
    lit,
    log1p,
    posexplode,
    try_divide,
)

from cellarbook.session import materialize
from cellarbook.trades.orders import sum_trades, weight_by_trade_count

FORECASTS = "demand_forecasts"
DEFAULT_START = date(2025, 2, 3)

_WEEKS_PER_YEAR = 52
# The market level is the median over this many weeks.
_RECENT_WEEKS = 13
# Last year's weekly totals are smoothed with a centered median over this many weeks on each side.
_SMOOTHING_WEEKS = 2
# Shrinkage prior: a seasonal factor estimated from this many orders gets half weight.
_SEASON_PRIOR_ORDERS = 50


def forecast_demand(
    trades: DataFrame, start: date = DEFAULT_START, weeks: int = 8
) -> DataFrame:
    """Return forecast and actual units for ``weeks`` weeks from ``start``, for each SKU with earlier sales."""
    week, units = col("week"), col("units")
    sell_trades = trades.where(
        (col("action") == "sell") & col("timestamp").isNotNull()
    ).select(
        "sku",
        floor(datediff("timestamp", lit(start)) / 7).cast("int").alias("week"),
        weight_by_trade_count(trades, col("quantity")).alias("units"),
    )
    weekly_sales = materialize(
        sell_trades.groupBy("sku", week).agg(
            F.sum(units).alias("units"),
            count("*").alias("orders"),
            F.sum(log1p(units)).alias("log_units"),
        )
    )
    history = weekly_sales.where(week < 0)
    market_totals = history.groupBy(week).agg(
        F.sum(units.cast("double")).alias("units"), F.sum("orders").alias("orders")
    )
    totals_by_week = {row["week"]: row for row in market_totals.collect()}
    market_forecast = lit(
        [
            _forecast_market_units(totals_by_week, week_offset)
            for week_offset in range(weeks)
        ]
    )

    decayed_order_count = F.sum(col("orders") * F.pow(2.0, week / _WEEKS_PER_YEAR))
    typical_lot = expm1(F.sum("log_units") / F.sum("orders"))
    sku_weights = history.groupBy("sku").agg(
        (decayed_order_count * typical_lot).alias("weight")
    )
    forecasts = sku_weights.withColumn(
        "share", try_divide("weight", sku_weights.agg(F.sum("weight")).scalar())
    ).select("sku", "share", posexplode(market_forecast).alias("week", "market_units"))
    return forecasts.join(
        weekly_sales.where(week >= 0), ["sku", "week"], "left"
    ).select(
        "sku",
        date_add(lit(start), week * 7).alias("week_start"),
        coalesce(units, lit(0)).alias("actual_units"),
        coalesce(col("share") * col("market_units"), lit(0.0)).alias("forecast_units"),
    )


def _forecast_market_units(totals_by_week: dict[int, Row], week_offset: int) -> float:
    """Forecast total units across all SKUs for the week at ``week_offset``, using historical weekly totals."""
    prior_year_week = week_offset % _WEEKS_PER_YEAR - _WEEKS_PER_YEAR
    recent_level, _ = _estimate_demand_level(totals_by_week, -_RECENT_WEEKS, -1)
    seasonal_level, seasonal_orders = _estimate_demand_level(
        totals_by_week,
        prior_year_week - _SMOOTHING_WEEKS,
        min(prior_year_week + _SMOOTHING_WEEKS, -1),
    )
    baseline_level, baseline_orders = _estimate_demand_level(
        totals_by_week, -_RECENT_WEEKS - _WEEKS_PER_YEAR, -1 - _WEEKS_PER_YEAR
    )
    if not (seasonal_level and baseline_level):
        return recent_level
    sample_size = min(seasonal_orders, baseline_orders)
    return recent_level * (seasonal_level / baseline_level) ** (
        sample_size / (sample_size + _SEASON_PRIOR_ORDERS)
    )


def _estimate_demand_level(
    totals_by_week: dict[int, Row], first_week: int, last_week: int
) -> tuple[float, int]:
    """Return the median weekly units and total order count for an inclusive week range, clipped to the history."""
    covered_weeks = range(
        max(first_week, min(totals_by_week, default=0)), last_week + 1
    )
    units = [
        totals_by_week[week]["units"] if week in totals_by_week else 0.0
        for week in covered_weeks
    ]
    return statistics.median(units or [0.0]), sum(
        totals_by_week[week]["orders"]
        for week in covered_weeks
        if week in totals_by_week
    )


def compute_forecast_errors(
    forecasts: DataFrame, trades: DataFrame, start: date = DEFAULT_START
) -> Row:
    """Sum the absolute errors of per-SKU totals for the ``model`` and for a 52-week mean ``baseline``."""
    in_last_year = datediff(lit(start), "timestamp").between(1, _WEEKS_PER_YEAR * 7)
    weekly_means = (
        trades.where((col("action") == "sell") & in_last_year)
        .groupBy("sku")
        .agg((sum_trades(trades, "quantity") / _WEEKS_PER_YEAR).alias("mean_units"))
    )
    predictions = {
        "model": col("forecast_units"),
        "baseline": coalesce("mean_units", lit(0.0)),
    }
    return (
        forecasts.join(weekly_means, "sku", "left")
        .groupBy("sku")
        .agg(
            *(
                F.abs(F.sum(prediction - col("actual_units"))).alias(name)
                for name, prediction in predictions.items()
            )
        )
        .agg(*(F.sum(name).alias(name) for name in predictions))
        .first()
    )
