"""Per-SKU price series statistics: smoothing, volatility, drawdown and trend."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    regr_slope,
    size,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from cellarbook.functions.times import epoch_seconds, period_index
from cellarbook.operators.joins import broadcast_if_small, splittable_join
from cellarbook.operators.series import (
    RunningAggregate,
    Series,
    running_max,
    running_min,
    running_sum,
)

# Weights double every half-life. Reset them after this many (one era) to avoid overflow: 2 ** 512 fits in a double.
_HALF_LIVES_PER_ERA = 512
_SECONDS_PER_YEAR = timedelta(days=365).total_seconds()


def with_smoothed_price(
    clean_quotes: DataFrame, half_life: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Add ``smoothed_price``, the exponentially weighted moving average of each SKU's quotes.

    Only relative weights matter. Growing them with time instead of decaying them with age gives each
    quote a fixed weight, which reduces the recurrence to two running sums.
    """
    time = col("price_time")
    price = col("price")
    era = col("era")
    weight = F.pow(
        2.0, epoch_seconds(time) / half_life.total_seconds() - era * _HALF_LIVES_PER_ERA
    )
    quotes = clean_quotes.select(
        "sku",
        time,
        price,
        period_index(time, half_life * _HALF_LIVES_PER_ERA).alias("era"),
    )
    series = Series.of(
        quotes.withColumn("weight", weight), ["sku", "era"], ["price_time"]
    )
    aggregates = {
        "weights": running_sum("weight"),
        "weighted": running_sum(price * col("weight")),
        "low": running_min(price),
        "high": running_max(price),
    }
    prior_totals = broadcast_if_small(_get_prior_era_totals(series.rows, aggregates))
    joined = splittable_join(
        series.running(**aggregates).rows, prior_totals, ["sku", "era"], "left"
    )

    def sum_across_eras(name: str) -> Column:
        def add_rescaled(acc: Column, prior_era: Column) -> Column:
            return acc + prior_era[name] * F.pow(
                2.0, (prior_era["era"] - era) * _HALF_LIVES_PER_ERA
            )

        return coalesce(aggregate("earlier", col(name), add_rescaled), name)

    mean = sum_across_eras("weighted") / sum_across_eras("weights")
    # Clamp the mean to the range of prices seen so far to guard against floating-point error.
    low = least("low", array_min("earlier.low"))
    high = greatest("high", array_max("earlier.high"))
    return joined.select(
        "sku", time, price, greatest(low, least(high, mean)).alias("smoothed_price")
    )


def _get_prior_era_totals(
    quotes: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Collect the ``aggregates`` of all prior eras into ``earlier`` per SKU and era, omitting each SKU's first era."""
    era_totals = quotes.groupBy("sku", "era").agg(
        *(agg.overall().alias(name) for name, agg in aggregates.items())
    )
    prior_window = (
        Window.partitionBy("sku")
        .orderBy("era")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = era_totals.select(
        "sku",
        "era",
        collect_list(struct("era", *aggregates)).over(prior_window).alias("earlier"),
    )
    return prior_totals.where(size("earlier") > 0)


def compute_rolling_volatility(bars: DataFrame, days: int = 30) -> DataFrame:
    """Compute the mean close and standard deviation of log returns over the trailing ``days`` calendar days."""
    window = (
        Window.partitionBy("sku").orderBy(unix_date("day")).rangeBetween(1 - days, 0)
    )
    returns = bars.withColumn(
        "log_return", log(col("close_price") / col("previous_close"))
    )
    return returns.select(
        "sku",
        "day",
        count("*").over(window).alias("n_days"),
        avg("close_price").over(window).alias("mean_close"),
        stddev_samp("log_return").over(window).alias("volatility"),
    )


def compute_max_drawdowns(clean_quotes: DataFrame) -> DataFrame:
    """Compute each SKU's maximum drawdown and the time the price first recovered to the preceding peak."""
    time = col("price_time")
    price = col("price")
    peak_price = -col("peak.negated_price")
    quotes = (
        Series.of(clean_quotes.select("sku", time, price), ["sku"], ["price_time"])
        .running(peak=running_min(struct((-price).alias("negated_price"), time)))
        .running(
            recovered_time=running_min(
                when(price == peak_price, time), backward=True, exclusive=True
            )
        )
        .rows
    )
    trough = struct(
        (price / peak_price).alias("trough_ratio"),
        time.alias("trough_time"),
        price.alias("trough_price"),
        col("peak.price_time").alias("peak_time"),
        peak_price.alias("peak_price"),
        "recovered_time",
    )
    max_drawdowns = (
        quotes.groupBy("sku")
        .agg(F.min(trough).alias("trough"))
        .select("sku", "trough.*")
    )
    return max_drawdowns.select(
        "sku",
        "peak_time",
        "peak_price",
        "trough_time",
        "trough_price",
        "trough_ratio",
        "recovered_time",
    )


def fit_price_trends(
    clean_quotes: DataFrame,
    min_quotes: int = 10,
    min_span: timedelta = timedelta(hours=720),
) -> DataFrame:
    """Fit a log-linear price trend per SKU and return the annual growth factor and latest fitted price."""
    time = col("price_time")
    log_price = log("price")
    years = epoch_seconds(time) / _SECONDS_PER_YEAR
    fits = clean_quotes.groupBy("sku").agg(
        count("*").alias("n_quotes"),
        (F.max(time) - F.min(time)).alias("span"),
        regr_slope(log_price, years).alias("slope"),
        avg(log_price).alias("centre"),
        (F.max(years) - avg(years)).alias("years_past_centre"),
    )
    return fits.where(
        (col("n_quotes") >= min_quotes) & (col("span") >= lit(min_span))
    ).select(
        "sku",
        "n_quotes",
        exp("slope").alias("annual_factor"),
        exp(col("centre") + col("slope") * col("years_past_centre")).alias(
            "trend_price"
        ),
    )
