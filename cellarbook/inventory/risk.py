"""One-week value at risk (VaR) for positions at a cutoff, using historical simulation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    grouping,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cellarbook.catalog.products import get_latest_products
from cellarbook.functions.times import timestamp_literal
from cellarbook.inventory.positions import (
    DEFAULT_CUTOFF,
    ENDING_INVENTORY_TABLE,
    before_cutoff,
    compute_net_positions,
)

LOOKBACK_WEEKS = 52
# Rank of the loss reported as VaR, worst first. Over 52 weeks, this is roughly the 95th percentile.
RISK_RANK = 3


def value_at_risk(
    trades: DataFrame,
    quote_events: DataFrame,
    catalog: DataFrame,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute the worst and third-worst weekly loss per brand and for the portfolio from valid ``quote_events``.

    A position is units sold minus units bought, so a positive position loses when the price rises. Losses are summed
    per week before ranking, so gains and losses across SKUs offset. SKUs with a zero position or no price are
    excluded, and a week without an opening price contributes zero loss.
    """
    prices = col("prices")
    exposure = col(ENDING_INVENTORY_TABLE) * prices[0]
    weekly_returns = zip_with(
        F.slice(prices, 1, LOOKBACK_WEEKS),
        F.slice(prices, 2, LOOKBACK_WEEKS),
        lambda end, start: end / start - 1,
    )
    sku_returns = (
        compute_net_positions(before_cutoff(trades, cutoff))
        .where(col(ENDING_INVENTORY_TABLE) != 0)
        .join(_get_weekly_prices(quote_events, cutoff), "sku")
        .join(get_latest_products(catalog, "brand_id"), "sku", "left")
        .select(
            "brand_id",
            exposure.alias("exposure"),
            posexplode(weekly_returns).alias("week", "move"),
        )
    )
    weekly_losses = sku_returns.groupingSets(
        [("week", "brand_id"), ("week",)], "week", "brand_id"
    ).agg(
        when(grouping("brand_id") == 0, "brand").otherwise("total").alias("level"),
        count("*").alias("n_skus"),
        F.sum(F.abs("exposure")).alias("gross_exposure"),
        F.sum(coalesce(col("exposure") * col("move"), lit(0.0))).alias("loss"),
    )
    return weekly_losses.groupBy("level", "brand_id").agg(
        F.max("n_skus").alias("n_skus"),
        F.max("gross_exposure").alias("gross_exposure"),
        F.max("loss").alias("worst_loss"),
        sort_array(collect_list("loss"), asc=False)[RISK_RANK - 1].alias(
            "value_at_risk"
        ),
    )


def _get_weekly_prices(quote_events: DataFrame, cutoff: datetime) -> DataFrame:
    """Downsample quotes to one per week and return each SKU's weekly ``prices`` back from just before the cutoff."""
    age = timestamp_literal(cutoff - timedelta(microseconds=1)) - col("timestamp")
    weeks_old = least(
        call_function("div", age, lit(timedelta(weeks=1))), lit(LOOKBACK_WEEKS)
    )

    def get_price_as_of(weeks_back: Column) -> Column:
        return array_min(
            F.filter("closes", lambda close: close["weeks_old"] >= weeks_back)
        )["price"]

    return (
        before_cutoff(quote_events, cutoff)
        .groupBy("sku", weeks_old.alias("weeks_old"))
        .agg(F.max("quote")["market_price"].alias("price"))
        .groupBy("sku")
        .agg(collect_list(struct("weeks_old", "price")).alias("closes"))
        .select(
            "sku",
            transform(sequence(lit(0), lit(LOOKBACK_WEEKS)), get_price_as_of).alias(
                "prices"
            ),
        )
    )
