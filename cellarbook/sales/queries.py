"""Sales jobs over an archive folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellarbook.desk import Desk
from cellarbook.prices.quotes import to_quote_events
from cellarbook.sales import brands, regions
from cellarbook.session import materialize
from cellarbook.sources.store import Store
from cellarbook.trades.valuation import value_trades, with_market_price, with_asof_quote

logger = logging.getLogger(__name__)


def get_priced_sells(archive: Desk) -> DataFrame:
    """Return the sell trades in ``counted_trades`` with their market values."""
    sells = archive.counted_trades.where(col("action") == "sell").drop("trace_id")
    return with_market_price(sells, archive.quotes)


def window_revenues(
    archive: Desk,
    year: int = brands.DEFAULT_YEAR,
    last_week: int = brands.DEFAULT_LAST_WEEK,
) -> DataFrame:
    """Compute revenue per brand and SKU in the sales window, filtering trades and quotes before the as-of join."""
    sells = archive.counted_trades.where(brands.in_sales_window(year, last_week)).drop(
        "trace_id"
    )
    events = brands.get_sales_window_events(
        to_quote_events(archive.quotes), year, last_week
    )
    return brands.aggregate_revenue(
        archive.described_totals(value_trades(with_asof_quote(sells, events)), "year")
    )


def top_region_per_sku(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Find and export the region with the highest net traded quantity for each SKU and quarter."""
    archive = Desk(spark, folder)
    # Each SKU has only a few rows per quarter, so one shuffle by SKU serves both the aggregation and the ranking.
    top_regions = materialize(
        regions.get_top_regions(
            archive.described_totals(archive.counted_trades).repartition("sku")
        )
    )
    with Store(spark, output).transaction() as transaction:
        regions.save_top_regions(transaction, top_regions)
    return top_regions


def most_profitable_brands(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Rank and export every brand and SKU pair by sales revenue up to week 21 of 2024."""
    totals = materialize(window_revenues(Desk(spark, folder)))
    with Store(spark, output).transaction() as transaction:
        brands.save_ranking(transaction, totals)
        return brands.rank_by_revenue(totals)


def two_most_profitable_brands(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    year: int = brands.DEFAULT_YEAR,
    last_week: int = brands.DEFAULT_LAST_WEEK,
    count: int = brands.DEFAULT_WINNERS,
) -> DataFrame:
    """Find, export and log the top brand and SKU pairs by revenue (by default, the top two up to week 21 of 2024)."""
    totals = materialize(window_revenues(Desk(spark, folder), year, last_week))
    with Store(spark, output).transaction() as transaction:
        brands.save_ranking(transaction, totals)
        brands.save_winners(transaction, totals, count)
        logger.info("%s", brands.summary(totals, count).first()["summary"])
    return brands.winners(totals, count)


def brand_summary_sentence(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the top two brands and their revenues in one sentence."""
    return brands.summary(window_revenues(Desk(spark, folder)))


def top_brands_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top two brands per quarter by revenue across all their SKUs."""
    archive = Desk(spark, folder)
    return brands.get_quarterly_top_brands(
        archive.described_totals(get_priced_sells(archive))
    )


def weekly_brand_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly sales per brand, with a rolling total and prior-year revenue."""
    archive = Desk(spark, folder)
    return brands.compute_weekly_sales(
        archive.described_totals(get_priced_sells(archive), "week")
    )


def brand_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each brand's quarterly revenue change into volume, price, gained-SKU and lost-SKU effects."""
    archive = Desk(spark, folder)
    return brands.compute_revenue_bridge(
        archive.described_totals(get_priced_sells(archive))
    )


def sku_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all SKUs by sales revenue and classify them as A, B or C by cumulative share."""
    return brands.classify_skus_by_revenue(get_priced_sells(Desk(spark, folder)))


def region_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each category's regions by gross traded volume per quarter."""
    archive = Desk(spark, folder)
    return regions.compute_volume_shares(
        archive.described_totals(archive.counted_trades)
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by country, region and brand, with subtotals and a grand total."""
    archive = Desk(spark, folder)
    return regions.revenue_rollup(archive.described_totals(get_priced_sells(archive)))
