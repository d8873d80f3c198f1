"""Price jobs over an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.desk import Desk
from cellarbook.operators.combining import aggregate_by, union_by_name
from cellarbook.prices import (
    comovement,
    compaction,
    quality,
    quotes,
    resampling,
    statistics,
    upsert,
)
from cellarbook.session import materialize, create_scratch_folder
from cellarbook.sources.price_files import read_price_files
from cellarbook.sources.replay import restore_price_files, split_deliveries
from cellarbook.sources.store import Store, save_table


def restore_price_folder(archive: Desk) -> str:
    """Restore the daily and late-arriving price files into one folder, preserving each file's schema."""
    return restore_price_files(archive.market_prices, archive.late_prices)


def market_data(
    spark: SparkSession, folder: str, *, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Combine price files with different schemas into one typed quote table and export it as CSV."""
    files = read_price_files(spark, restore_price_folder(Desk(spark, folder)))
    with Store(spark, output).transaction() as transaction:
        return quotes.save_market_data(transaction, *files.tables, strict=strict)[0]


def price_archive_compaction(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally compact the price files into monthly partitions and summarize each month."""
    archive = Desk(spark, folder)
    store = Store(spark, output)
    landing_dir = create_scratch_folder(spark, "prices")
    feeds = archive.market_prices, archive.late_prices
    arrivals = union_by_name(
        *(feed.select("file_name", "received_at") for feed in feeds)
    )
    for (files,) in split_deliveries(
        [materialize(aggregate_by(arrivals, ["file_name"], {"received_at": F.min}))]
    ):
        restore_price_files(
            *(feed.join(files, "file_name", "left_semi") for feed in feeds), landing_dir
        )
        compaction.compact_price_files(store, landing_dir)
    return compaction.summarize_by_month(store.read(compaction.PRICE_ARCHIVE))


def quote_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily quotes, then upsert corrections and backdated quotes by quote id."""
    archive, store = Desk(spark, folder), Store(spark)
    upsert.merge_prices(store, "daily", archive.market_prices, corrections=False)
    upsert.merge_prices(store, "late", archive.late_prices, corrections=True)
    return upsert.read_stored_quotes(store)


def price_file_validation(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Count invalid, duplicate and conflicting rows per price file, and quarantine the invalid rows."""
    archive = Desk(spark, folder)
    prices = quotes.normalize_price_tables(archive.market_prices, archive.late_prices)
    save_table("flawed_quotes", quality.find_invalid_rows(prices), output)
    return quality.build_file_quality_report(prices)


def clean_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the daily quotes to one valid price per SKU and timestamp."""
    return Desk(spark, folder).clean_quotes


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outliers relative to neighbouring quotes, such as prices with a misplaced decimal point."""
    return quality.detect_spikes(clean_quotes(spark, folder))


def price_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Build constant-price validity intervals for point-in-time lookups."""
    return resampling.build_validity_intervals(
        quotes.to_quote_events(Desk(spark, folder).quotes)
    )


def daily_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each SKU's quotes into daily open, high, low and close (OHLC) bars."""
    return resampling.build_daily_bars(clean_quotes(spark, folder))


def weekly_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the quotes to a forward-filled weekly series per SKU."""
    return resampling.resample_weekly(clean_quotes(spark, folder))


def time_weighted_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-weighted average price per SKU and month."""
    return resampling.compute_time_weighted_means(clean_quotes(spark, folder))


def smoothed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SKU's exponentially weighted moving average price with a one-week half-life."""
    return statistics.with_smoothed_price(clean_quotes(spark, folder))


def rolling_price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SKU's 30-day moving average price and volatility."""
    return statistics.compute_rolling_volatility(daily_price_bars(spark, folder))


def price_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SKU's maximum price drawdown."""
    return statistics.compute_max_drawdowns(clean_quotes(spark, folder))


def price_trend_per_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each SKU's annual price growth factor."""
    return statistics.fit_price_trends(clean_quotes(spark, folder))


def brand_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of price movements between SKUs of the same brand."""
    archive = Desk(spark, folder)
    monthly_closes = resampling.get_monthly_closes(
        quotes.get_valid_quote_events(archive.market_prices)
    )
    return comovement.compute_brand_correlations(monthly_closes, archive.catalog)


def category_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build a monthly price index per product category."""
    return comovement.compute_category_index(
        clean_quotes(spark, folder), Desk(spark, folder).catalog
    )
