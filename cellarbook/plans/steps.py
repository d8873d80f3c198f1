"""Run individual steps of the batch job against an archive folder.

Use these to debug a report. Each returns the output of one step: a read, parse, join or aggregation,
or an export as a consumer would read it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rtrim

from cellarbook.catalog.files import read_nested_catalog
from cellarbook.desk import Desk
from cellarbook.functions.times import parse_time
from cellarbook.inventory import positions
from cellarbook.logs import entries, lines
from cellarbook.logs.files import normalize_file_texts
from cellarbook.logs.queries import read_restored_log_files
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.nested import flatten
from cellarbook.prices import quotes
from cellarbook.prices.queries import restore_price_folder
from cellarbook.sales import brands, regions
from cellarbook.sales.queries import window_revenues
from cellarbook.sources.price_files import read_price_files
from cellarbook.sources.replay import restore_catalog
from cellarbook.sources.store import Store, save_table
from cellarbook.trades import enrichment, orders, valuation


def scan_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the number, name and text of each file in the log folder."""
    return normalize_file_texts(read_restored_log_files(Desk(spark, folder)))


def scan_sku_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON catalog without flattening it."""
    return read_nested_catalog(spark, restore_catalog(Desk(spark, folder).products))


def scan_price_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union all price files, with timestamps cast to strings and no cleaning applied."""
    files = read_price_files(spark, restore_price_folder(Desk(spark, folder)))
    prices = union_by_name(
        *(
            table.withColumn("timestamp", col("timestamp").cast("string"))
            for table in files.tables
        )
    )
    return prices.select("quote_id", "timestamp", "price_usd", "venue")


def stitch_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate the log files into numbered lines, without saving them."""
    return lines.explode_line_blocks(
        lines.build_line_blocks(Desk(spark, folder).log_files)
    )


def assemble_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Split the log into entries, preserving embedded line breaks."""
    raw = entries.raw_entries(Desk(spark, folder).log_files)
    return raw.withColumn("entry", rtrim("entry", lit("\n")))


def normalize_entry_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim each entry and collapse it to a single line."""
    return entries.extract_log_entries(Desk(spark, folder).log_files)


def split_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Split each complete entry into its four string fields."""
    return entries.entry_fields(normalize_entry_text(spark, folder), "file_name")


def parse_timestamp_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the log into typed records with their source file names. Invalid timestamps become null."""
    return entries.records(normalize_entry_text(spark, folder), "file_name")


def flatten_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the catalog into columns named by their full field paths."""
    return flatten(Desk(spark, folder).products)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the flattened catalog columns to their short names."""
    return Desk(spark, folder).catalog


def union_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Union daily and late-arriving price rows by column name, keeping rows with unparseable timestamps."""
    archive = Desk(spark, folder)
    prices = quotes.normalize_price_tables(archive.market_prices, archive.late_prices)
    return prices.select("file_name", "quote_id", "timestamp", "price_usd", "venue")


def parse_timestamp_strict(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    quarantine: bool = True,
) -> DataFrame:
    """Parse all price timestamps strictly. Unparseable ones fail the step unless they are quarantined first."""
    archive = Desk(spark, folder)
    late_prices = archive.late_prices
    if quarantine:
        save_table(
            quotes.UNREADABLE_QUOTES, quotes.unreadable_quotes(late_prices), output
        )
        late_prices = late_prices.where(
            col("timestamp").isNull() | parse_time(col("timestamp")).isNotNull()
        )
    return quotes.strict_quotes(archive.market_prices, late_prices).select(
        "quote_id", "timestamp", "price_usd"
    )


def extract_quote_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the SKU from each price row's quote id."""
    archive = Desk(spark, folder)
    return quotes.normalize_price_tables(
        archive.market_prices, archive.late_prices
    ).select("quote_id", "sku")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to ORDER messages."""
    return orders.order_messages(Desk(spark, folder).messages).select(
        *entries.RECORD_COLUMNS
    )


def extract_order_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each order's action, SKU and quantity as strings."""
    return orders.with_order_fields(filter_orders(spark, folder)).drop("message_type")


def signed_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each order's signed quantity: negative for buys, null if unparseable."""
    return orders.parse_orders(Desk(spark, folder).messages).select(
        *orders.TRADE_COLUMNS
    )


def drop_unparsed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Drop orders that could not be parsed."""
    return orders.readable_orders(Desk(spark, folder).messages).select(
        *orders.TRADE_COLUMNS
    )


def project_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Select the trace id and unparsed amount of each confirmation that has a trace id."""
    return orders.confirmations(Desk(spark, folder).messages)


def join_sku_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Join product data to the trades, keeping unknown SKUs."""
    archive = Desk(spark, folder)
    return orders.explode_trades(
        enrichment.with_products(archive.counted_trades, archive.catalog)
    )


def asof_join_price(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each trade to the quote in effect at its timestamp."""
    archive = Desk(spark, folder)
    trades_with_quotes = valuation.with_asof_quote(
        archive.counted_trades, quotes.to_quote_events(archive.quotes)
    )
    return orders.explode_trades(trades_with_quotes).select(
        *orders.TRADE_COLUMNS, "quote.*"
    )


def derive_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Add the calendar year and quarter and the ISO week to the trades."""
    return enrichment.with_calendar(Desk(spark, folder).trades)


def prune_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Project trades, products and quotes to the fact table's 29 columns, without saving it."""
    return orders.explode_trades(Desk(spark, folder).counted_facts())


def sort_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the fact table by trace id, then by quote time descending."""
    return enrichment.sort_for_export(
        enrichment.materialize_facts_with_ids(Desk(spark, folder).counted_facts())
    )


def sum_quantity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the signed quantity per SKU, quarter and region."""
    archive = Desk(spark, folder)
    return regions.region_volumes(archive.described_totals(archive.counted_trades))


def sort_region_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sort regions by quantity within each SKU and quarter."""
    return regions.sort_for_report(sum_quantity_by_region(spark, folder))


def top_one_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top region for each SKU and quarter, without saving the result."""
    archive = Desk(spark, folder)
    return regions.get_top_regions(archive.described_totals(archive.counted_trades))


def filter_sales_window(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to sell trades in 2024 through ISO week 21."""
    return Desk(spark, folder).trades.where(brands.in_sales_window())


def sum_value_by_brand_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue in the sales window per brand and SKU."""
    return window_revenues(Desk(spark, folder))


def rank_brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank (brand, SKU) pairs by revenue, without saving the result."""
    return brands.rank_by_revenue(sum_value_by_brand_sku(spark, folder))


def top_k_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top two (brand, SKU) pairs by revenue, without saving the result."""
    return brands.winners(sum_value_by_brand_sku(spark, folder))


def filter_before_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to trades before the inventory cutoff."""
    return positions.before_cutoff(Desk(spark, folder).trades)


def filter_sku_list(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to trades of watch-list SKUs."""
    return orders.explode_trades(_get_watched_trades(Desk(spark, folder)))


def sum_quantity_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Return every SKU's net position at the cutoff, whether or not it is on the watch list."""
    archive = Desk(spark, folder)
    return positions.compute_net_positions(
        archive.described_totals(
            positions.before_cutoff(archive.counted_trades), "year"
        )
    )


def sort_by_sku_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions of watch-list SKUs in list order, bypassing the saved trade table."""
    archive = Desk(spark, folder)
    trades = archive.described_totals(
        positions.before_cutoff(_get_watched_trades(archive)), "year"
    )
    return positions.sort_by_watch_list(
        positions.ending_inventory(trades, archive.watch_list)
    )


def sink_merged_log(spark: SparkSession, folder: str) -> DataFrame:
    """Save the merged log and read its lines back."""
    texts = lines.with_boundary_lines(
        normalize_file_texts(Desk(spark, folder).log_files)
    )
    return _save_and_reload(lines.MERGED_LOG, lines.save_merged_log, texts)


def sink_market_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the quotes of all price files as CSV and read them back."""
    archive = Desk(spark, folder)
    return _save_and_reload(
        quotes.MARKET_DATA,
        quotes.save_market_data,
        archive.market_prices,
        archive.late_prices,
    )


def sink_enriched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fact table as CSV and read it back with its declared schema."""
    return _save_and_reload(
        enrichment.FACT_TABLE,
        enrichment.save_fact_table,
        Desk(spark, folder).counted_facts(),
    )


def sink_top_region_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the top regions as CSV and read them back."""
    return _save_and_reload(
        regions.TOP_REGIONS, regions.save_top_regions, top_one_per_group(spark, folder)
    )


def sink_top_brands_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the top two brands as CSV and read them back."""
    return _save_and_reload(
        brands.TOP_BRANDS, brands.save_winners, sum_value_by_brand_sku(spark, folder)
    )


def sink_brand_ranking_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full brand ranking as CSV and read it back."""
    return _save_and_reload(
        brands.RANKING, brands.save_ranking, sum_value_by_brand_sku(spark, folder)
    )


def _get_watched_trades(archive: Desk) -> DataFrame:
    """Return the counted trades of watch-list SKUs, filtering orders before the join with confirmations."""
    traced_orders = orders.get_traced_orders(archive.messages).select(
        *orders.TRADE_COLUMNS
    )
    return orders.join_confirmation_counts(
        positions.filter_watch_list_trades(traced_orders, archive.watch_list),
        archive.messages,
    )


def _save_and_reload(
    table: str, save: Callable[..., object], *inputs: DataFrame
) -> DataFrame:
    store = Store(inputs[0].sparkSession)
    with store.transaction() as transaction:
        save(transaction, *inputs)
    return store.read(table)
