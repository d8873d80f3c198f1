"""Trade jobs over an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellarbook.desk import Desk
from cellarbook.operators.copies import repeat_rows
from cellarbook.prices import quotes, upsert
from cellarbook.sources.replay import split_deliveries
from cellarbook.sources.store import Store, save_table
from cellarbook.trades import (
    audit,
    enrichment,
    incremental,
    losses,
    orders,
    valuation,
    warehouse,
)


def executed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Parse action, SKU and signed quantity from the orders, and keep those confirmed by a transaction."""
    return orders.executed_trades(Desk(spark, folder).messages)


def parsed_orders(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Classify each order as unreadable, unconfirmed or confirmed, and quarantine the unreadable ones."""
    messages = Desk(spark, folder).messages
    malformed_orders = orders.parse_orders(messages).where(col("quantity").isNull())
    save_table("unreadable_orders", malformed_orders.select(*messages.columns), output)
    return orders.classify_orders(messages)


def deduplicated_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate resent orders and repeated confirmations to one trade per trace."""
    return orders.deduplicate_trades_by_trace(Desk(spark, folder).messages)


def priced_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Value each trade at its SKU's latest quote at or before the trade time."""
    archive = Desk(spark, folder)
    return orders.explode_trades(
        valuation.with_market_price(archive.counted_trades, archive.quotes)
    )


def enriched_trades(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Build the fact table of trades with product data, price, value and calendar fields, and export it."""
    with Store(spark, output).transaction() as transaction:
        facts = enrichment.save_fact_table(
            transaction, Desk(spark, folder).counted_facts()
        )
    return repeat_rows(facts, orders.COPIES)


def incremental_trade_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load messages and quotes in arrival order, incrementally updating a table of valued trades."""
    archive, store = Desk(spark, folder), Store(spark)
    for batch_id, (messages, prices) in enumerate(
        split_deliveries([archive.messages, archive.market_prices])
    ):
        incremental.load_trades(
            store, f"delivery-{batch_id}", messages, quotes.typed_quotes(prices)
        )
    return incremental.read_stored_trades(store)


def trade_warehouse_load(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load trades and the catalog into a star schema, and aggregate the facts by each dimension member."""
    archive = Desk(spark, folder)
    store = Store(spark, output)
    warehouse.load_warehouse(
        store,
        valuation.with_market_price(archive.counted_trades, archive.quotes),
        archive.catalog,
    )
    return warehouse.aggregate_by_member(store)


def lost_order_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the count and value of unconfirmed orders by quarter and failure reason."""
    archive = Desk(spark, folder)
    return losses.summarize_losses_by_reason(
        losses.find_lost_orders(
            archive.messages, quotes.get_valid_quote_events(archive.market_prices)
        )
    )


def late_quote_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """List the trades whose price changes once corrections and back-dated quotes are merged in."""
    archive = Desk(spark, folder)
    corrected_quotes = upsert.apply_corrections(
        archive.market_prices, archive.late_prices
    )
    return orders.explode_trades(
        valuation.find_restatements(
            archive.counted_trades, archive.quotes, corrected_quotes
        )
    )


def trades_priced_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Value each trade using only the quotes received by the trade time, to audit look-ahead bias."""
    archive = Desk(spark, folder)
    return orders.explode_trades(
        valuation.with_point_in_time_price(archive.counted_trades, archive.quotes)
    )


def nearest_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Value each trade at the nearest valid quote within a week before or after it."""
    archive = Desk(spark, folder)
    return orders.explode_trades(
        valuation.with_nearest_price(archive.counted_trades, archive.clean_quotes)
    )


def trade_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Add the range and mean of the quotes in the 24 hours before each trade."""
    archive = Desk(spark, folder)
    return orders.explode_trades(
        valuation.with_trailing_price_stats(
            archive.counted_trades, archive.clean_quotes
        )
    )


def daily_order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders per day that pass parsing, confirmation, catalog lookup and pricing."""
    archive = Desk(spark, folder)
    return audit.compute_order_funnel(archive.messages, archive.catalog, archive.quotes)


def amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the amount logged on each confirmation with the booked market value."""
    archive = Desk(spark, folder)
    return audit.reconcile_amounts(archive.messages, archive.quotes)


def price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the quarterly trade volume that is unpriced or valued at stale quotes."""
    archive = Desk(spark, folder)
    trades = archive.counted_trades.drop("trace_id", "action")
    return audit.compute_price_coverage(
        valuation.with_market_price(trades, archive.quotes)
    )


def trade_markouts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-week markouts per SKU and quarter to measure how well trades were timed."""
    archive = Desk(spark, folder)
    return audit.compute_markouts(
        archive.counted_trades.drop("trace_id", "action"),
        quotes.get_valid_quote_events(archive.market_prices),
    )


def approx_trade_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of trade value per quarter and action."""
    archive = Desk(spark, folder)
    valued_trades = valuation.with_market_price(
        archive.counted_trades.drop("trace_id"), archive.quotes
    )
    return audit.estimate_value_quantiles(
        orders.explode_trades(valued_trades.drop("sku", "quantity", "price_time"))
    )


def trade_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible random sample of trades, stratified by quarter and action, for manual review."""
    return audit.draw_audit_sample(deduplicated_trades(spark, folder))
