"""Common input tables for jobs, derived from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellarbook.catalog.products import flatten_products
from cellarbook.prices.quotes import clean_quotes, typed_quotes
from cellarbook.sources.archive import Archive
from cellarbook.trades import enrichment, orders


class Desk(Archive):
    """An archive's raw tables, plus the derived tables shared across jobs."""

    @property
    def catalog(self) -> DataFrame:
        """The flattened product table."""
        return flatten_products(self.products)

    @property
    def quotes(self) -> DataFrame:
        """Daily quotes with their SKUs, including those with invalid prices."""
        return typed_quotes(self.market_prices)

    @property
    def clean_quotes(self) -> DataFrame:
        """Quotes deduplicated to one valid price per SKU and timestamp."""
        return clean_quotes(self.market_prices)

    @property
    def trades(self) -> DataFrame:
        """Trades reconstructed from the message feed, one row per trade."""
        return orders.trades(self.messages)

    @property
    def counted_trades(self) -> DataFrame:
        """Trades collapsed to one row per order with a ``copies`` count, for use in aggregations."""
        return orders.counted_trades(self.messages)

    def described(self, trades: DataFrame) -> DataFrame:
        """Enrich ``trades`` with product and calendar columns."""
        return enrichment.with_calendar(enrichment.with_products(trades, self.catalog))

    def described_totals(self, trades: DataFrame, period: str = "quarter") -> DataFrame:
        """Aggregate counted ``trades`` by SKU and period before adding product and calendar columns."""
        return self.described(orders.aggregate_trades(trades, period))

    def counted_facts(self) -> DataFrame:
        """Price the counted trades and enrich them with all fact table columns."""
        return enrichment.counted_facts(self.messages, self.catalog, self.quotes)
