"""Streaming jobs that consume the live quote feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cellarbook.functions.times import timestamp_literal
from cellarbook.operators.asof import bitemporal_asof_join
from cellarbook.operators.combining import union_by_name
from cellarbook.prices import history
from cellarbook.prices.quotes import to_quote_events, typed_quotes
from cellarbook.session import materialize_with_metrics
from cellarbook.sources.store import Transaction
from cellarbook.streaming.feeds import read_message_stream, read_price_stream
from cellarbook.streaming.job import StreamJob, advance_clock
from cellarbook.trades.orders import TRADE_COLUMNS, readable_orders
from cellarbook.trades.valuation import value_trades, with_asof_quote

LATEST_PRICES = "latest_prices"
PRICED_ORDERS = "priced_orders"
PENDING_ORDERS = "held_orders"


class LatestPrices(StreamJob):
    """Maintain the latest quote per SKU. Files may arrive out of order; an older quote never overwrites a newer one."""

    output_mode = "update"

    def stream(self) -> DataFrame:
        events = to_quote_events(
            typed_quotes(read_price_stream(self.spark, self.inbox))
        )
        return events.groupBy("sku").agg(
            F.max("quote").alias("quote"), count("*").alias("n_quotes")
        )

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        # The streaming aggregates are cumulative and never decrease, so the maximum is the latest value.
        transaction.merge(
            LATEST_PRICES, batch, ["sku"], {"quote": F.max, "n_quotes": F.max}
        )

    def result(self) -> DataFrame:
        latest = self.store.read(LATEST_PRICES)
        return latest.select(
            "sku",
            "quote.quote_id",
            "quote.price_time",
            "quote.market_price",
            "n_quotes",
        )


class PricedOrders(StreamJob):
    """Price each order once, as of its event time, using only quotes received no later than the order.

    The inbox contains the folders ``messages`` and ``prices``, which must advance together in
    ``received_at`` order. Orders with the latest arrival time are buffered until the clock advances, because
    the next batch may contain a quote with the same arrival time.
    """

    def stream(self) -> DataFrame:
        orders = readable_orders(
            read_message_stream(self.spark, f"{self.inbox}/messages")
        )
        quotes = typed_quotes(read_price_stream(self.spark, f"{self.inbox}/prices"))
        return union_by_name(
            orders.select(*TRADE_COLUMNS, "received_at"),
            to_quote_events(quotes, "received_at"),
        )

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        is_quote = col("quote").isNotNull()
        combined, metrics, clock = advance_clock(
            transaction,
            union_by_name(
                batch, transaction.read(PENDING_ORDERS, like=batch.drop("quote"))
            ),
            quoted=history.collect_quarters(is_quote),
            ordered=history.collect_quarters(~is_quote),
        )
        new_events = combined.where(is_quote).select(
            "sku", "timestamp", "quote", "received_at"
        )
        orders = combined.where(~is_quote).drop("quote")
        is_ready = col("received_at") < timestamp_literal(clock)
        # Stored quotes have no arrival time because they are visible to every order in this batch.
        events = union_by_name(
            new_events,
            history.read_events_for_trades(transaction, orders, metrics["ordered"]),
        )
        history.add_quotes(transaction, new_events, metrics["quoted"])
        transaction.replace(PENDING_ORDERS, orders.where(~is_ready))

        quoted_orders = bitemporal_asof_join(
            orders.where(is_ready), events, ["sku"], "timestamp", "received_at"
        )
        self._emit(transaction, quoted_orders)

    def finish(self) -> None:
        pending, metrics = materialize_with_metrics(
            self.store.read(PENDING_ORDERS), quarters=history.collect_quarters()
        )
        if not metrics["count"]:
            return
        with self.store.transaction() as transaction:
            transaction.replace(PENDING_ORDERS, pending.limit(0))
            events = history.read_events_for_trades(
                transaction, pending, metrics["quarters"]
            )
            self._emit(transaction, with_asof_quote(pending, events))

    def result(self) -> DataFrame:
        return self.store.read(PRICED_ORDERS)

    @staticmethod
    def _emit(transaction: Transaction, quoted_orders: DataFrame) -> None:
        transaction.append(
            PRICED_ORDERS,
            value_trades(quoted_orders).withColumnRenamed(
                "transaction_value", "order_value"
            ),
        )
