"""The batch ETL job: build the trade table and its reports from the log, catalog and price folders."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cellarbook.catalog.files import read_catalog
from cellarbook.functions.numbers import sum_or_zero
from cellarbook.functions.times import timestamp_literal
from cellarbook.inventory import positions
from cellarbook.logs.entries import parse_records_by_type
from cellarbook.logs.lines import MERGED_LOG
from cellarbook.logs.parsing import parse_log, read_split_log
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.joins import broadcast_if_small
from cellarbook.prices.quotes import MARKET_DATA, save_market_data
from cellarbook.sales import brands, regions
from cellarbook.session import (
    materialize_with_metrics,
    observe_metrics,
    run_concurrently,
    temporary_defaults,
)
from cellarbook.sources.price_files import read_price_files
from cellarbook.sources.store import Store
from cellarbook.sources.text_files import SMALL_FILE_SETTINGS
from cellarbook.trades.enrichment import FACT_TABLE, counted_facts, save_fact_table
from cellarbook.trades.orders import count_trades

logger = logging.getLogger(__name__)

STAGE_COUNTS = "stage_row_counts"
# Maps each output to the (quantity, value) columns that are summed for its summary.
OUTPUT_TOTALS = {
    MERGED_LOG: (None, None),
    MARKET_DATA: (None, "price_usd"),
    FACT_TABLE: ("quantity", "transaction_value"),
    regions.TOP_REGIONS: ("quantity", None),
    brands.RANKING: (None, "transaction_value"),
    brands.TOP_BRANDS: (None, "transaction_value"),
    positions.ENDING_INVENTORY_TABLE: ("ending inventory", None),
}


@dataclass(frozen=True)
class InputFolders:
    """Folders containing ``log_<number>.txt``, ``skus.json`` and ``market_prices_*.parquet``."""

    logs: str
    catalog: str
    prices: str


@dataclass(frozen=True)
class EtlOptions:
    """Report parameters and input parsing options.

    ``watch_list`` is a table of ``sku, list_position`` and defaults to the standard list.
    ``strict_times`` fails the run on an unparseable quote timestamp, and ``more_time_spellings`` accepts additional
    timestamp formats. ``all_attributes`` includes product fields outside the declared schema in the trade table.
    """

    year: int = brands.DEFAULT_YEAR
    last_week: int = brands.DEFAULT_LAST_WEEK
    winners: int = brands.DEFAULT_WINNERS
    cutoff: datetime = positions.DEFAULT_CUTOFF
    watch_list: DataFrame | None = None
    strict_times: bool = False
    more_time_spellings: bool = False
    all_attributes: bool = False


DEFAULT_OPTIONS = EtlOptions()


def run_etl(
    spark: SparkSession,
    inputs: InputFolders,
    output: str,
    options: EtlOptions = DEFAULT_OPTIONS,
) -> Store:
    """Run the full job and return the store at ``output`` that holds its results.

    Outputs are published atomically after the last one is written, so a failed or interrupted run
    leaves the previous outputs in place. A missing or unreadable input raises ``InputError``.
    """
    # Scope the settings around all readers; otherwise the first to finish would reset them for the others.
    with temporary_defaults(spark, SMALL_FILE_SETTINGS):
        catalog, price_files, split_log = run_concurrently(
            spark,
            lambda: broadcast_if_small(
                read_catalog(
                    spark, inputs.catalog, all_attributes=options.all_attributes
                )
            ),
            lambda: read_price_files(spark, inputs.prices),
            lambda: read_split_log(spark, inputs.logs),
        )
    watch_list = (
        positions.watch_list(spark)
        if options.watch_list is None
        else options.watch_list
    )

    store = Store(spark, output)
    with store.transaction() as transaction:
        quotes, quote_observation = save_market_data(
            transaction,
            *price_files.tables,
            strict=options.strict_times,
            more_spellings=options.more_time_spellings,
        )
        log = parse_log(split_log, transaction)
        messages = parse_records_by_type(log.raw_entries, "ORDER", "TRANSACTION")
        facts, fact_observation = _observe_fact_counts(
            counted_facts(messages, catalog, quotes), options
        )
        facts = save_fact_table(transaction, facts)

        regions.save_top_regions(transaction, regions.get_top_regions(facts))
        sells = facts.where(brands.in_sales_window(options.year, options.last_week))
        revenues, revenue_metrics = materialize_with_metrics(
            brands.aggregate_revenue(sells)
        )
        brands.save_ranking(transaction, revenues)
        brands.save_winners(transaction, revenues, options.winners)
        transaction.notes["summary"] = brands.summary(
            revenues, options.winners
        ).first()["summary"]
        saved_facts = transaction.read(FACT_TABLE)
        counts = {
            **log.report(),
            "price_files": price_files.n_files,
            "quotes": quote_observation.get["count"],
            **{
                stage: n
                for stage, n in fact_observation.get.items()
                if stage != "count"
            },
            "brand_groups": revenue_metrics["count"],
        }
        positions.save_inventory_report(
            transaction,
            positions.ending_inventory(saved_facts, watch_list, options.cutoff),
        )
        audit = pa.table({"stage": list(counts), "n": list(counts.values())})
        transaction.replace(STAGE_COUNTS, spark.createDataFrame(audit).coalesce(1))

    logger.info("Rows per stage: %s", counts)
    logger.info("%s", store.notes["summary"])
    return store


def _observe_fact_counts(
    facts: DataFrame, options: EtlOptions
) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``facts`` that counts each report's input trades without an extra scan."""
    conditions = {
        "clean_rows": None,
        f"early_{options.year}_sells": brands.in_sales_window(
            options.year, options.last_week
        ),
        "before_cutoff": col("timestamp") < timestamp_literal(options.cutoff),
    }
    return observe_metrics(
        facts,
        **{
            stage: count_trades(facts, condition)
            for stage, condition in conditions.items()
        },
    )


def describe_outputs(store: Store) -> DataFrame:
    """Return the row count, total quantity and total absolute value of each saved output."""
    summaries = [
        store.read(output).agg(
            lit(output).alias("output"),
            count("*").alias("n_rows"),
            (sum_or_zero(quantity_col) if quantity_col else lit(None))
            .cast("long")
            .alias("total_quantity"),
            (sum_or_zero(F.abs(value_col)) if value_col else lit(None))
            .cast("double")
            .alias("total_value"),
        )
        for output, (quantity_col, value_col) in OUTPUT_TOTALS.items()
    ]
    return union_by_name(*summaries)
