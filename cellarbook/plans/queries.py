"""Queries that run the batch job against an archive folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cellarbook.desk import Desk
from cellarbook.functions.times import timestamp_literal
from cellarbook.inventory import positions
from cellarbook.logs.entries import clean_entries, records
from cellarbook.logs.lines import number_entries
from cellarbook.logs.parsing import extract_clean_entries
from cellarbook.logs.queries import read_restored_split_log
from cellarbook.operators.combining import union_by_name
from cellarbook.plans import changes, etl
from cellarbook.prices.queries import restore_price_folder
from cellarbook.prices.quotes import typed_quotes
from cellarbook.session import (
    materialize_as_parquet,
    create_scratch_folder,
    run_concurrently,
)
from cellarbook.sources.price_files import read_price_files
from cellarbook.sources.replay import (
    update_price_files,
    original_file_name,
    restore_catalog,
    restore_price_files,
    restore_text_files,
)
from cellarbook.sources.store import Store, save_table
from cellarbook.trades import lineage
from cellarbook.trades.enrichment import FACT_TABLE, counted_facts, save_fact_table
from cellarbook.trades.orders import is_trade_candidate

FIRST_RUN_CUTOFF = datetime(2025, 1, 1)
INVENTORY_CUTOFFS = (datetime(2024, 7, 1), positions.DEFAULT_CUTOFF)


def trade_etl_run(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Run the full job on restored input folders and summarize each output."""
    return etl.describe_outputs(_run_etl_from_archive(Desk(spark, folder), output))


def stage_row_counts(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Run the full job and return its audit table of file, entry and row counts per stage."""
    return _run_etl_from_archive(Desk(spark, folder), output).read(etl.STAGE_COUNTS)


def final_clean_dataset(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Build the trade table from the logs, catalog and all prices, save it as CSV and read it back."""
    archive = Desk(spark, folder)
    store = Store(spark, output)
    messages = records(extract_clean_entries(read_restored_split_log(archive)))
    quotes = typed_quotes(archive.market_prices, archive.late_prices)
    with store.transaction() as transaction:
        save_fact_table(transaction, counted_facts(messages, archive.catalog, quotes))
    return store.read(FACT_TABLE)


def published_run_changes(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    first_run_before: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Publish a run on inputs received before ``first_run_before``, rerun on all inputs and count changed rows."""
    archive = Desk(spark, folder)
    in_first_run = col("received_at") < timestamp_literal(first_run_before)
    inputs = _restore_inputs(archive, in_first_run)
    root = _run_etl(archive, inputs, output).root.uri
    before = changes.read_published_outputs(spark, root)
    _restore_remaining_inputs(archive, inputs, ~in_first_run.eqNullSafe(True))
    _run_etl(archive, inputs, root)
    return changes.compare_runs(
        before,
        changes.read_published_outputs(spark, root),
        Store(spark, f"{root}/changes"),
    )


def saved_inventory_report(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Save the trade table once and use it to report watch-list and catalog SKU positions at two cutoffs."""
    archive = Desk(spark, folder)
    root = output or create_scratch_folder(spark, "outputs")
    final_clean_dataset(spark, folder, output=root)
    catalog_skus = (
        archive.catalog.where(col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.min("id").alias("list_position"))
    )
    reports = [
        positions.build_report_from_saved_trades(
            root, skus, cutoff, f"{root}/inventory/{name}-{cutoff:%Y-%m-%d}"
        ).select(
            timestamp_literal(cutoff).alias("cutoff"),
            lit(name).alias("sku_list"),
            "sku",
            "list_position",
            positions.ENDING_INVENTORY_TABLE,
        )
        for cutoff in INVENTORY_CUTOFFS
        for name, skus in {"watch": archive.watch_list, "catalog": catalog_skus}.items()
    ]
    return union_by_name(*reports)


def trade_lineage(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Trace every row of the trade table back to its two log entries, its catalog row and its price file."""
    archive = Desk(spark, folder)
    messages = records(
        clean_entries(number_entries(read_restored_split_log(archive))),
        "line_no",
        "file_name",
    )
    quotes = typed_quotes(
        *read_price_files(spark, restore_price_folder(archive)).tables
    )
    lineage_df = lineage.build_trade_lineage(
        materialize_as_parquet(messages.where(is_trade_candidate())),
        archive.catalog,
        quotes.withColumn("file_name", original_file_name(col("file_name"))),
    )
    return save_table(lineage.LINEAGE, lineage_df, output)


def _run_etl_from_archive(archive: Desk, output: str | None) -> Store:
    """Run the job on all archived inputs."""
    return _run_etl(archive, _restore_inputs(archive, lit(True)), output)


def _run_etl(archive: Desk, inputs: etl.InputFolders, output: str | None) -> Store:
    options = etl.EtlOptions(watch_list=archive.watch_list)
    return etl.run_etl(
        archive.spark,
        inputs,
        output or create_scratch_folder(archive.spark, "outputs"),
        options,
    )


def _restore_inputs(archive: Desk, has_arrived: Column) -> etl.InputFolders:
    """Restore the catalog, plus the archived logs and prices matching ``has_arrived``, into new folders."""
    folders = run_concurrently(
        archive.spark,
        lambda: restore_text_files(archive.log_files.where(has_arrived)),
        lambda: restore_catalog(archive.products),
        lambda: restore_price_files(
            archive.market_prices.where(has_arrived),
            archive.late_prices.where(has_arrived),
        ),
    )
    return etl.InputFolders(*folders)


def _restore_remaining_inputs(
    archive: Desk, inputs: etl.InputFolders, is_new: Column
) -> None:
    """Add the logs and prices that :func:`_restore_inputs` filtered out."""
    run_concurrently(
        archive.spark,
        lambda: restore_text_files(archive.log_files.where(is_new), inputs.logs),
        lambda: update_price_files(
            archive.market_prices, archive.late_prices, is_new, inputs.prices
        ),
    )
