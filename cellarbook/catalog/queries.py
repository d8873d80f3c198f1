"""Catalog jobs that run on an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_decode

from cellarbook.catalog import files, history, profile, quality, upsert
from cellarbook.desk import Desk
from cellarbook.operators.combining import union_by_name
from cellarbook.sources.replay import (
    restore_catalog,
    restore_text_files,
    split_deliveries,
)
from cellarbook.sources.store import Store, save_table
from cellarbook.sources.text_files import read_text_files
from cellarbook.trades import orders


def sku_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the nested JSON catalog and flatten it into the 20-column product table."""
    return files.read_catalog(spark, restore_catalog(Desk(spark, folder).products))


def catalog_file_products(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Read a folder of JSON deliveries into flattened product rows, and quarantine malformed files."""
    landing_folder = restore_text_files(Desk(spark, folder).catalog_files)
    parsed_files = files.parse_files(
        read_text_files(spark, landing_folder, ".*").withColumn(
            "file_name", url_decode("file_name")
        )
    )
    save_table(files.INVALID_FILES_TABLE, files.get_invalid_files(parsed_files), output)
    return files.extract_products(parsed_files)


def catalog_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every JSON path in the deliveries to detect schema drift: new attributes and changed types."""
    return profile.profile_json_paths(
        files.validate_files(Desk(spark, folder).catalog_files)
    )


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the deliveries into the stored catalog, keeping one current row per SKU."""
    archive, store = Desk(spark, folder), Store(spark)
    upsert.load_catalog(store, archive.catalog)
    for (batch,) in split_deliveries([archive.catalog_files], 2):
        upsert.load_deliveries(store, batch)
    return upsert.get_current_products(store)


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the SCD2 history of each SKU's brand and region."""
    store = Store(spark)
    history.load_states(store, _get_all_states(Desk(spark, folder)))
    return store.read(history.HISTORY_TABLE)


def trades_with_catalog_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each trade with its SKU's brand and region as of trade time."""
    archive = Desk(spark, folder)
    return orders.explode_trades(
        history.join_catalog_as_of(
            archive.counted_trades,
            history.build_scd2_versions(_get_all_states(archive)),
        )
    )


def catalog_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalog data quality violations that duplicate trades, split report groups or drop trades from reports."""
    return quality.find_catalog_violations(Desk(spark, folder).catalog)


def unknown_sku_matches(spark: SparkSession, folder: str) -> DataFrame:
    """List traded SKUs missing from the catalog, each with its closest fuzzy match, if any."""
    archive = Desk(spark, folder)
    trades = archive.counted_trades
    sku_totals = trades.groupBy("sku").agg(
        orders.count_trades(trades).alias("n_trades"),
        orders.sum_trades(trades, "quantity").alias("net_quantity"),
    )
    return quality.suggest_codes(sku_totals, archive.catalog)


def sku_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group SKUs that identify the same product across renamed codes and reissued ids."""
    archive = Desk(spark, folder)
    delivered_products = files.extract_products(
        files.parse_files(archive.catalog_files)
    )
    return quality.build_identity_groups(
        union_by_name(archive.catalog, delivered_products)
    )


def _get_all_states(archive: Desk) -> DataFrame:
    base_states = history.catalog_states(archive.catalog)
    return base_states.unionByName(
        history.extract_delivery_states(archive.catalog_files)
    )
