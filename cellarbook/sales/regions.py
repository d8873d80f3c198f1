"""Trade aggregations by product region of origin. Inputs are trades enriched with product and calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    rank,
    try_divide,
)

from cellarbook.operators.ranking import top_per_group
from cellarbook.sources.formats import CSV
from cellarbook.sources.store import Transaction
from cellarbook.trades.orders import count_trades, sum_trades

TOP_REGIONS = "top_region_per_sku"

_SKU_QUARTER_KEYS = ("sku", "year", "quarter")
_REGION_COLUMNS = ("region_id", "region_name")


def region_volumes(facts: DataFrame) -> DataFrame:
    """Compute net signed quantity per SKU, quarter and region, excluding trades with a null grouping key."""
    keys = [*_SKU_QUARTER_KEYS, *_REGION_COLUMNS]
    return (
        facts.dropna(subset=keys)
        .groupBy(*keys)
        .agg(sum_trades(facts, "quantity").alias("quantity"))
    )


def sort_for_report(volumes: DataFrame) -> DataFrame:
    """Sort by SKU and quarter, then by descending quantity."""
    return volumes.orderBy(*_SKU_QUARTER_KEYS, desc("quantity"), *_REGION_COLUMNS)


def get_top_regions(facts: DataFrame) -> DataFrame:
    """Return the region with the highest net quantity per SKU and quarter, breaking ties by lowest id, then name."""
    return top_per_group(
        region_volumes(facts), _SKU_QUARTER_KEYS, [desc("quantity"), *_REGION_COLUMNS]
    ).drop("rank")


def save_top_regions(transaction: Transaction, winners: DataFrame) -> None:
    """Write the output of :func:`get_top_regions` as sorted CSV."""
    transaction.replace(TOP_REGIONS, sort_for_report(winners), CSV)


def compute_volume_shares(facts: DataFrame) -> DataFrame:
    """Compute each region's share and rank by gross units per quarter and category. Ties get the same rank."""
    keys = ["quarter", "product_category_id", "region_id"]
    volumes = (
        facts.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            sum_trades(facts, F.abs("quantity")).alias("gross_units"),
            sum_trades(facts, "quantity").alias("net_units"),
        )
    )
    category_window = Window.partitionBy("quarter", "product_category_id")
    return volumes.withColumns(
        {
            "share": try_divide(
                "gross_units", F.sum("gross_units").over(category_window)
            ),
            "rank": rank()
            .over(category_window.orderBy(desc("gross_units")))
            .cast("long"),
        }
    )


def revenue_rollup(facts: DataFrame) -> DataFrame:
    """Roll up sales by country, region and brand, with a grand total. ``level`` distinguishes subtotals from null ids."""
    hierarchy = ["country_id", "region_id", "brand_id"]
    # Pre-aggregate by SKU so the four-level rollup expands SKU totals rather than individual trades.
    sku_totals = (
        facts.where(col("action") == "sell")
        .groupBy(*hierarchy, "sku")
        .agg(
            count_trades(facts).alias("n_trades"),
            count_trades(facts, col("transaction_value").isNull()).alias("n_unpriced"),
            sum_trades(facts, "quantity").alias("units"),
            sum_trades(facts, "transaction_value").alias("revenue"),
        )
    )
    level = get(lit(["brand", "region", "country", "total"]), bit_count(grouping_id()))
    totals = sku_totals.rollup(*hierarchy).agg(
        level.alias("level"),
        count_distinct("sku").alias("n_skus"),
        *(
            F.sum(name).alias(name)
            for name in ("n_trades", "n_unpriced", "units", "revenue")
        ),
    )
    return totals.where(col("n_skus") > 0).select(
        "level", *hierarchy, "n_trades", "n_unpriced", "n_skus", "units", "revenue"
    )
