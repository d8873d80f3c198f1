"""Price co-movement: return correlations within a brand, and a price index per category."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    ceil,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    inline,
    lag,
    lit,
    log,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cellarbook.catalog.products import get_latest_products
from cellarbook.functions.times import month_start
from cellarbook.operators.joins import splittable_join
from cellarbook.session import materialize

# SKUs per side of a tile, the block of a brand's correlation matrix that one task computes.
_TILE_SKUS = 256
_TILE_KEYS = ("brand_id", "band_a", "band_b")


def compute_brand_correlations(
    closes: DataFrame, catalog: DataFrame, min_months: int = 8, tile: int = _TILE_SKUS
) -> DataFrame:
    """Compute each brand's correlation matrix of monthly log returns, for SKU pairs sharing at least ``min_months``.

    The output is quadratic in a brand's SKU count. Each SKU is first aggregated to one small map of returns,
    and the matrix is split into tiles to distribute a large brand across many tasks.
    """
    brands = get_latest_products(catalog, "brand_id").where(col("brand_id").isNotNull())
    sku_returns = materialize(
        _compute_monthly_returns(closes)
        .where(size("returns") >= min_months)
        .join(brands, "sku")
    )
    a, b = col("a"), col("b")
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = when(
        has_variance, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    )
    return (
        _build_tiled_sku_pairs(sku_returns, tile)
        .select(
            *_TILE_KEYS,
            "sku_a",
            "sku_b",
            "returns_b",
            explode("returns_a").alias("month_start", "a"),
        )
        .withColumn("b", try_element_at("returns_b", "month_start"))
        .where(b.isNotNull())
        .groupBy(*_TILE_KEYS, "sku_a", "sku_b")
        .agg(count("*").alias("n_months"), correlation.alias("correlation"))
        .where(col("n_months") >= min_months)
        .drop("band_a", "band_b")
    )


def _compute_monthly_returns(closes: DataFrame) -> DataFrame:
    """Return one row per SKU with ``returns``, a map of month to log return where the prior month has a close."""
    by_month = Window.partitionBy("sku").orderBy("month_start")
    close = col("quote.market_price")
    month = col("month_start")
    is_consecutive = add_months(lag(month).over(by_month), 1) == month
    return (
        closes.withColumn(
            "change", when(is_consecutive, log(close / lag(close).over(by_month)))
        )
        .where(col("change").isNotNull())
        .groupBy("sku")
        .agg(map_from_entries(collect_list(struct(month, "change"))).alias("returns"))
    )


def _build_tiled_sku_pairs(sku_returns: DataFrame, tile: int) -> DataFrame:
    """Hash each brand's SKUs into bands of about ``tile`` SKUs and self-join them, one tile per pair of bands."""
    band_counts = sku_returns.groupBy("brand_id").agg(
        ceil(count("*") / tile).alias("n_bands")
    )
    n_bands = col("n_bands")
    banded = splittable_join(sku_returns, band_counts, ["brand_id"]).select(
        "brand_id",
        pmod(xxhash64("sku"), n_bands),
        explode(sequence(lit(0), n_bands - 1)),
        "sku",
        "returns",
    )
    left = banded.toDF("brand_id", "band_a", "band_b", "sku_a", "returns_a")
    right = banded.toDF("brand_id", "band_b", "band_a", "sku_b", "returns_b")
    # An explicit partition count stops AQE from coalescing tiles: their input is small, but their output is large.
    n_partitions = int(
        sku_returns.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = left.repartition(n_partitions, *_TILE_KEYS).join(
        right.repartition(n_partitions, *_TILE_KEYS), list(_TILE_KEYS)
    )
    return pairs.where(col("sku_a") < col("sku_b"))


def compute_category_index(clean_quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute a monthly price index per category, controlling for the mix of quoted SKUs.

    Mean log prices are fitted with SKU and month fixed effects. Demeaning by SKU removes the SKU effects,
    which leaves normal equations in the month effects only. Spark aggregates those over all SKUs;
    one task per category then solves a small linear system with one unknown per month.
    """
    category_col = "product_category_id"
    per_sku = (
        clean_quotes.groupBy("sku", month_start(col("price_time")).alias("month_start"))
        .agg(avg(log("price")).alias("y"))
        .groupBy("sku")
        .agg(
            sort_array(collect_list(struct("month_start", "y"))).alias("points"),
            avg("y").alias("level"),
        )
        .join(
            get_latest_products(catalog, category_col).where(
                col(category_col).isNotNull()
            ),
            "sku",
        )
    )
    equations = (
        per_sku.select(
            category_col,
            "level",
            col("points.month_start").alias("months"),
            inline("points"),
        )
        .withColumn("other_month", explode("months"))
        .groupBy(category_col, "month_start", "other_month")
        .agg(
            count("*").alias("n_skus"),
            F.sum(1 / size("months")).alias("overlap"),
            F.sum(col("y") - col("level")).alias("deviation"),
        )
    )

    def solve_normal_equations(terms: pd.DataFrame) -> pd.DataFrame:
        months = terms[terms["month_start"] == terms["other_month"]].sort_values(
            "month_start"
        )
        overlap = (
            terms.pivot(index="month_start", columns="other_month", values="overlap")
            .fillna(0)
            .to_numpy()
        )
        matrix = np.diag(months["n_skus"].to_numpy()) - overlap
        # The first month is the base (effect 0). Only months connected to it through shared SKUs are identifiable.
        connected = overlap[0] > 0
        while not np.array_equal(expanded := overlap[connected].any(axis=0), connected):
            connected = expanded
        free_idx = np.flatnonzero(connected)[1:]
        effects = np.where(connected, 0.0, np.nan)
        effects[free_idx] = np.linalg.solve(
            matrix[np.ix_(free_idx, free_idx)], months["deviation"].to_numpy()[free_idx]
        )
        return months[[category_col, "month_start", "n_skus"]].assign(
            price_index=100 * np.exp(effects)
        )

    return equations.groupBy(category_col).applyInPandas(
        solve_normal_equations,
        f"{category_col} bigint, month_start date, n_skus bigint, price_index double",
    )
