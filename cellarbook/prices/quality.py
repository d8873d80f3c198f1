"""Data quality checks that catch bad quotes before they distort trade values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    floor,
    get,
    greatest,
    lead,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
)

from cellarbook.functions.numbers import is_positive_finite, sum_or_zero
from cellarbook.functions.text import matching_labels
from cellarbook.operators.joins import broadcast_if_small, splittable_join
from cellarbook.operators.series import Series, running_sum

# Quotes per window partition when neighbours are looked up.
_QUOTES_PER_BLOCK = 4096


def _validation_failures() -> dict[str, Column]:
    return {
        "bad_id": col("sku").isNull(),
        "bad_time": col("timestamp").isNull(),
        "bad_price": ~is_positive_finite(col("price_usd")),
    }


def _is_valid() -> Column:
    return ~greatest(*_validation_failures().values())


def find_invalid_rows(prices: DataFrame) -> DataFrame:
    """Return price rows with an invalid id, timestamp or price, listing the failed checks in ``flaws``."""
    return prices.where(~_is_valid()).withColumn(
        "flaws", matching_labels(_validation_failures())
    )


def build_file_quality_report(prices: DataFrame) -> DataFrame:
    """Count each file's invalid rows, and its valid rows that are duplicates or conflict with a price in any file."""
    conflicting_keys = (
        prices.where(_is_valid())
        .groupBy("sku", "timestamp")
        .agg((F.min("price_usd") < F.max("price_usd")).alias("is_contested"))
        .where("is_contested")
    )
    row_counts = prices.groupBy(
        "file_name", "quote_id", "sku", "timestamp", "price_usd"
    ).count()
    count = col("count")
    count_exprs = {
        "n_rows": count,
        **{
            f"n_{failure}": when(condition, count)
            for failure, condition in _validation_failures().items()
        },
        "n_repeats": when(_is_valid(), count - 1),
        "n_conflicts": when(_is_valid() & col("is_contested"), count),
    }
    return (
        splittable_join(
            row_counts,
            broadcast_if_small(conflicting_keys),
            ["sku", "timestamp"],
            "left",
        )
        .groupBy("file_name")
        .agg(*(sum_or_zero(expr).alias(name) for name, expr in count_exprs.items()))
    )


def detect_spikes(
    clean_quotes: DataFrame,
    radius: int = 5,
    min_neighbours: int = 4,
    factor: float = 2.0,
    block: int = _QUOTES_PER_BLOCK,
) -> DataFrame:
    """Return quotes priced above ``median * factor`` or below ``median / factor``.

    The median is taken over the ``radius`` quotes on each side. Each SKU's quotes are numbered and split into
    blocks, padded with ``radius`` quotes from adjacent blocks so that a window over one block includes all
    neighbours of its own quotes.
    """
    series = Series.of(
        clean_quotes.select("sku", "price_time", "price"), ["sku"], ["price_time"]
    )
    numbered = series.running(number=running_sum(lit(1))).rows
    own_block, min_block, max_block = (
        floor((col("number") + offset) / max(block, radius))
        for offset in (0, -radius, radius)
    )
    blocks = numbered.withColumn(
        "block", explode(sequence(greatest(min_block, lit(0)), max_block))
    )

    window = Window.partitionBy("sku", "block").orderBy("number")
    neighbour_prices = [
        lead("price", offset).over(window)
        for offset in range(-radius, radius + 1)
        if offset
    ]
    quotes = blocks.withColumn("around", array(*neighbour_prices)).where(
        col("block") == own_block
    )
    quotes = quotes.withColumn("around", sort_array(array_compact("around")))

    count = size("around")
    price = col("price")
    typical_price = col("typical_price")
    median = (
        get("around", shiftright(count - 1, 1)) + get("around", shiftright(count, 1))
    ) / 2
    return quotes.select(
        "sku",
        "price_time",
        price,
        median.alias("typical_price"),
        count.alias("n_neighbours"),
    ).where(
        (col("n_neighbours") >= min_neighbours)
        & ((price > typical_price * factor) | (price < typical_price / factor))
    )
