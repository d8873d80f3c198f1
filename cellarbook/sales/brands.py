"""Sales revenue by brand and SKU. Revenue is the market value of sell trades; no cost is subtracted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_sub,
    desc,
    explode,
    format_string,
    lag,
    lead,
    lit,
    month,
    regexp_replace,
    sort_array,
    struct,
    trunc,
    try_divide,
    weekofyear,
    when,
    xxhash64,
)

from cellarbook.functions.numbers import is_positive_finite, sum_or_zero
from cellarbook.functions.times import (
    timestamp_literal,
    quarter_label,
    week_start,
    week_sequence,
)
from cellarbook.operators.ranking import top_n_rows, rank_all, top_per_group
from cellarbook.operators.series import running_sum
from cellarbook.session import materialize
from cellarbook.sources.formats import CSV
from cellarbook.sources.store import Transaction
from cellarbook.trades.orders import sum_trades

RANKING = "most_profitable_brands"
TOP_BRANDS = "two_most_profitable_brands"
# Brand report defaults: year, last ISO week and number of top-ranked rows.
DEFAULT_YEAR = 2024
DEFAULT_LAST_WEEK = 21
DEFAULT_WINNERS = 2
# Grouping keys for the ranking. A brand can appear more than once, with different SKUs.
BRAND_AND_SKU = ("brand_id", "brand_name", "sku")
SUMMARY_SENTENCE = (
    "The top %s most profitable brands are %s with total revenues of $%s."
)

_NUMBER_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)


def in_sales_window(
    year: int = DEFAULT_YEAR, last_week: int = DEFAULT_LAST_WEEK
) -> Column:
    """Return a predicate for sell trades in calendar ``year`` with an ISO week up to ``last_week``.

    The date range is not always contiguous: the last days of December are included if they fall in ISO week 1.
    Timestamp bounds come first because they support Parquet predicate pushdown, unlike the week filter.
    """
    time = col("timestamp")
    in_bounds = (time >= timestamp_literal(datetime(year, 1, 1))) & (
        time < timestamp_literal(_window_end(year, last_week))
    )
    return (col("action") == "sell") & in_bounds & (weekofyear(time) <= last_week)


def get_sales_window_events(
    events: DataFrame, year: int = DEFAULT_YEAR, last_week: int = DEFAULT_LAST_WEEK
) -> DataFrame:
    """Return the quote events needed to price trades in the sales window, in one scan bounded by the window end.

    Before the window, and in the gap between its last week and the end of December, only each SKU's latest
    quote is needed. The others are dropped before the shuffle.
    """
    time = col("timestamp")
    is_in_window = (F.year(time) == year) & (weekofyear(time) <= last_week)
    is_before_window = (F.year(time) < year) | (
        (month(time) == 1) & (weekofyear(time) >= 52)
    )
    group_keys = [col("sku"), is_before_window, when(is_in_window, time)]
    # This is a sort-based aggregation. A leading hash resolves most comparisons early; shared SKU prefixes do not.
    return (
        events.where(time < timestamp_literal(_window_end(year, last_week)))
        .groupBy(xxhash64(*group_keys), *group_keys)
        .agg(F.max(time).alias("timestamp"), F.max("quote").alias("quote"))
        .select(*events.columns)
    )


def _window_end(year: int, last_week: int) -> datetime:
    """Return the exclusive end of the last day in ``year`` whose ISO week is at most ``last_week``."""
    days = [datetime(year, 1, 1) + timedelta(days=offset) for offset in range(366)]
    day_ends = [
        day + timedelta(days=1)
        for day in days
        if day.year == year and day.isocalendar().week <= last_week
    ]
    return max(day_ends, default=days[0])


def aggregate_revenue(
    sales: DataFrame, keys: Sequence[str] = BRAND_AND_SKU
) -> DataFrame:
    """Sum ``transaction_value`` by ``keys``, excluding null keys. Groups with no priced trades sum to 0."""
    return (
        sales.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(sum_trades(sales, "transaction_value").alias("transaction_value"))
    )


def rank_by_revenue(totals: DataFrame) -> DataFrame:
    """Add ``rank`` to the output of :func:`aggregate_revenue`, highest revenue first."""
    return rank_all(totals, _rank_order(totals))


def winners(totals: DataFrame, count: int = DEFAULT_WINNERS) -> DataFrame:
    """Return the top ``count`` rows of :func:`rank_by_revenue` without computing the full ranking."""
    return top_n_rows(totals, _rank_order(totals), count)


def _rank_order(totals: DataFrame) -> list[Column]:
    tie_breakers = [
        col(name)
        for name in ("brand_id", "sku", "brand_name")
        if name in totals.columns
    ]
    return [-col("transaction_value"), *tie_breakers]


def save_ranking(transaction: Transaction, totals: DataFrame) -> None:
    """Write all rows from :func:`aggregate_revenue` as CSV in rank order."""
    transaction.replace(RANKING, totals.orderBy(*_rank_order(totals)), CSV)


def save_winners(
    transaction: Transaction, totals: DataFrame, count: int = DEFAULT_WINNERS
) -> None:
    """Write the top ``count`` rows from :func:`aggregate_revenue` as CSV in rank order."""
    transaction.replace(
        TOP_BRANDS, totals.orderBy(*_rank_order(totals)).limit(count), CSV
    )


def summary(totals: DataFrame, count: int = DEFAULT_WINNERS) -> DataFrame:
    """Return a single row whose ``summary`` lists the top brands and their revenues.

    Revenues are rounded to the cent and shown with at least one decimal place.
    """
    dollars = regexp_replace(format_string("%.2f", "transaction_value"), "0$", "")
    ranked_brands = sort_array(
        collect_list(struct("rank", "brand_name", dollars.alias("dollars")))
    )
    sentence = format_string(
        SUMMARY_SENTENCE,
        lit(_NUMBER_WORDS[count] if count < len(_NUMBER_WORDS) else str(count)),
        array_join(ranked_brands["brand_name"], " and "),
        array_join(ranked_brands["dollars"], " and $"),
    )
    return winners(totals, count).agg(sentence.alias("summary"))


def get_quarterly_top_brands(
    facts: DataFrame, count: int = DEFAULT_WINNERS
) -> DataFrame:
    """Return the top ``count`` brands by revenue per quarter, combining all SKUs and name variants of a brand."""
    brand_totals = materialize(
        facts.where(col("action") == "sell")
        .dropna(subset=["quarter", "brand_id"])
        .groupBy("quarter", "brand_id")
        .agg(
            F.min("brand_name").alias("brand_name"),
            count_distinct("sku").alias("n_skus"),
            sum_trades(facts, "transaction_value").alias("revenue"),
        )
    )
    quarter_totals = brand_totals.groupBy("quarter").agg(
        F.sum("revenue").alias("total")
    )
    return (
        top_per_group(brand_totals, ["quarter"], [desc("revenue"), "brand_id"], count)
        .join(quarter_totals, "quarter")
        .select(
            "quarter",
            col("rank").cast("long"),
            "brand_id",
            "brand_name",
            "n_skus",
            "revenue",
            try_divide("revenue", "total").alias("revenue_share"),
        )
    )


def compute_weekly_sales(facts: DataFrame) -> DataFrame:
    """Compute weekly sales per brand, with rolling four-week revenue and the revenue 52 weeks earlier.

    Missing weeks between a brand's first and last sale are filled with zeros.
    """
    weekly_sales = (
        facts.where(col("action") == "sell")
        .dropna(subset=["timestamp", "brand_id"])
        .groupBy("brand_id", week_start(col("timestamp")).alias("sales_week"))
        .agg(
            sum_trades(facts, "quantity").alias("units"),
            sum_trades(facts, "transaction_value").alias("revenue"),
        )
    )
    next_sales_week = lead("sales_week").over(
        Window.partitionBy("brand_id").orderBy("sales_week")
    )
    has_sales = col("week_start") == col("sales_week")
    filled_sales = (
        weekly_sales.withColumn(
            "last_week", coalesce(date_sub(next_sales_week, 7), "sales_week")
        )
        .withColumn(
            "week_start", explode(week_sequence(col("sales_week"), col("last_week")))
        )
        .select(
            "brand_id",
            "week_start",
            *(
                when(has_sales, col(name)).otherwise(0).alias(name)
                for name in ("units", "revenue")
            ),
        )
    )
    brand_window = Window.partitionBy("brand_id").orderBy("week_start")
    return filled_sales.withColumns(
        {
            "revenue_4_weeks": F.sum("revenue").over(brand_window.rowsBetween(-3, 0)),
            "revenue_year_before": lag("revenue", 52).over(brand_window),
        }
    )


def compute_revenue_bridge(facts: DataFrame) -> DataFrame:
    """Decompose each brand's quarter-over-quarter revenue change into four additive effects.

    SKUs sold in both quarters contribute a volume effect (at the previous mean price) and a price effect (at the
    current volume). Other SKUs count as gained or lost. Only sell trades with a positive, finite value are included.
    """
    start = col("start")
    units = col("units")
    revenue = col("revenue")
    sales = materialize(
        facts.where(_is_valued_sell() & col("brand_id").isNotNull())
        .groupBy("brand_id", "sku", trunc("timestamp", "quarter").alias("start"))
        .agg(
            sum_trades(facts, "quantity").alias("units"),
            sum_trades(facts, "transaction_value").alias("revenue"),
        )
    )
    previous_sales = sales.select(
        "brand_id",
        "sku",
        add_months(start, 3).alias("start"),
        units.alias("old_units"),
        revenue.alias("old_revenue"),
    )
    old_units = col("old_units")
    old_revenue = col("old_revenue")
    components = {
        "previous_revenue": old_revenue,
        "volume_effect": (units - old_units) * old_revenue / old_units,
        "price_effect": (revenue / units - old_revenue / old_units) * units,
        "gained_skus_effect": when(old_revenue.isNull(), revenue),
        "lost_skus_effect": when(revenue.isNull(), -old_revenue),
        "revenue": revenue,
    }
    return (
        sales.join(previous_sales, ["brand_id", "sku", "start"], "full")
        .where(
            (start > sales.agg(F.min(start)).scalar())
            & (start <= sales.agg(F.max(start)).scalar())
        )
        .groupBy("brand_id", quarter_label(start).alias("quarter"))
        .agg(
            *(
                sum_or_zero(component).alias(name)
                for name, component in components.items()
            )
        )
    )


def _is_valued_sell() -> Column:
    return (col("action") == "sell") & is_positive_finite(col("transaction_value"))


def classify_skus_by_revenue(
    priced_trades: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank SKUs by revenue and assign ABC classes based on the cumulative revenue share of higher-ranked SKUs."""
    sku_totals = (
        priced_trades.where(_is_valued_sell())
        .groupBy("sku")
        .agg(sum_trades(priced_trades, "transaction_value").alias("revenue"))
    )
    ranked = rank_all(
        sku_totals,
        [-col("revenue"), col("sku")],
        before=running_sum("revenue", exclusive=True),
        after=running_sum("revenue", backward=True, exclusive=True),
    ).fillna(0.0, ["before", "after"])
    cumulative_revenue = col("before") + col("revenue")
    total = cumulative_revenue + col("after")
    abc_class = (
        when(col("before") / total < a_share, "A")
        .when(col("before") / total < b_share, "B")
        .otherwise("C")
    )
    return ranked.select(
        "sku",
        "revenue",
        "rank",
        (cumulative_revenue / total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
