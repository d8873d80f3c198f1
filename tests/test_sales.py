"""Tests for sales reports with non-default parameters and edge cases."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from cellarbook.prices.quotes import to_quote_events, typed_quotes
from cellarbook.sales import brands, regions
from cellarbook.trades.valuation import with_asof_quote
from tests.builders import prices, table
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("year", "last_week"), [(2024, 21), (2021, 1), (2021, 52), (2023, 53)]
)
def test_quote_pruning_preserves_asof_prices_in_sales_window(spark, year, last_week):
    days = [
        str(date(year - 1, 12, 1) + timedelta(days=offset)) for offset in range(430)
    ]
    quotes = [
        (f"every{step}-1", day, 1.0)
        for step in (1, 11, 16, 200)
        for day in days[::step]
    ]
    events_df = to_quote_events(typed_quotes(prices(spark, quotes)))
    sells = [(f"every{step}", day, "sell") for step in (1, 11, 16, 200) for day in days]
    sells = table(spark, "sku string, timestamp timestamp_ntz, action string", sells)
    sells = sells.where(brands.in_sales_window(year, last_week))

    pruned_df = brands.get_sales_window_events(events_df, year, last_week)
    assert pruned_df.count() < events_df.count()
    assert_same_rows(
        with_asof_quote(sells, pruned_df), with_asof_quote(sells, events_df)
    )


def test_revenue_can_be_ranked_by_brand_instead_of_sku(spark):
    rows = [
        (1, "Alder", "A", 4.0),
        (1, "Alder", "B", 4.0),
        (2, "Birch", "C", 5.0),
        (3, None, "D", 9.0),
    ]
    sales_df = table(
        spark,
        "brand_id bigint, brand_name string, sku string, transaction_value double",
        rows,
    )
    totals_df = brands.aggregate_revenue(sales_df, keys=["brand_id", "brand_name"])
    assert_same_rows(
        brands.winners(totals_df), [(1, 1, "Alder", 8.0), (2, 2, "Birch", 5.0)]
    )


def test_top_region_uses_signed_quantity_and_breaks_ties_by_lowest_id(spark):
    rows = [
        ("A", 1, -9),
        ("A", 2, -2),
        ("B", 2, 5),
        ("B", 1, 2),
        ("B", 1, 3),
        ("C", None, 7),
    ]
    facts_df = table(
        spark, "sku string, region_id bigint, quantity bigint", rows
    ).withColumns(
        {"year": lit(2024), "quarter": lit("2024Q1"), "region_name": lit("Isles")}
    )
    assert_same_rows(
        regions.get_top_regions(facts_df).select("sku", "region_id", "quantity"),
        [("A", 2, -2), ("B", 1, 5)],
    )


def test_summary_formats_large_totals_without_scientific_notation(spark):
    totals_df = table(
        spark,
        "brand_id bigint, brand_name string, sku string, transaction_value double",
        [(1, " 100% ", "A", 123456789.504)],
    )
    assert (
        brands.summary(totals_df)
        .first()["summary"]
        .endswith("are  100%  with total revenues of $123456789.5.")
    )


def test_regions_are_sorted_by_descending_quantity_within_quarter(spark):
    rows = [("A", "2024Q1", 2, 9), ("A", "2024Q1", 3, 1), ("A", "2024Q1", 1, -4)]
    rows += [("A", "2024Q2", 1, 50), ("B", "2024Q1", 1, 7)]
    volumes_df = table(
        spark,
        "sku string, quarter string, region_id bigint, quantity bigint",
        reversed(rows),
    )
    sorted_df = regions.sort_for_report(
        volumes_df.withColumns({"year": lit(2024), "region_name": lit("Isles")})
    )
    assert [row[:4] for row in sorted_df.collect()] == rows
