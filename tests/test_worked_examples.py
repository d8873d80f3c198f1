"""Tests for analysis jobs on a small, fully synthetic archive with hand-calculated results."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import month

from cellarbook.errors import InputError
from cellarbook.jobs import discover_jobs
from cellarbook.sources.archive import LATE_PRICES_SCHEMA, PRODUCT_SCHEMA
from cellarbook.sources.store import Store
from tests.builders import messages, prices, table, make_trade_messages, read_part_files
from tests.comparison import assert_same_rows

JOBS = discover_jobs()
MESSAGES = [
    # One trace with three orders: one before the first quote, one priced at 10 and one priced at 16.
    *make_trade_messages("a", "2023-12-01 00:00", "sell X 1"),
    ("a", "2024-01-02 06:00", "ORDER", "sell X 4"),
    ("a", "2024-04-02 12:00", "ORDER", "sell X 5"),
    *make_trade_messages("b", "2024-04-20 00:00", "sell Y 3"),
    *make_trade_messages("c", "2025-01-20 00:00", "buy X 2"),
    ("d", "2024-01-03 00:00", "ORDER", "buy X 1"),
    ("d", "2024-01-03 00:01", "RESULT", "limit of 500 reached"),
    ("e", "2024-01-04 00:00", "ORDER", "sell X 3"),
    ("e", "2024-01-04 00:01", "RESULT", "limit of 20 reached"),
    ("f", "2024-01-04 00:00", "ORDER", "sell UNQUOTED 3"),
    ("g", "2024-01-05 00:00", "ORDER", "hold X 1"),
]
QUOTES = [
    ("X-1", "2024-01-01 06:00", 8.0),
    ("X-2", "2024-01-01 18:00", 6.0),
    ("X-3", "2024-01-02 00:00", 10.0),
    ("X-4", "2024-01-02 07:00", 12.0),
    ("X-5", "2024-04-01 00:00", 16.0),
    ("X-6", "2024-06-01 00:00", 20.0),
    ("X-7", "2024-09-01 00:00", 22.0),
    ("Y-1", "2024-04-01 00:00", 100.0),
    ("Y-2", "2024-06-01 00:00", 50.0),
    ("Y-3", "2024-07-01 00:00", -1.0),
]
PRODUCTS = [
    {"id": product_id, "code": code, "brand": {"id": 7}, "product_category": {"id": 1}}
    for product_id, code in enumerate("XY", 1)
]
OPENED = {3: 1, 4: 2, 5: 1}
# Maps each job name to the columns to compare and the expected rows.
EXPECTED = {
    "nearest_quote": (
        ["quantity", "market_price"],
        [(1, None), (4, 12.0), (5, 16.0), (3, None), (-2, None)],
    ),
    "trade_price_range": (
        ["quantity", "n_quotes", "low_price", "high_price", "mean_price"],
        [
            (4, 2, 6.0, 10.0, 8.0),
            *((quantity, 0, None, None, None) for quantity in (1, 5, 3, -2)),
        ],
    ),
    "trade_markouts": (
        ["*"],
        [
            ("X", "2024Q1", 1, 40.0, 4 * (10.0 - 12)),
            ("X", "2024Q2", 1, 80.0, 0.0),
            ("Y", "2024Q2", 1, 300.0, 0.0),
        ],
    ),
    "brand_revenue_bridge": (
        ["*"],
        [(7, "2024Q2", 40.0, (5 - 4) * 10.0, (16 - 10) * 5.0, 300.0, 0.0, 380.0)],
    ),
    "inventory_ageing": (
        ["*"],
        [
            ("X", "91-365", 5, date(2024, 4, 2)),
            ("X", "366+", 3, date(2024, 1, 2)),
            ("Y", "91-365", 3, date(2024, 4, 20)),
        ],
    ),
    # The 3 January order expires at exactly the time the next two orders open.
    "open_order_backlog": (
        ["day", "n_opened", "peak_open"],
        [(date(2024, 1, day), n, n) for day, n in OPENED.items()],
    ),
    "lost_order_reasons": (
        ["*"],
        [
            ("2024Q1", "limit of # reached", 2, 0, 48.0, 24.0),
            ("2024Q1", None, 1, 1, 0.0, None),
        ],
    ),
    # X has an exposure of 8 * 22 and returns of 1/3, 1/4 and 1/10. Y's price drop offsets the 1/4 return.
    "position_value_at_risk": (
        ["*"],
        [
            (level, brand, 2, 176.0 + 150, 176 / 3, 0.0)
            for level, brand in [("brand", 7), ("total", None)]
        ],
    ),
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = tmp_path_factory.mktemp("worked")
    late_prices = [
        (
            "X-8",
            "2024-02-30 00:00:00",
            1.0,
            "East",
            "market_prices_late.parquet",
            "2024-03-05",
        )
    ]
    tables = {
        "log_messages": messages(spark, MESSAGES),
        "market_prices": prices(spark, QUOTES),
        "late_prices": table(spark, LATE_PRICES_SCHEMA, late_prices),
        "products": spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA),
    }
    for name, df in tables.items():
        df.withColumnRenamed("timestamp", "ts").coalesce(1).write.parquet(
            f"{archive_dir}/{name}.parquet"
        )
    return str(archive_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, archive, name):
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(JOBS[name](spark, archive).select(*columns), expected_rows)


def test_price_index_uses_skus_common_to_both_months(spark, archive):
    april_index = 100 * 16 / (8 * 6 * 10 * 12) ** 0.25
    index_by_month = dict(
        JOBS["category_price_index"](spark, archive)
        .select(month("month_start"), "price_index")
        .collect()
    )
    assert (index_by_month[1], index_by_month[9]) == pytest.approx(
        (100, april_index * 22 / 16)
    )
    assert index_by_month[6] / index_by_month[4] == pytest.approx(
        math.sqrt(20 / 16 * 50 / 100)
    )


def test_trades_within_trace_sort_by_quote_time_desc_nulls_last(
    spark, archive, tmp_path
):
    assert [
        row["quantity"] for row in JOBS["sort_enriched"](spark, archive).collect()
    ] == [5, 4, 1, 3, -2]
    JOBS["enriched_trades"](spark, archive, output=str(tmp_path))
    header, *rows = "".join(
        read_part_files(Store(spark, str(tmp_path)).folders("final_clean_dataset"))
    ).splitlines()
    assert [
        int(row.split(",")[header.split(",").index("quantity")]) for row in rows
    ] == [5, 4, 1, 3, -2]


def test_invalid_rows_are_quarantined_with_source_file_names(spark, archive, tmp_path):
    for name in ("parsed_orders", "price_file_validation", "market_data"):
        JOBS[name](spark, archive, output=str(tmp_path))
    store = Store(spark, str(tmp_path))
    late_quote = ("X-8", "market_prices_late.parquet")
    assert_same_rows(
        store.read("unreadable_orders").select("trace_id", "details"),
        [("g", "hold X 1")],
    )
    assert_same_rows(
        store.read("unreadable_quotes").select("quote_id", "file_name"), [late_quote]
    )
    invalid_quotes_df = store.read("flawed_quotes").select("quote_id", "file_name")
    assert_same_rows(
        invalid_quotes_df, [late_quote, ("Y-3", "market_prices_1.parquet")]
    )


def test_strict_parsing_raises_when_quarantine_is_disabled(spark, archive):
    assert JOBS["parse_timestamp_strict"](spark, archive).count() == len(QUOTES)
    with pytest.raises(InputError, match="X-8 has the unreadable time"):
        JOBS["parse_timestamp_strict"](spark, archive, quarantine=False)
