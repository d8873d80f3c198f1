"""Tests for price file ingestion, corrections and price analytics."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellarbook.catalog.products import flatten_products
from cellarbook.errors import InputError
from cellarbook.prices import (
    comovement,
    quality,
    quotes,
    resampling,
    statistics,
    upsert,
)
from cellarbook.sources.archive import Archive
from cellarbook.sources.price_files import read_price_files
from cellarbook.sources.store import Store
from cellarbook.specifications import build_specification_query
from tests.builders import at, prices, table, write_folder
from tests.comparison import assert_matches_sql, assert_same_rows

CLEAN_QUOTE_SCHEMA = "sku string, price_time timestamp_ntz, price double"
BASE_TIMESTAMP = at("2024-03-10 02:30:00.123456")


def test_reads_price_files_with_different_schemas(spark, tmp_path):
    variants = {
        "micros": {
            "timestamp": pa.array([BASE_TIMESTAMP], pa.timestamp("us")),
            "price_usd": [2.0],
        },
        "nanos": {
            "timestamp": pa.array([BASE_TIMESTAMP], pa.timestamp("ns")),
            "price_usd": [2],
        },
        "zoned": {
            "timestamp": pa.array([BASE_TIMESTAMP], pa.timestamp("us", "UTC")),
            "price_usd": pa.array([2], pa.float32()),
        },
        "legacy": {
            "timestamp": pa.array([BASE_TIMESTAMP], pa.timestamp("ns")),
            "price_usd": [2.0],
            "venue": [None],
        },
        "text": {
            "ts": [BASE_TIMESTAMP.isoformat()],
            "price_usd": [2.0],
            "venue": pa.array(["East"]).dictionary_encode(),
        },
    }
    for name, columns in variants.items():
        arrow_table = pa.table({"quote_id": [f"{name}-1"], **columns})
        pq.write_table(
            arrow_table,
            tmp_path / f"market_prices_{name}.parquet",
            use_deprecated_int96_timestamps=name == "legacy",
        )
    price_files = read_price_files(
        spark, write_folder(tmp_path, {"other_prices.parquet": "not read"})
    )

    assert price_files.names.count() == len(variants)
    assert_same_rows(
        quotes.typed_quotes(*price_files.tables).select(
            "sku", "timestamp", "price_usd", "venue"
        ),
        [
            (name, BASE_TIMESTAMP, 2.0, "East" if name == "text" else None)
            for name in variants
        ],
    )


def test_invalid_price_folders_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(InputError, match="holds no market_prices"):
        read_price_files(spark, str(tmp_path))
    pq.write_table(
        pa.table({"quote_id": ["A-1"], "timestamp": [BASE_TIMESTAMP]}),
        tmp_path / "market_prices_1.parquet",
    )
    with pytest.raises(InputError, match="price_usd"):
        read_price_files(spark, str(tmp_path))
    # Simulate a corrupt Parquet file.
    with pytest.raises(InputError, match=r"market_prices_2\.parquet is unreadable"):
        read_price_files(
            spark, write_folder(tmp_path, {"market_prices_2.parquet": "cut off"})
        )


def test_unparseable_timestamps_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path
):
    timestamps = [str(BASE_TIMESTAMP), None, "2024-02-30 00:00:00"]
    quotes_df = table(
        spark,
        "quote_id string, timestamp string, price_usd double",
        [(f"A-{n}", timestamp, 1.0) for n, timestamp in enumerate(timestamps)],
    )
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        quotes.save_market_data(transaction, quotes_df)
    assert_same_rows(
        store.read(quotes.MARKET_DATA),
        [("A-0", BASE_TIMESTAMP, 1.0, "A"), ("A-1", None, 1.0, "A")],
    )
    assert_same_rows(
        store.read(quotes.UNREADABLE_QUOTES).select("quote_id", quotes.UNREADABLE_TIME),
        [("A-2", timestamps[2])],
    )
    with pytest.raises(
        InputError, match="A-2 has the unreadable time"
    ), store.transaction() as transaction:
        quotes.save_market_data(transaction, quotes_df, strict=True)


def test_additional_timestamp_formats_are_opt_in(spark):
    parseable = {
        "2024-03-10": "2024-03-10 00:00",
        "2024/03/10T02:30": "2024-03-10 02:30",
        "2024-03-10 02:30:00.5Z": "2024-03-10 02:30:00.5",
        "2024-03-10 02:30+18:00": "2024-03-09 08:30",
        "2024-12-31 23:00:01-0530": "2025-01-01 04:30:01",
    }
    unparseable = [
        "2024-03/10",
        "2024-02-30",
        "2024-03-10Z",
        " 2024-03-10",
        "2024-03-10 24:00",
        "2024-03-10 02:30z",
        "",
    ]
    unparseable += [
        "2024-03-10 02:30+18:01",
        "2024-03-10 02:30+0160",
        "2024-03-10 02:30.5",
        "2024-03-10\n",
    ]
    quotes_df = table(
        spark,
        "quote_id string, price_usd double",
        [(text, 1.0) for text in [*parseable, *unparseable, None]],
    )
    feed_df = quotes_df.withColumn("timestamp", quotes_df["quote_id"])
    assert_same_rows(
        quotes.normalize_price_tables(feed_df, more_spellings=True).select(
            "quote_id", "timestamp", quotes.timestamp_parse_status()
        ),
        [
            *((text, at(timestamp), "read") for text, timestamp in parseable.items()),
            *((text, None, "unreadable") for text in unparseable),
            (None, None, "missing"),
        ],
    )
    assert quotes.typed_quotes(feed_df).count() == 1
    with pytest.raises(InputError, match="unreadable time"):
        quotes.strict_quotes(feed_df, more_spellings=True)


def test_price_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    daily_df = prices(
        spark,
        [("A-1", "2024-01-02", 9.0, "2024-01-05")] * 2 + [(None, "2024-01-02", 1.0)],
    )
    correction_df = prices(spark, [("A-1", "2024-01-01", math.nan, "2024-01-05")])
    for load_id, df in [
        ("late", correction_df),
        ("daily", daily_df),
        ("late", correction_df),
        ("daily", daily_df),
    ]:
        store = Store(spark, str(tmp_path))
        upsert.merge_prices(store, load_id, df, corrections=load_id == "late")
    assert_same_rows(
        upsert.read_stored_quotes(store),
        [("A-1", "A", at("2024-01-01"), None, at("2024-01-05"), 3)],
    )
    assert store.read(upsert.UNMERGED_QUOTES).count() == 1


def test_spike_detection_spans_block_boundaries(spark, odd_archive, tiny_slices):
    clean_df = quotes.clean_quotes(Archive(spark, odd_archive).market_prices)
    assert_matches_sql(
        quality.detect_spikes(clean_df, block=7),
        odd_archive,
        build_specification_query("price_spikes"),
    )


def test_correlations_are_independent_of_tile_size(spark, archives):
    archive = Archive(spark, str(archives / "sf0.01"))
    closes_df = resampling.get_monthly_closes(
        quotes.get_valid_quote_events(archive.market_prices)
    )
    correlations_df = comovement.compute_brand_correlations(
        closes_df, flatten_products(archive.products), tile=2
    )
    assert_matches_sql(
        correlations_df,
        archive.folder,
        build_specification_query("brand_price_correlation"),
    )


def test_exponential_smoothing_is_stable_over_thousands_of_half_lives(spark):
    rng = random.Random(4)
    half_life = timedelta(hours=1)
    hours = sorted(rng.sample(range(1100), 500)) + [9_000, 9_001]
    rows = [
        ("A", datetime(2024, 1, 1) + hour * half_life, rng.uniform(1, 100))
        for hour in hours
    ]

    def compute_ewma(as_of: datetime) -> float:
        history = [
            (0.5 ** ((as_of - timestamp) / half_life), price)
            for _, timestamp, price in rows
            if timestamp <= as_of
        ]
        return sum(weight * price for weight, price in history) / sum(
            weight for weight, _ in history
        )

    assert_same_rows(
        statistics.with_smoothed_price(
            table(spark, CLEAN_QUOTE_SCHEMA, rows), half_life
        ),
        [(*row, compute_ewma(row[1])) for row in rows],
    )


def test_category_index_matches_least_squares_fit(spark):
    rng = random.Random(5)
    prices_by_sku_month = {
        (sku, month): [rng.uniform(5, 50) for _ in range(2)]
        for sku in range(8)
        for month in range(5)
        if rng.random() < 0.6
    }
    design_matrix = np.array(
        [
            np.concatenate([np.eye(8)[sku], np.eye(5)[month]])
            for sku, month in prices_by_sku_month
        ]
    )
    month_effects = np.linalg.lstsq(
        design_matrix, np.log(list(prices_by_sku_month.values())).mean(axis=1)
    )[0][8:]
    expected = [
        (
            1,
            date(2024, month + 1, 1),
            sum(month == quote_month for _, quote_month in prices_by_sku_month),
            100 * math.exp(month_effects[month] - month_effects[0]),
        )
        for month in range(5)
    ]

    rows = [
        (f"S{sku}", datetime(2024, month + 1, day), price)
        for (sku, month), observed_prices in prices_by_sku_month.items()
        for day, price in enumerate(observed_prices, 1)
    ]
    rows += [
        ("island", "2024-08-01", 1.0),
        ("island", "2024-09-01", 2.0),
        ("alone", "2024-03-01", 1.0),
        ("unlisted", "2024-01-01", 1.0),
    ]
    products = [(sku, f"S{sku}", 1) for sku in range(8)] + [
        (-1, "S0", 2),
        (8, "island", 1),
        (9, "alone", 2),
    ]
    index_df = comovement.compute_category_index(
        table(spark, CLEAN_QUOTE_SCHEMA, rows),
        table(spark, "id bigint, sku string, product_category_id bigint", products),
    )
    assert_same_rows(
        index_df,
        [
            *expected,
            (1, date(2024, 8, 1), 1, None),
            (1, date(2024, 9, 1), 1, None),
            (2, date(2024, 3, 1), 1, 100.0),
        ],
    )
