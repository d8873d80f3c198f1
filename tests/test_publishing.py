"""Tests for published outputs: the manifest, run diffs, the star schema and price compaction."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, format_string, lit, substring_index, year

from cellarbook.catalog.products import flatten_products
from cellarbook.errors import InputError, IntegrityError
from cellarbook.plans import changes, queries
from cellarbook.prices import compaction
from cellarbook.sources.archive import LATE_PRICES_SCHEMA, rename_ts_column
from cellarbook.sources.formats import CSV
from cellarbook.sources.location import Location
from cellarbook.sources.manifest import read_published
from cellarbook.sources.price_files import read_price_files
from cellarbook.sources.replay import (
    update_price_files,
    original_file_name,
    restore_price_files,
)
from cellarbook.sources.store import Store
from cellarbook.specifications import build_specification_query
from cellarbook.trades import warehouse
from tests.builders import at, prices, table, read_part_files
from tests.comparison import assert_same_rows, open_archive

TOTALS_SCHEMA = (
    "brand_id bigint, brand_name string, sku string, transaction_value double"
)


def test_manifest_lists_current_folders_and_survives_failed_publish(
    spark, tmp_path, monkeypatch
):
    def publish(n_rows: int) -> None:
        with Store(spark, str(tmp_path)).transaction() as transaction:
            transaction.replace("numbers", spark.range(n_rows, numPartitions=1), CSV)

    def read_via_manifest() -> list[str]:
        folders = json.loads((tmp_path / "manifest.json").read_text())["tables"][
            "numbers"
        ]["folders"]
        return read_part_files(str(tmp_path / folder) for folder in folders)

    with pytest.raises(InputError, match="No table numbers is published"):
        read_published(spark, str(tmp_path), "numbers")
    publish(1)
    publish(2)
    assert read_via_manifest() == ["id\n0\n1\n"]

    monkeypatch.setattr(Location, "replace_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish(3)
    assert read_via_manifest() == ["id\n0\n1\n"]
    assert len(Store(spark, str(tmp_path)).superseded()) == 1


def test_manifest_is_replaced_on_viewfs(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.desk.link./outputs", tmp_path.as_uri())
    for n_rows in (1, 2):
        with Store(spark, "viewfs://desk/outputs/store").transaction() as transaction:
            transaction.replace("numbers", spark.range(n_rows))
    assert read_published(spark, "viewfs://desk/outputs/store", "numbers").count() == 2


def test_run_diff_counts_duplicates_and_ignores_rounding_in_totals(spark):
    def build_outputs(quote_ids: str, totals: list[float]) -> dict:
        ranking = [(1, None, sku, total) for sku, total in zip("ABC", totals)]
        return {
            "market_data": table(
                spark,
                "quote_id string, venue string",
                [(quote_id, None) for quote_id in quote_ids],
            ),
            "most_profitable_brands": table(spark, TOTALS_SCHEMA, ranking),
        }

    store = Store(spark)
    summary_df = changes.compare_runs(
        build_outputs("aab", [0.3, 5.0, 0.0]),
        build_outputs("aaaaac", [0.1 + 0.2, 5.1, 0.0]),
        store,
    )
    assert_same_rows(
        summary_df,
        [("market_data", 3, 6, 4, 1), ("most_profitable_brands", 3, 3, 1, 1)],
    )
    expected = [
        *[("a", None, "added")] * 3,
        ("c", None, "added"),
        ("b", None, "removed"),
    ]
    assert_same_rows(store.read("market_data_changes"), expected)


def test_run_diff_materializes_only_changed_rows(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = changes.materialize

    def materialize_and_record(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(changes, "materialize", materialize_and_record)
    before = {
        "moved": spark.range(1000),
        "same": spark.range(5),
        "empty": spark.range(0),
    }
    summary_df = changes.compare_runs(
        before, before | {"moved": spark.range(1, 1002)}, Store(spark)
    )
    assert_same_rows(
        summary_df,
        [("moved", 1000, 1001, 2, 1), ("same", 5, 5, 0, 0), ("empty", 0, 0, 0, 0)],
    )
    assert sum(df.count() for df in materialized_dfs) == 3


def test_published_timestamps_round_trip_exactly(spark):
    timestamps = [
        "0001-01-01",
        "1582-10-10",
        "2024-03-10 02:30:00.000001",
        "9999-12-31 23:59:59.999999",
        None,
    ]
    df = table(spark, "id long, time timestamp_ntz", enumerate(timestamps))
    store = Store(spark)
    with store.transaction() as transaction:
        transaction.replace("times", df, CSV)
    assert_same_rows(
        read_published(spark, store.root.uri, "times"),
        list(enumerate(map(at, timestamps))),
    )


def test_incremental_update_rewrites_only_price_files_with_new_rows(spark, tmp_path):
    quote_dates = {
        "old-1": "2024-01-01",
        "both-1": "2024-01-02",
        "both-2": "2025-01-02",
        "new-1": "2025-01-03",
    }
    file_name = format_string(
        "market_prices_%s.parquet", substring_index("quote_id", "-", 1)
    )
    daily_df = prices(
        spark, [(*quote, 1.0) for quote in quote_dates.items()]
    ).withColumn("file_name", file_name)
    late_df = rename_ts_column(
        table(
            spark,
            LATE_PRICES_SCHEMA,
            [("late-1", "n/a", 2.0, "East", "odd?", "2025-05-01")],
        )
    )
    is_new = year("received_at") == 2025
    restore_price_files(daily_df.where(~is_new), late_df.where(~is_new), str(tmp_path))
    original_mtime = (tmp_path / "market_prices_old.parquet").stat().st_mtime_ns

    update_price_files(daily_df, late_df, is_new, str(tmp_path))
    price_files = read_price_files(spark, str(tmp_path))
    assert sorted(
        row["quote_id"] for df in price_files.tables for row in df.collect()
    ) == sorted([*quote_dates, "late-1"])
    assert price_files.n_files == 4
    assert (tmp_path / "market_prices_old.parquet").stat().st_mtime_ns == original_mtime


def test_rerun_reports_changes_from_late_arriving_files(spark, archives, tmp_path):
    sample_path = str(archives / "sf0.001")
    change_counts = {
        row[0]: tuple(row[1:])
        for row in queries.published_run_changes(spark, sample_path).collect()
    }
    with open_archive(sample_path) as full_archive:
        for name in (
            "log_files",
            "market_prices",
            "late_prices",
            "products",
            "watch_list",
        ):
            rows = full_archive.view(name)
            earlier_rows = (
                rows.filter("received_at < '2025-01-01'")
                if "received_at" in rows.columns
                else rows
            )
            earlier_rows.write_parquet(f"{tmp_path}/{name}.parquet")
        with open_archive(str(tmp_path)) as earlier_archive:
            for run_index, archive in enumerate([earlier_archive, full_archive]):
                row_counts = {
                    row[0]: row[1]
                    for row in archive.sql(
                        build_specification_query("etl_output_totals")
                    ).fetchall()
                }
                assert all(
                    change_counts[output][run_index] == row_counts[output]
                    for output in changes.CSV_OUTPUTS
                )
            trades_query = build_specification_query("saved_clean_dataset")
            before, after = (
                Counter(archive.sql(trades_query).fetchall())
                for archive in (earlier_archive, full_archive)
            )
    assert change_counts["final_clean_dataset"][2:] == (
        (after - before).total(),
        (before - after).total(),
    )
    assert all(
        n_before + added - removed == n_after
        for n_before, n_after, added, removed in change_counts.values()
    )


def test_warehouse_resolves_unknown_skus_and_detects_integrity_violations(spark):
    products = [
        (1, "X", {"id": 7, "name": "b"}),
        (2, "X", {"id": 7, "name": "a"}),
        (3, "Y", {"id": 7, "name": "b"}),
    ]
    catalog_df = flatten_products(
        table(
            spark,
            "id long, code string, brand struct<id: long, name: string>",
            products,
        )
    )
    trades = [
        ("X", "sell", 2, 20.0, 3),
        ("X", "buy", -1, -10.0, 1),
        ("NEW", "sell", 5, None, 1),
    ]
    priced_df = table(
        spark,
        "sku string, action string, quantity long, transaction_value double, copies long",
        trades,
    )
    store = Store(spark)
    for _ in range(2):
        warehouse.load_warehouse(store, priced_df, catalog_df)
    assert_same_rows(
        warehouse.aggregate_by_member(store).where(
            col("dimension").isin("brand", "product") & (col("n_trades") > 0)
        ),
        [
            ("brand", 7, "b", 4, 5, 60.0),
            ("product", 2, "X", 4, 5, 60.0),
            *((dimension, None, None, 1, 5, 0.0) for dimension in ("brand", "product")),
        ],
    )
    with pytest.raises(
        IntegrityError, match="The brand"
    ), store.transaction() as transaction:
        transaction.append("brand", store.read("brand"))
        warehouse.check_referential_integrity(transaction)


def test_compaction_rewrites_only_month_partitions_with_new_data(
    spark, tmp_path, monkeypatch
):
    def write_price_files(file_name: str, *days: str) -> None:
        daily_df = prices(spark, [("X-1", day, 1.0) for day in days]).withColumn(
            "file_name", lit(file_name)
        )
        late_df = table(
            spark,
            LATE_PRICES_SCHEMA,
            [("X-2", "n/a", 2.0, "East", "odd name?", "2024-05-01")],
        )
        restore_price_files(daily_df, rename_ts_column(late_df), inbox)

    (tmp_path / "inbox").mkdir()
    store = Store(spark, str(tmp_path / "store"))
    inbox = str(tmp_path / "inbox")
    write_price_files("market_prices_1.parquet", "2024-01-05", "2024-02-05")
    assert compaction.compact_price_files(store, inbox) == [
        "2024-01",
        "2024-02",
        "undated",
    ]
    unchanged_folders = store.folders(compaction.PRICE_ARCHIVE, ["2024-01", "undated"])

    write_price_files("market_prices_2.parquet", "2024-02-05", "2024-02-05")
    with monkeypatch.context() as patch, pytest.raises(
        IntegrityError, match="hold 3 rows, but 2"
    ):
        patch.setattr(
            compaction,
            "read_price_files",
            lambda *args: replace(read_price_files(*args), n_rows=3),
        )
        compaction.compact_price_files(store, inbox)
    assert compaction.compact_price_files(store, inbox) == ["2024-02"]
    assert compaction.compact_price_files(store, inbox) == []

    assert (
        store.folders(compaction.PRICE_ARCHIVE, ["2024-01", "undated"])
        == unchanged_folders
    )
    february_df, undated_df = (
        store.read(compaction.PRICE_ARCHIVE, partitions=[month])
        for month in ("2024-02", "undated")
    )
    assert (february_df.count(), len(february_df.inputFiles())) == (3, 1)
    lineage_df = undated_df.select(
        original_file_name(col("file_name")), "received_at", "unreadable_time"
    )
    assert_same_rows(lineage_df, [("odd name?", at("2024-05-01"), "n/a")])
