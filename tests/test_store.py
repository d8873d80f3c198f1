"""Tests for atomic store transactions and storage format round trips."""

from __future__ import annotations

import csv
import io
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from cellarbook.errors import InputError, ConcurrentCommitError
from cellarbook.sources.formats import CSV
from cellarbook.sources.store import Store
from tests.builders import at, table, read_part_files
from tests.comparison import assert_same_rows


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path / "my store"))
    with store.transaction("first") as transaction:
        transaction.replace("replaced", spark.range(2))
        transaction.append("appended", spark.range(2))
    return store


def test_second_transaction_replaces_and_appends(spark, store):
    with store.transaction("second") as transaction:
        transaction.replace("replaced", spark.range(5, 6))
        transaction.append("appended", transaction.read("replaced"))
        transaction.notes["clock"] = 3
    reopened_store = Store(spark, store.root.uri)
    assert_same_rows(reopened_store.read("replaced"), [(5,)])
    assert_same_rows(reopened_store.read("appended"), [(0,), (1,), (5,)])
    assert (reopened_store.loads, reopened_store.notes) == (
        ["first", "second"],
        {"clock": 3},
    )


def test_failed_write_commits_nothing(spark, store):
    with pytest.raises(Exception, match="disk full"), store.transaction(
        "second"
    ) as transaction:
        transaction.append("appended", spark.range(9))
        transaction.replace(
            "replaced",
            spark.range(9).select(
                raise_error(lit("disk full")).cast("long").alias("id")
            ),
        )
    for reader in (store, Store(spark, store.root.uri)):
        assert (
            reader.loads,
            reader.read("appended").count(),
            reader.read("replaced").count(),
        ) == (["first"], 2, 2)


def test_stale_writer_raises_concurrent_commit_error(spark, store):
    stale_store = Store(spark, store.root.uri)
    with store.transaction() as transaction:
        transaction.replace("replaced", spark.range(3))
    with pytest.raises(ConcurrentCommitError), stale_store.transaction() as transaction:
        transaction.replace("replaced", spark.range(4))
    assert Store(spark, store.root.uri).read("replaced").count() == 3


def test_superseded_files_are_listed_but_not_deleted(spark, store):
    first_commit_folder = store.folders("replaced")[0].removesuffix("/replaced")
    for name, superseded_folder in [
        ("replaced", f"{first_commit_folder}/replaced"),
        ("appended", first_commit_folder),
    ]:
        with store.transaction() as transaction:
            transaction.replace(name, store.read(name))
        assert store.superseded() == [superseded_folder]
    assert Path(first_commit_folder.removeprefix("file:")).is_dir()


def test_repeated_appends_are_compacted_without_losing_rows(spark, store, monkeypatch):
    monkeypatch.setattr("cellarbook.sources.store.FOLDERS_PER_RUN", 4)
    for start in range(0, 40, 2):
        with store.transaction() as transaction:
            transaction.append(
                "numbers", spark.range(start, start + 2, 1, 1), col("id") % 2
            )
    assert len(store.folders("numbers", ["1"])) <= 6
    assert_same_rows(store.read("numbers", partitions=["1"]), zip(range(1, 40, 2)))
    assert_same_rows(store.read("numbers"), zip(range(40)))


def test_merge_rewrites_only_changed_partitions(spark, store):
    def merge(rows: list[tuple]) -> None:
        with store.transaction() as transaction:
            updates_df = table(spark, "month string, sku string, n bigint", rows)
            transaction.merge(
                "totals", updates_df, ["month", "sku"], {"n": F.sum}, col("month")
            )

    merge([("2024-01", "a", 1), ("2024-02", "a", 1), (None, "a", 1)])
    january_folders = store.folders("totals", ["2024-01"])
    merge([("2024-02", "b", 5), (None, "a", 2)])
    assert store.folders("totals", ["2024-01"]) == january_folders
    assert_same_rows(
        store.read("totals"),
        [("2024-01", "a", 1), ("2024-02", "a", 1), ("2024-02", "b", 5), (None, "a", 3)],
    )


def test_merge_can_move_row_to_another_partition(spark, store):
    for rows in (
        [("a", "2024-01"), ("b", "2024-02"), ("c", "2024-01")],
        [("a", "2024-02")],
    ):
        with store.transaction() as transaction:
            transaction.merge(
                "latest",
                table(spark, "sku string, month string", rows),
                ["sku"],
                {"month": F.max},
                col("month"),
            )
    assert_same_rows(store.read("latest", partitions=["2024-01"]), [("c", "2024-01")])
    assert_same_rows(
        store.read("latest", partitions=["2024-02"]),
        [("a", "2024-02"), ("b", "2024-02")],
    )


def test_reading_unknown_table_raises_unless_schema_is_provided(spark, store):
    assert store.read("other", like=spark.range(3)).collect() == []
    with pytest.raises(InputError, match="no table other"):
        store.read("other")


def test_csv_round_trips_all_values_except_empty_strings(spark, store):
    strings = [
        "a,b",
        '"q" ""',
        '"',
        "back\\",
        '\\"',
        "l\nf",
        "c\rr",
        "cr\r\nlf",
        " edge ",
        "\t",
        "#note",
        "null",
        "NaN",
        "é🍷 ",
        "\ufeffx",
        None,
    ]
    numbers = [0.1 + 0.2, 1e22, -1e-9, math.inf, -math.inf, None]
    rows = [
        (text, numbers[index % len(numbers)], at("2024-03-10 02:30:00.000001"), text)
        for index, text in enumerate(strings)
    ]
    with store.transaction() as transaction:
        transaction.replace(
            "odd",
            table(
                spark,
                "a string, `b c` double, t timestamp_ntz, z string",
                [*rows, ("", None, None, "")],
            ),
            CSV,
        )

    assert_same_rows(store.read("odd"), [*rows, (None, None, None, None)])
    parsed_rows = [
        row
        for part in read_part_files(store.folders("odd"))
        for row in csv.DictReader(io.StringIO(part, newline=""))
    ]
    assert sorted(row["z"] for row in parsed_rows) == sorted(
        text or "" for text in [*strings, ""]
    )
