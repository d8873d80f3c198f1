"""End-to-end tests for the batch ETL job, using synthetic raw input and hand-computed expected results."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellarbook.inventory.positions import watch_list
from cellarbook.plans.etl import STAGE_COUNTS, EtlOptions, InputFolders, run_etl
from cellarbook.sources.store import Store
from tests.builders import at, write_folder, read_part_files
from tests.comparison import assert_same_rows

LOGS = {
    "log_1.txt": """boot noise
2024-01-10 09:00:00 | ORDER | t01 | buy WINE-AAA-001 4
2024-01-10 09:00:01 | TRANSACTION | t01 | 400.00
2024-03-01 10:00:00 | ORDER | t02 | sell
WINE-AAA-001 10
2024-03-01 10:00:01 | TRANSA""",
    "log_2.txt": """CTION | t02 | 1100.00
2024-03-01 10:00:02 | RESPONSE | t02 | ok | cached
2024-03-01 10:00:03 | ERROR | t02 | late
2024-03-02 08:00:00 | RESULT | t02
2024-05-26 23:59:59 | ORDER | t03 | sell
""",
    "log_10.txt": """WHKY-BBB-003 5
2024-05-27 00:00:00 | TRANSACTION | t03 | 100.00
2024-05-27 00:00:00 | ORDER | t04 | sell WHKY-BBB-003 100
2024-05-27 00:00:01 | TRANSACTION | t04 | 2000.00
2024-12-30 12:00:00 | ORDER | t05 | sell WINE-AAA-002 3
2024-12-30 12:00:01 | TRANSACTION | t05 | 150.00
2024-12-30 12:00:02 | TRANSACTION | t05 | 150.00
2024-02-01 12:00:00 | ORDER | t06 | sell BRBN-CCC-004 7
2024-02-01 12:00:01 | TRANSACTION | t06 | 70.00
2024-02-02 12:00:00 | ORDER | t07 | sell GINX-ZZZ-999 2
2024-02-02 12:00:01 | TRANSACTION | t07 | 2.00
2024-02-03 12:00:00 | ORDER | t08 | sell WINE-AAA-001 50
2024-02-04 12:00:00 | ORDER | t09 | SELL WINE-AAA-001 1
2024-02-04 12:00:01 | TRANSACTION | t09 | 100.00
2025-02-01 00:00:00 | ORDER | t10 | buy WINE-AAA-001 1
2025-02-01 00:00:01 | TRANSACTION | t10 | 999.00
2024-02-30 00:00:00 | RESULT | t11 | bad date
""",
}
PRODUCTS = [
    ("WINE-AAA-001", 1, "Alder", "North Valley"),
    ("WINE-AAA-002", 1, "Alder", "South Bank"),
    ("WHKY-BBB-003", 2, "Birch", "Isles"),
    ("BRBN-CCC-004", 3, "Cedar", "Plains"),
]
QUOTES = [
    ("WINE-AAA-001-1", "2024-01-01", 100.0),
    ("WINE-AAA-001-2", "2024-03-01 10:00:00", 110.0),
    ("WINE-AAA-001-3", "2024-03-01 10:00:01", 999.0),
    ("WINE-AAA-002-4", "2024-01-01", 50.0),
    ("WHKY-BBB-003-5", "2024-01-01", 20.0),
    ("BRBN-CCC-004-6", "2024-01-01", 10.0),
    ("BRBN-CCC-004-7", "2024-01-15", None),
    ("GINX-ZZZ-999", "2024-01-01", 1.0),
    ("NOSUFFIX", "2024-01-01", 1.0),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> InputFolders:
    catalog = [
        {
            "id": product_id,
            "code": code,
            "brand": {"id": brand_id, "name": brand},
            "region": {"id": product_id, "name": region},
            "attribute_json": {"year": 1999},
        }
        for product_id, (code, brand_id, brand, region) in enumerate(PRODUCTS, 1)
    ]
    prices_dir = tmp_path_factory.mktemp("prices")
    schema = pa.schema(
        {
            "quote_id": pa.string(),
            "timestamp": pa.timestamp("ns"),
            "price_usd": pa.float64(),
        }
    )
    for i in range(2):
        rows = [
            dict(zip(schema.names, (quote_id, at(timestamp), price)))
            for quote_id, timestamp, price in QUOTES[i::2]
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            prices_dir / f"market_prices_{i}.parquet",
        )
    return InputFolders(
        write_folder(tmp_path_factory.mktemp("logs"), LOGS),
        write_folder(
            tmp_path_factory.mktemp("skus"), {"skus.json": json.dumps(catalog)}
        ),
        str(prices_dir),
    )


@pytest.fixture(scope="module")
def outputs(spark, inputs, tmp_path_factory) -> Store:
    watched_skus = watch_list(
        spark,
        [
            "WINE-AAA-002",
            "NEVER-TRADED",
            "GINX-ZZZ-999",
            "WHKY-BBB-003",
            "WINE-AAA-001",
        ],
    )
    return run_etl(
        spark,
        inputs,
        str(tmp_path_factory.mktemp("outputs")),
        EtlOptions(watch_list=watched_skus),
    )


def read_output_lines(store: Store, table_name: str) -> list[str]:
    return "".join(read_part_files(store.folders(table_name))).splitlines()


def test_trade_table_has_expected_rows_in_order(outputs):
    columns = [
        "trace_id",
        "brand_name",
        "quantity",
        "market_price",
        "transaction_value",
        "year",
        "quarter",
        "week",
    ]
    expected = [
        ("t01", "Alder", -4, 100.0, -400.0, 2024, "2024Q1", 2),
        ("t02", "Alder", 10, 110.0, 1100.0, 2024, "2024Q1", 9),
        ("t03", "Birch", 5, 20.0, 100.0, 2024, "2024Q2", 21),
        ("t04", "Birch", 100, 20.0, 2000.0, 2024, "2024Q2", 22),
        ("t05", "Alder", 3, 50.0, 150.0, 2024, "2024Q4", 1),
        ("t05", "Alder", 3, 50.0, 150.0, 2024, "2024Q4", 1),
        ("t06", "Cedar", 7, None, None, 2024, "2024Q1", 5),
        ("t07", None, 2, None, None, 2024, "2024Q1", 5),
        ("t10", "Alder", -1, 999.0, -999.0, 2025, "2025Q1", 5),
    ]
    assert_same_rows(outputs.read("final_clean_dataset").select(*columns), expected)
    header, *rows = (
        line.split(",") for line in read_output_lines(outputs, "final_clean_dataset")
    )
    assert len(header) == 29
    assert [row[header.index("trace_id")] for row in rows] == [
        row[0] for row in expected
    ]


def test_writes_expected_csv_reports(outputs):
    ranking = [
        "brand_id,brand_name,sku,transaction_value",
        "1,Alder,WINE-AAA-001,1100.0",
        "1,Alder,WINE-AAA-002,300.0",
        "2,Birch,WHKY-BBB-003,100.0",
        "3,Cedar,BRBN-CCC-004,0.0",
    ]
    assert read_output_lines(outputs, "most_profitable_brands") == ranking
    assert read_output_lines(outputs, "two_most_profitable_brands") == ranking[:3]
    assert read_output_lines(outputs, "top_region_per_sku") == [
        "sku,year,quarter,region_id,region_name,quantity",
        "BRBN-CCC-004,2024,2024Q1,4,Plains,7",
        "WHKY-BBB-003,2024,2024Q2,3,Isles,105",
        "WINE-AAA-001,2024,2024Q1,1,North Valley,6",
        "WINE-AAA-001,2025,2025Q1,1,North Valley,-1",
        "WINE-AAA-002,2024,2024Q4,2,South Bank,6",
    ]
    assert read_output_lines(outputs, "ending_inventory") == [
        "sku,ending inventory",
        "WINE-AAA-002,6",
        "GINX-ZZZ-999,2",
        "WHKY-BBB-003,105",
        "WINE-AAA-001,6",
    ]


def test_run_records_summary_rejected_entries_and_stage_counts(outputs):
    assert (
        outputs.notes["summary"]
        == "The top two most profitable brands are Alder and Alder with total revenues of $1100.0 and $300.0."
    )
    assert_same_rows(
        outputs.read("rejected_log_entries"),
        [("log_2.txt", "2024-03-02 08:00:00 | RESULT | t02")],
    )
    assert dict(outputs.read(STAGE_COUNTS).collect()) == {
        "log_files": 3,
        "entries": 23,
        "records": 22,
        "price_files": 2,
        "quotes": 9,
        "clean_rows": 9,
        "early_2024_sells": 6,
        "brand_groups": 4,
        "before_cutoff": 8,
    }


def test_inventory_for_new_cutoff_uses_only_saved_table(
    spark, outputs, tmp_path, command, capsys
):
    inventory_args = [
        "--cutoff",
        "2024-03-01 10:00:00",
        "--skus",
        "GINX-ZZZ-999",
        "WINE-AAA-001",
        "--output",
        tmp_path,
    ]
    assert command("inventory", "--saved", outputs.root.uri, *inventory_args) == 0
    report = read_output_lines(Store(spark, str(tmp_path)), "ending_inventory")
    assert report == ["sku,ending inventory", "GINX-ZZZ-999,2", "WINE-AAA-001,-4"]
    assert len((outputs.root / "_commits").names()) == 1

    assert command("inventory", "--saved", tmp_path, *inventory_args) == 1
    assert "No table final_clean_dataset is published" in capsys.readouterr().err


def test_rerun_replaces_all_outputs_only_on_success(
    spark, inputs, outputs, command, capsys
):
    etl_args = [
        "etl",
        "--catalog",
        inputs.catalog,
        "--prices",
        inputs.prices,
        "--output",
        outputs.root.uri,
    ]
    assert command(*etl_args, "--logs", f"{inputs.logs}/missing") == 1
    assert "missing does not exist" in capsys.readouterr().err
    assert Store(spark, outputs.root.uri).folders("market_data") == outputs.folders(
        "market_data"
    )

    assert (
        command(
            *etl_args,
            "--logs",
            inputs.logs,
            "--last-week",
            "22",
            "--winners",
            "1",
            "--cutoff",
            "2026-01-01",
            "--skus",
            "WINE-AAA-001",
        )
        == 0
    )
    rerun_store = Store(spark, outputs.root.uri)
    assert "Birch with total revenues of $2100.0." in capsys.readouterr().out
    assert read_output_lines(rerun_store, "ending_inventory")[1:] == ["WINE-AAA-001,5"]
    for table_name in (
        "merged_log",
        "market_data",
        "final_clean_dataset",
        "top_region_per_sku",
    ):
        assert read_output_lines(rerun_store, table_name) == read_output_lines(
            outputs, table_name
        )
    assert rerun_store.superseded() == [
        outputs.folders("market_data")[0].removesuffix("/market_data")
    ]
