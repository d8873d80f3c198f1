"""Test catalog file parsing, upserts and SCD Type 2 history. The malformed JSON here is synthetic."""

from __future__ import annotations

import json

import pytest

from cellarbook.catalog import history, upsert
from cellarbook.catalog.files import (
    INVALID_FILES_TABLE,
    extract_products,
    get_invalid_files,
    parse_files,
    read_catalog,
)
from cellarbook.catalog.products import PRODUCT_COLUMNS, flatten_products
from cellarbook.errors import InputError
from cellarbook.plans.steps import scan_sku_json
from cellarbook.sources.archive import Archive
from cellarbook.sources.store import Store
from tests.builders import at, files, table, write_folder
from tests.comparison import assert_same_rows


def delivery(*code_brand_pairs: tuple[str | None, int]) -> str:
    return json.dumps(
        [
            {"code": code, "brand": {"id": brand_id}}
            for code, brand_id in code_brand_pairs
        ]
    )


@pytest.fixture
def catalog(spark):
    return flatten_products(
        table(
            spark,
            "id bigint, code string, brand struct<id: bigint>",
            [(1, "A", {"id": 9}), (2, "A", {"id": 1}), (3, "B", None)],
        )
    )


def test_nested_products_round_trip_through_json(spark, odd_archive):
    assert_same_rows(
        scan_sku_json(spark, odd_archive), Archive(spark, odd_archive).products
    )


def test_reads_declared_schema_and_optionally_undeclared_columns(spark, tmp_path):
    catalog_dir = write_folder(
        tmp_path,
        {
            "skus.json": '[{"id": 1, "attribute_json": {"abv": 12, "cork": true}}]',
            "notes.json": "{",
        },
    )
    assert read_catalog(spark, catalog_dir).dtypes == list(PRODUCT_COLUMNS.items())
    all_attributes_df = read_catalog(spark, catalog_dir, all_attributes=True)
    assert all_attributes_df.dtypes == [
        *PRODUCT_COLUMNS.items(),
        ("attribute_json_cork", "boolean"),
    ]
    assert_same_rows(
        all_attributes_df.select("id", "sku", "abv", "attribute_json_cork"),
        [(1, None, 12.0, True)],
    )


@pytest.mark.parametrize(
    ("contents", "complaint"),
    [
        ({"other.json": "[]"}, "holds no skus.json"),
        ({"skus.json": '[{"id": 1}'}, "not a JSON array"),
        ({"skus.json": ""}, "not a JSON array"),
    ],
)
def test_missing_or_malformed_catalog_raises_input_error(
    spark, tmp_path, contents, complaint
):
    with pytest.raises(InputError, match=complaint):
        read_catalog(spark, write_folder(tmp_path, contents))


def test_accepts_only_a_single_well_formed_array_of_objects(spark):
    invalid_contents = [
        "",
        " ",
        "null",
        "{}",
        "[{}",
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
        "[{}]]",
        "[{},]",
        "[{}, null]",
        '["{}"]',
        "[[{}]]",
        "[{'id': 1}]",
    ]
    parsed_df = parse_files(
        files(
            spark,
            {
                str(index): text
                for index, text in enumerate([*invalid_contents, "[]", " [{}]\n"])
            },
        )
    )
    assert_same_rows(
        get_invalid_files(parsed_df).select("content"), zip(invalid_contents)
    )
    assert extract_products(parsed_df).count() == 1


def test_type_mismatch_nulls_only_the_affected_field(spark):
    attributes = {"year": "NV", "age": "3", "abv": 11.4}
    content = json.dumps(
        [{}, {"brand": "none", "code": " é", "attribute_json": attributes, "id": 7.0}]
    )
    products_df = extract_products(parse_files(files(spark, {"skus_1.json": content})))
    assert_same_rows(
        products_df.select("position", "id", "sku", "brand_id", "year", "age", "abv"),
        [(1, *[None] * 6), (2, 7, " é", None, None, 3, 11.4)],
    )


def test_upsert_is_idempotent_and_handles_out_of_order_deliveries(
    spark, tmp_path, catalog
):
    older_df = files(
        spark,
        {"skus_9.json": delivery(("A", 2), ("C", 2), (None, 2)), "skus_8.json": "[{"},
        "2024-01-01",
    )
    newer_df = files(spark, {"skus_1.json": delivery(("C", 4), ("C", 3))}, "2024-02-01")
    store = Store(spark, str(tmp_path))
    upsert.load_catalog(store, catalog)
    for batch_df in (older_df, newer_df, older_df):
        upsert.load_deliveries(store, batch_df)

    assert_same_rows(
        upsert.get_current_products(store).select(
            "sku", "id", "brand_id", "status", "file_name"
        ),
        [
            ("A", None, 2, "replaced", "skus_9.json"),
            ("B", 3, None, "kept", None),
            ("C", None, 3, "inserted", "skus_1.json"),
        ],
    )
    assert_same_rows(store.read(INVALID_FILES_TABLE), [("skus_8.json", "[{")])
    assert_same_rows(
        store.read(upsert.PRODUCTS_WITHOUT_CODE_TABLE).select("file_name", "position"),
        [("skus_9.json", 3)],
    )


def test_history_handles_late_and_duplicate_deliveries(spark, tmp_path, catalog):
    march_df = history.extract_delivery_states(
        files(spark, {"skus_2.json": delivery(("A", 1))}, "2024-03-01")
    )
    february_df = history.extract_delivery_states(
        files(spark, {"skus_1.json": delivery(("A", 2))}, "2024-02-01")
    )
    store = Store(spark, str(tmp_path))
    history.load_states(store, history.catalog_states(catalog).unionByName(march_df))
    assert store.read(history.HISTORY_TABLE).count() == 2

    for _ in range(2):
        history.load_states(store, february_df)
        assert_same_rows(
            store.read(history.HISTORY_TABLE).select(
                "sku", "version", "brand_id", "valid_from", "valid_to"
            ),
            [
                ("A", 1, 1, None, at("2024-02-01")),
                ("A", 2, 2, at("2024-02-01"), at("2024-03-01")),
                ("A", 3, 1, at("2024-03-01"), None),
                ("B", 1, None, None, None),
            ],
        )
