"""Upsert products into a stored table with one current row per SKU.

Each row records its source delivery and the latest delivery takes precedence, so loads are
idempotent and can run in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from cellarbook.catalog.files import (
    INVALID_FILES_TABLE,
    extract_products,
    get_invalid_files,
    parse_files,
)
from cellarbook.catalog.products import PRODUCT_COLUMNS
from cellarbook.session import materialize
from cellarbook.sources.store import Store, Transaction

PRODUCTS_TABLE = "products"
PRODUCTS_WITHOUT_CODE_TABLE = "products_without_code"


def load_catalog(store: Store, catalog: DataFrame) -> None:
    """Load the base catalog, deduplicating by SKU and keeping the row with the highest id."""
    metadata_types = {
        "received_at": "timestamp_ntz",
        "file_name": "string",
        "position": "int",
    }
    products = catalog.withColumns(
        {
            name: lit(None).cast(column_type)
            for name, column_type in metadata_types.items()
        }
    )
    with store.transaction() as transaction:
        _merge(transaction, products, in_catalog=True)


def load_deliveries(store: Store, files: DataFrame) -> None:
    """Upsert ``file_name, content, received_at`` deliveries, quarantining invalid files and products with no SKU."""
    invalid_content = when(col("products").isNull(), col("content"))
    parsed_files = materialize(
        parse_files(files).withColumn("content", invalid_content)
    )
    products = extract_products(parsed_files, "received_at")
    with store.transaction() as transaction:
        _merge(transaction, products, in_catalog=False)
        _quarantine(transaction, INVALID_FILES_TABLE, get_invalid_files(parsed_files))
        _quarantine(
            transaction,
            PRODUCTS_WITHOUT_CODE_TABLE,
            products.where(col("sku").isNull()),
        )


def get_current_products(store: Store) -> DataFrame:
    """Return each SKU's current product columns, its ``status`` and the ``file_name`` of its latest delivery."""
    status = (
        when(col("latest.file_name").isNull(), "kept")
        .when(col("in_catalog"), "replaced")
        .otherwise("inserted")
    )
    return store.read(PRODUCTS_TABLE).select(
        "latest.product.*", status.alias("status"), "latest.file_name"
    )


def _merge(transaction: Transaction, products: DataFrame, *, in_catalog: bool) -> None:
    """Upsert by SKU. Base catalog rows have null delivery metadata, so they sort before deliveries and then by id."""
    latest = struct(
        "received_at",
        "file_name",
        "position",
        struct(*PRODUCT_COLUMNS).alias("product"),
    )
    changes = products.where(col("sku").isNotNull()).select(
        "sku", latest.alias("latest"), lit(in_catalog).alias("in_catalog")
    )
    transaction.merge(
        PRODUCTS_TABLE, changes, ["sku"], {"latest": F.max, "in_catalog": bool_or}
    )


def _quarantine(transaction: Transaction, table: str, rejected_rows: DataFrame) -> None:
    """Append rows to a quarantine table, skipping files already recorded there."""
    existing_files = transaction.read(table, like=rejected_rows).select("file_name")
    transaction.append(
        table, rejected_rows.join(existing_files, "file_name", "left_anti")
    )
