"""Schema and transformations for the flattened product table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from cellarbook.operators.nested import flatten, quoted

# Column names and types common to every product table, in output order. ``year`` is the vintage.
PRODUCT_COLUMNS = {
    "id": "bigint",
    "sku": "string",
    "product_category_id": "bigint",
    "product_category_name": "string",
    "region_id": "bigint",
    "region_name": "string",
    "country_id": "bigint",
    "country_name": "string",
    "sub_varietal_id": "bigint",
    "sub_varietal_name": "string",
    "brand_id": "bigint",
    "brand_name": "string",
    "abv": "double",
    "bottle_ml": "double",
    "year": "bigint",
    "age": "bigint",
    "grape_variety": "string",
    "grain_variety": "string",
    "blend": "string",
    "barrel_type": "string",
}
# Attributes promoted to top-level columns without a prefix.
ATTRIBUTES = (
    "abv",
    "bottle_ml",
    "year",
    "age",
    "grape_variety",
    "grain_variety",
    "blend",
    "barrel_type",
)
# Maps flattened paths to their output column names.
COLUMN_RENAMES = {
    "code": "sku",
    "region_country_id": "country_id",
    "region_country_name": "country_name",
    **{f"attribute_json_{name}": name for name in ATTRIBUTES},
}


def flatten_products(nested_products: DataFrame) -> DataFrame:
    """Flatten nested products into the 20 standard product columns, followed by any extra columns.

    Standard columns missing from the input are filled with nulls.
    """
    flat = flatten(nested_products).withColumnsRenamed(COLUMN_RENAMES)
    cast_exprs = [
        f"try_cast({name if name in flat.columns else 'NULL'} AS {column_type}) AS {name}"
        for name, column_type in PRODUCT_COLUMNS.items()
    ]
    return flat.selectExpr(
        *cast_exprs,
        *(quoted(name) for name in flat.columns if name not in PRODUCT_COLUMNS),
    )


def get_latest_products(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return one row per SKU, taking ``columns`` from the row with the highest id."""
    latest = max_by(struct(*columns), "id").alias("product")
    return (
        catalog.where(col("sku").isNotNull())
        .groupBy("sku")
        .agg(latest)
        .select("sku", "product.*")
    )
