"""Read and parse catalog files, which are JSON arrays of nested products.

Parsing uses ``from_json`` instead of the variant type. Spark decodes variant text with the JVM's default
charset, which corrupts accented characters on machines without a UTF-8 locale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    when,
)
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType, StructType

from cellarbook.catalog.products import PRODUCT_COLUMNS, flatten_products
from cellarbook.errors import InputError
from cellarbook.operators.columns import with_column_once
from cellarbook.operators.nested import replace_leaf_types
from cellarbook.sources.archive import PRODUCT_SCHEMA
from cellarbook.sources.text_files import read_text_files

CATALOG_FILE_PATTERN = r"skus(?:_[0-9]+)?\.json"
INVALID_FILES_TABLE = "invalid_catalog_files"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_nested_catalog(
    spark: SparkSession, folder: str, *, all_attributes: bool = False
) -> DataFrame:
    """Read nested products from ``skus.json``, or from the ``skus_<number>.json`` files of a large catalog.

    With ``all_attributes``, infer the schema from the files instead of using the declared schema.
    Raises :class:`InputError` if the catalog is missing or malformed.
    """
    observation = Observation()

    def parse_and_observe(raw_files: DataFrame) -> DataFrame:
        malformed = F.min(when(col("products").isNull(), col("file_name"))).alias(
            "malformed"
        )
        return (
            parse_files(raw_files)
            .drop("content")
            .observe(observation, count("*").alias("count"), malformed)
        )

    files = read_text_files(spark, folder, CATALOG_FILE_PATTERN, parse_and_observe)
    metrics = observation.get
    if not metrics["count"]:
        raise InputError(f"The folder {folder} holds no skus.json")
    if metrics["malformed"] is not None:
        raise InputError(
            f"The catalog {metrics['malformed']} is not a JSON array of objects"
        )
    products = files.select(explode("products").alias("product"))
    schema = (
        _infer_schema(spark, folder)
        if all_attributes
        else StructType.fromDDL(PRODUCT_SCHEMA)
    )
    return products.select(_typed(col("product"), schema).alias("product")).select(
        "product.*"
    )


def read_catalog(
    spark: SparkSession, folder: str, *, all_attributes: bool = False
) -> DataFrame:
    """Read a catalog folder into the flattened product table."""
    return flatten_products(
        read_nested_catalog(spark, folder, all_attributes=all_attributes)
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add an ``is_valid`` column indicating whether ``content`` is exactly one JSON array of objects."""
    # The parser stops after the first complete value, so append a sentinel to verify that it read all the content.
    with_sentinel = concat(lit("["), "content", lit(', [{"end_of_file": true}]]'))
    structure = from_json(
        with_sentinel,
        "array<array<struct<end_of_file: boolean>>>",
        _STRICT_JSON_OPTIONS,
    )
    reached_eof = get(get("outline", 1), 0)["end_of_file"]
    all_objects = forall(get("outline", 0), lambda element: element.isNotNull())
    return (
        files.withColumn("outline", structure)
        .withColumn("is_valid", reached_eof & all_objects)
        .drop("outline")
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``products``, an array with one JSON string per product, or null if ``content`` fails validation."""
    products = when(col("is_valid"), from_json("content", "array<string>"))
    return with_column_once(validate_files(files), "products", products).drop(
        "is_valid"
    )


def get_invalid_files(parsed_files: DataFrame) -> DataFrame:
    """Return ``file_name, content`` for invalid files. A partially readable file is rejected in full."""
    return parsed_files.where(col("products").isNull()).select("file_name", "content")


def extract_products(parsed_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one flattened row per product in valid files, prefixed by ``file_name``, ``position`` and ``extra_columns``.

    A type mismatch nulls only the affected field. Unknown keys are ignored.
    """
    exploded = parsed_files.select(
        "file_name",
        *extra_columns,
        posexplode_outer("products").alias("index", "product"),
    )
    typed = exploded.where(col("index").isNotNull()).withColumns(
        {
            "position": col("index") + 1,
            "product": _typed(col("product"), StructType.fromDDL(PRODUCT_SCHEMA)),
        }
    )
    metadata_columns = ["file_name", "position", *extra_columns]
    return flatten_products(typed.select(*metadata_columns, "product.*")).select(
        *metadata_columns, *PRODUCT_COLUMNS
    )


def _typed(product_json: Column, schema: StructType) -> Column:
    """Parse one product. Numbers are read as strings first, so ``2001``, ``2001.0`` and ``"2001"`` are equivalent."""
    string_schema = replace_leaf_types(
        schema, {LongType(): StringType(), DoubleType(): StringType()}
    )
    decimal_schema = replace_leaf_types(schema, {LongType(): DecimalType(19, 0)})
    return (
        from_json(product_json, string_schema).try_cast(decimal_schema).try_cast(schema)
    )


def _infer_schema(spark: SparkSession, folder: str) -> StructType:
    return spark.read.json(
        folder, multiLine=True, pathGlobFilter="{skus.json,skus_[0-9]*.json}"
    ).schema
