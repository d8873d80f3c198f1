"""Read the archive, a directory that stores each raw input as a Parquet table with its arrival time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellarbook.errors import InputError
from cellarbook.sources.location import Location

FILES_SCHEMA = "file_name string, content string, received_at timestamp_ntz"
MESSAGES_SCHEMA = "trace_id string, ts timestamp_ntz, message_type string, details string, received_at timestamp_ntz"
PRICES_SCHEMA = "quote_id string, ts timestamp_ntz, price_usd double, file_name string, received_at timestamp_ntz"
LATE_PRICES_SCHEMA = "quote_id string, ts string, price_usd double, venue string, file_name string, received_at timestamp_ntz"
PRODUCT_SCHEMA = """
    id bigint,
    code string,
    product_category struct<id: bigint, name: string>,
    region struct<id: bigint, name: string, country: struct<id: bigint, name: string>>,
    sub_varietal struct<id: bigint, name: string>,
    brand struct<id: bigint, name: string>,
    attribute_json struct<
        abv: double, bottle_ml: double, year: bigint, age: bigint,
        grape_variety: string, grain_variety: string, blend: string, barrel_type: string>
"""
WATCH_LIST_SCHEMA = "sku string, list_position bigint"


def rename_ts_column(df: DataFrame) -> DataFrame:
    """Rename the feeds' event time column ``ts`` to ``timestamp``, the name used in this library."""
    return df.withColumnRenamed("ts", "timestamp")


@dataclass(frozen=True)
class Archive:
    """Reader for the tables at ``<folder>/<name>.parquet``, using explicit schemas."""

    spark: SparkSession
    folder: str

    @property
    def log_files(self) -> DataFrame:
        """Gateway log files, one row per file with its full text."""
        return self._read("log_files", FILES_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        """Log messages delivered by a gateway that sends pre-parsed fields."""
        return self._read("log_messages", MESSAGES_SCHEMA)

    @property
    def market_prices(self) -> DataFrame:
        """Rows from the daily price files."""
        return self._read("market_prices", PRICES_SCHEMA)

    @property
    def late_prices(self) -> DataFrame:
        """Rows from the catch-up price files, with timestamps stored as strings."""
        return self._read("late_prices", LATE_PRICES_SCHEMA)

    @property
    def products(self) -> DataFrame:
        """The nested product catalog."""
        return self._read("products", PRODUCT_SCHEMA)

    @property
    def catalog_files(self) -> DataFrame:
        """Product catalog updates, as raw JSON text."""
        return self._read("catalog_files", FILES_SCHEMA)

    @property
    def watch_list(self) -> DataFrame:
        """The SKUs in the inventory report, with their list positions."""
        return self._read("watch_list", WATCH_LIST_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        table_path = Location(self.spark, f"{self.folder}/{name}.parquet")
        if not table_path.exists():
            raise InputError(f"The archive {self.folder} has no table {name}")
        return rename_ts_column(self.spark.read.schema(schema).parquet(table_path.uri))
