"""Streaming file sources for the live feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.session import read_with_defaults
from cellarbook.sources.archive import MESSAGES_SCHEMA, PRICES_SCHEMA, rename_ts_column
from cellarbook.sources.text_files import (
    BINARY_FILE_SCHEMA,
    SMALL_FILE_SETTINGS,
    filter_files_by_name,
)


def read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream gateway messages from the Parquet files under ``folder``."""
    return _read_parquet_stream(spark, folder, MESSAGES_SCHEMA)


def read_price_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream price rows from the Parquet files under ``folder``."""
    return _read_parquet_stream(spark, folder, PRICES_SCHEMA)


def read_file_stream(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Stream matching files in ``folder`` as ``file_name`` and binary ``content``, with many small files per task."""

    def read_stream(session: SparkSession) -> DataFrame:
        scan = (
            session.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(folder)
        )
        return filter_files_by_name(scan, name_pattern)

    # By default Spark lists a batch's files with one task per file, which takes far longer than reading them.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    return read_with_defaults(spark, SMALL_FILE_SETTINGS | listing_conf, read_stream)


def _read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return rename_ts_column(
        spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)
    )
