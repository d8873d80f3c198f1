"""Read a directory of Parquet price files, handling schema drift in columns and timestamp types."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import StructType

from cellarbook.errors import InputError
from cellarbook.session import materialize_with_metrics
from cellarbook.sources import executor_io
from cellarbook.sources.archive import rename_ts_column
from cellarbook.sources.location import Location
from cellarbook.sources.text_files import list_folder

logger = logging.getLogger(__name__)

PRICE_FILE_NAME = r"market_prices_.*\.parquet"
REQUIRED_COLUMNS = ("quote_id", "timestamp", "price_usd")
ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class PriceFiles:
    """One DataFrame per distinct schema in a price directory, plus a DataFrame of file names.

    ``n_files`` is the number of non-empty files and ``n_rows`` the total row count, both from the Parquet footers.
    """

    tables: list[DataFrame]
    names: DataFrame
    n_files: int
    n_rows: int


def read_price_files(
    spark: SparkSession, input_dir: str, excluded_df: DataFrame | None = None
) -> PriceFiles:
    """Read every ``market_prices_*.parquet`` file in ``input_dir`` whose ``file_name`` is not in ``excluded_df``.

    Spark cannot merge schemas with conflicting column types, so executors read the footers first and then the row
    groups for each schema. Only the distinct schemas are collected to the driver. Raises :class:`InputError` if the
    directory is missing, contains no price files or contains an unreadable one.
    """
    names_df = list_folder(spark, input_dir, PRICE_FILE_NAME)
    uri = Location(spark, input_dir).uri
    if names_df.isEmpty():
        raise InputError(
            f"The folder {input_dir} holds no market_prices_*.parquet files"
        )
    if excluded_df is not None:
        names_df = names_df.join(excluded_df, "file_name", "left_anti")
    is_file_level = col("row_group").isNull()
    footers_df, metrics = materialize_with_metrics(
        names_df.mapInArrow(executor_io.footer_reader(uri), executor_io.FOOTER_SCHEMA),
        schemas=collect_set("schema"),
        failure=F.min(concat("file_name", lit(" is unreadable: "), "error")),
        files=count_if(is_file_level & (col("n_rows") > 0)),
        n_rows=coalesce(F.sum(when(is_file_level, col("n_rows"))), lit(0)),
    )
    if metrics["failure"] is not None:
        raise InputError(f"The price file {metrics['failure']}")
    logger.info(
        "Found %d rows in %d price files in %s",
        metrics["n_rows"],
        metrics["files"],
        input_dir,
    )

    row_groups_df = footers_df.where(~is_file_level)
    dfs = []
    if metrics["n_rows"] > ROWS_PER_TASK:
        n_partitions = max(
            metrics["n_rows"] // ROWS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        row_groups_df = row_groups_df.repartition(n_partitions)
    for schema_json in sorted(metrics["schemas"], key=lambda s: (len(s), s)):
        schema = StructType.fromJson(json.loads(schema_json)).add("file_name", "string")
        reader = executor_io.row_group_reader(uri, schema)
        dfs.append(
            rename_ts_column(
                row_groups_df.where(col("schema") == schema_json).mapInArrow(
                    reader, schema
                )
            )
        )

    missing_cols = set(REQUIRED_COLUMNS).difference(*(df.columns for df in dfs))
    if dfs and missing_cols:
        raise InputError(
            f"No price file in {input_dir} has the columns {sorted(missing_cols)}"
        )
    return PriceFiles(
        dfs,
        footers_df.where(is_file_level).select("file_name"),
        metrics["files"],
        metrics["n_rows"],
    )
