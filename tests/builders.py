"""Builders for small test DataFrames. Timestamps are given as ISO 8601 strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampNTZType

from cellarbook.sources.archive import (
    FILES_SCHEMA,
    MESSAGES_SCHEMA,
    PRICES_SCHEMA,
    rename_ts_column,
)

DEFAULT_RECEIVED_AT = "2024-01-01"


def at(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [
        {
            field.name: (
                at(value)
                if field.dataType == TimestampNTZType() and isinstance(value, str)
                else value
            )
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def messages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build messages from ``(trace, timestamp, type, details[, received_at])``. Arrival defaults to the timestamp."""
    return rename_ts_column(
        table(
            spark,
            MESSAGES_SCHEMA,
            [(*row, row[1] or DEFAULT_RECEIVED_AT)[:5] for row in rows],
        )
    )


def make_trade_messages(
    trace_id: str, timestamp: str | None, order: str, amount: str = "1"
) -> list[tuple]:
    """Return the ORDER and TRANSACTION message rows for a confirmed order."""
    return [
        (trace_id, timestamp, "ORDER", order),
        (trace_id, timestamp, "TRANSACTION", amount),
    ]


def prices(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build prices from ``(quote_id, timestamp, price[, received_at])``. Arrival defaults to the timestamp."""
    full_rows = [
        (*row[:3], "market_prices_1.parquet", (*row, row[1] or DEFAULT_RECEIVED_AT)[3])
        for row in rows
    ]
    return rename_ts_column(table(spark, PRICES_SCHEMA, full_rows))


def files(
    spark: SparkSession,
    contents: Mapping[str, str],
    received_at: str = DEFAULT_RECEIVED_AT,
) -> DataFrame:
    return table(
        spark,
        FILES_SCHEMA,
        [(name, content, received_at) for name, content in contents.items()],
    )


def write_folder(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def read_part_files(folders: Iterable[str]) -> list[str]:
    """Return the contents of the part files in local ``folders``, sorted by file name within each folder."""
    paths = (
        path
        for folder in folders
        for path in sorted(Path(folder.removeprefix("file:")).glob("part-*"))
    )
    return [path.read_bytes().decode() for path in paths]
