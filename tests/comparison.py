"""Compare tables regardless of row order, with a tolerance for floating-point columns."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def open_archive(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the archive."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for table_path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def to_sorted_rows(table: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first and then by float columns."""
    rows = [
        tuple(row)
        for row in (table.collect() if isinstance(table, DataFrame) else table)
    ]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for index, value in enumerate(row) if index not in float_indices
        ]
        return exact_values, [
            "" if row[index] is None else f"{row[index] + 0.0:.6e}"
            for index in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Check column names, column types and rows against a DuckDB query over the archive in ``folder``."""
    with open_archive(folder) as connection:
        expected = connection.sql(sql)
        assert actual.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(actual, expected.fetchall())


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
