"""Union DataFrames and aggregate partial results into one row per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

Aggregates = Mapping[str, Callable[[str], Column]]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by(
    df: DataFrame, keys: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Group by ``keys`` and apply each column's aggregate function, preserving the column names."""
    return df.groupBy(*keys).agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
    )
