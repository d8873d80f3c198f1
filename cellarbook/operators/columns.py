"""Avoid repeated evaluation of expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``expr`` only once even if it is later both filtered on and selected.

    Predicate pushdown inlines the whole expression into the filter, so Spark would evaluate it twice.
    Filters cannot be pushed below a generator, so exploding a single-element array prevents this.
    """
    return df.withColumn(name, explode(array(expr)))
