"""Profile the JSON paths in catalog deliveries to discover their flattened schema."""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    concat_ws,
    count,
    inline_outer,
    pandas_udf,
    when,
)

from cellarbook.operators.nested import PATH_SEPARATOR

# Maps the Python type of a leaf value to its JSON type name.
JSON_TYPES = {
    list: "array",
    bool: "boolean",
    type(None): "null",
    float: "number",
    str: "string",
}


def profile_json_paths(validated: DataFrame) -> DataFrame:
    """Return the counts, JSON types and first-seen timestamp of each flattened path in the valid files."""
    paths = validated.select(
        "received_at",
        inline_outer(_count_leaves_by_path(when(col("is_valid"), col("content")))),
    )
    observed_types = (
        when(bool_or(array_contains("json_types", name)), name)
        for name in JSON_TYPES.values()
    )
    return (
        paths.where(col("path").isNotNull())
        .groupBy("path")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_null").alias("n_null"),
            concat_ws(",", *observed_types).alias("json_types"),
            count("*").alias("n_files"),
            F.min("received_at").alias("first_received"),
        )
    )


def _count_leaves_by_path(content: Column) -> Column:
    """Count a file's leaf values by path. Arrays are treated as leaves and are not traversed.

    This uses a pandas UDF because no built-in Spark expression can traverse arbitrarily nested objects.
    """

    def count_leaves(json_text: str) -> list[dict]:
        types_by_path = defaultdict(list)
        stack = [("", product) for product in json.loads(json_text, parse_int=float)]
        while stack:
            prefix, fields = stack.pop()
            for key, value in fields.items():
                if isinstance(value, dict):
                    stack.append((prefix + key + PATH_SEPARATOR, value))
                else:
                    types_by_path[prefix + key].append(JSON_TYPES[type(value)])
        return [
            {
                "path": path,
                "n_values": len(types),
                "n_null": types.count("null"),
                "json_types": list(set(types)),
            }
            for path, types in types_by_path.items()
        ]

    @pandas_udf(
        "array<struct<path: string, n_values: bigint, n_null: bigint, json_types: array<string>>>"
    )
    def count_leaves_udf(contents: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [] if json_text is None else count_leaves(json_text)
                for json_text in contents
            ],
            dtype=object,
        )

    return count_leaves_udf(content)
