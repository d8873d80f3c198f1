"""Flatten nested structs and replace their field types."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

PATH_SEPARATOR = "_"


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier. It may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the column with this exact name, treating dots and backticks literally."""
    return col(quoted(name))


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs into one column per leaf field, named by its path: ``brand.id`` becomes ``brand_id``.

    Arrays are treated as leaves. A null struct produces null in all its columns.
    """
    paths = _leaf_paths(df.schema)
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(PATH_SEPARATOR.join(path))}"
            for path in paths
        )
    )


def replace_leaf_types(
    schema: DataType, replacements: Mapping[DataType, DataType]
) -> DataType:
    """Return the nested ``schema`` with its leaf types substituted according to ``replacements``."""
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(
                    field.name, replace_leaf_types(field.dataType, replacements)
                )
                for field in schema
            ]
        )
    return replacements.get(schema, schema)


def _leaf_paths(
    data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_paths(field.dataType, (*path, field.name))
    else:
        yield path
