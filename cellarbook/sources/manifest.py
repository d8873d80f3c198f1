"""Read the manifest, a small JSON file with a fixed name that records the current location of a store's tables.

::

    {"version": 2, "tables": {"market_data": {"format": "csv", "folders": ["0000000002-1f0c9a7e/market_data"],
                                              "schema": {...}}}}

Paths in ``folders`` are relative to the manifest. The schema uses Spark's JSON format.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellarbook.errors import InputError
from cellarbook.sources.formats import read_files
from cellarbook.sources.location import Location

MANIFEST = "manifest.json"


def get_published_tables(root: Location) -> dict[str, dict[str, Any]]:
    """Return the manifest entries keyed by table name, or an empty dict if nothing has been published."""
    manifest = root / MANIFEST
    return json.loads(manifest.read_text())["tables"] if manifest.exists() else {}


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table snapshot using only the paths, format and schema in the manifest. Later runs do not affect it."""
    location = Location(spark, root)
    entry = get_published_tables(location).get(table)
    if entry is None:
        raise InputError(f"No table {table} is published in {root}")
    paths = [location / path for path in entry["folders"]]
    for path in paths:
        if not path.exists():
            raise InputError(f"The folder {path.uri} of the table {table} is missing")
    return read_files(
        spark,
        [path.uri for path in paths],
        entry["format"],
        StructType.fromJson(entry["schema"]),
    )
