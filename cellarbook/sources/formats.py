"""File formats for result tables, with read and write options chosen so that values round-trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PARQUET, CSV, TEXT = "parquet", "csv", "text"

# RFC 4180 quoting with a header. Nulls and empty strings are both written as empty fields and read back as null.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Set on the writer only. Spark's default parser also reads this timestamp format, and is faster.
_CSV_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Multiline CSV files are not splittable, so cap the rows per file.
_MAX_CSV_ROWS_PER_FILE = 1_000_000

_WRITE_OPTIONS = {
    PARQUET: {},
    CSV: {
        **_CSV_OPTIONS,
        "timestampNTZFormat": _CSV_TIME,
        "maxRecordsPerFile": str(_MAX_CSV_ROWS_PER_FILE),
    },
    TEXT: {"lineSep": "\n"},
}
_READ_OPTIONS = {
    PARQUET: {},
    CSV: {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    },
    TEXT: {"lineSep": "\n"},
}


def write_files(
    df: DataFrame, output_dir: str, file_format: str, partition_by: str | None = None
) -> None:
    """Write ``df`` to a new directory. Sort order is preserved across the numbered part files."""
    df.write.save(
        output_dir,
        file_format,
        "errorifexists",
        partition_by,
        **_WRITE_OPTIONS[file_format],
    )


def read_files(
    spark: SparkSession,
    folders: Sequence[str],
    file_format: str,
    schema: StructType | str,
) -> DataFrame:
    """Read the output of :func:`write_files` with an explicit schema."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(
        list(folders), file_format, schema, **_READ_OPTIONS[file_format]
    )
