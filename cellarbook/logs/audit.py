"""Data quality checks for log files and line parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    nullif,
    sha2,
    struct,
    when,
)

from cellarbook.functions.text import (
    regexp_extract_or_null,
    count_line_feeds,
    normalize_line_endings,
)
from cellarbook.logs.entries import LOG_TIME_PATTERN, starts_entry
from cellarbook.logs.files import FILE_SORT_COLUMNS, ends_line, filter_log_files
from cellarbook.operators.joins import splittable_join
from cellarbook.operators.series import Series, running_max, running_min

# Lenient entry header pattern: accepts any entry type, and leading spaces, tabs or a byte order mark.
ENTRY_LIKE_PATTERN = rf"\A[ \t\uFEFF]*+{LOG_TIME_PATTERN} \| ([A-Z_]++) \|"


def audit_files(files: DataFrame) -> DataFrame:
    """Report each log file's size and whether it ends mid-line, follows a sequence gap, is a duplicate or arrived late.

    Contents are compared by their SHA-256 digests, so no text is shuffled.
    """
    content = col("content")
    text = normalize_line_endings(content)
    summaries = filter_log_files(files).select(
        *FILE_SORT_COLUMNS,
        "received_at",
        length(content).cast("long").alias("n_chars"),
        count_line_feeds(text).alias("n_line_breaks"),
        coalesce(~ends_line(text), lit(False)).alias("ends_mid_line"),
        sha2(content, 256).alias("digest"),
    )
    series = Series.of(summaries, [], FILE_SORT_COLUMNS)
    originals = (
        series.rows.where(col("n_chars") > 0)
        .groupBy("digest")
        .agg(
            F.min(struct(*FILE_SORT_COLUMNS))["file_name"].alias("original"),
            count("*").alias("n_files"),
        )
        .where(col("n_files") > 1)
    )
    ordered = series.running(
        previous_no=running_max("file_no", exclusive=True),
        first_arrival=running_min("received_at", backward=True),
    )
    return splittable_join(ordered.rows, originals, ["digest"], "left").select(
        "file_name",
        "file_no",
        "n_chars",
        "n_line_breaks",
        "ends_mid_line",
        greatest(col("file_no") - col("previous_no") - 1, lit(0)).alias(
            "missing_before"
        ),
        nullif("original", "file_name").alias("copy_of"),
        (col("first_arrival") < col("received_at")).alias("arrived_late"),
    )


def find_malformed_entry_starts(lines: DataFrame) -> DataFrame:
    """Return lines that resemble entry headers but are parsed as continuation lines, each with its parent entry."""
    line = col("line")
    candidates = lines.select(
        "line_no",
        regexp_extract_or_null(line, ENTRY_LIKE_PATTERN).alias("line_type"),
        starts_entry(line).alias("starts_entry"),
    ).where(col("line_type").isNotNull())
    return (
        Series.of(candidates, [], ["line_no"])
        .running(
            host=running_max(when(col("starts_entry"), struct("line_no", "line_type")))
        )
        .rows.where(~col("starts_entry"))
        .select(
            "line_no",
            "line_type",
            col("host.line_no").alias("host_line_no"),
            col("host.line_type").alias("host_type"),
        )
    )
