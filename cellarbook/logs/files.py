"""Read rotated log files and define how they are concatenated.

Rotation may split a log anywhere, even mid-word. A file therefore continues the last line of the preceding
text, unless that text is empty or ends in a line feed. In that case an extra line feed is inserted before the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, when

from cellarbook.functions.text import normalize_line_endings
from cellarbook.operators.series import Series, running_max
from cellarbook.sources.text_files import matches_file_name, read_text_files

LOG_FILE_PATTERN = r"log_([0-9]{1,18})\.txt"
# Sort by number, then by name: log_2 comes before log_10, and log_02 before log_2.
FILE_SORT_COLUMNS = ("file_no", "file_name")


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``log_<number>.txt`` files as UTF-8 into ``file_name, content`` rows."""
    return read_text_files(spark, folder, LOG_FILE_PATTERN)


def filter_log_files(files: DataFrame) -> DataFrame:
    """Keep the files whose names match the log file pattern, and add their ``file_no``."""
    file_no = regexp_extract("file_name", LOG_FILE_PATTERN, 1).try_cast("long")
    return files.where(matches_file_name(LOG_FILE_PATTERN)).withColumn(
        "file_no", file_no
    )


def normalize_file_texts(files: DataFrame) -> DataFrame:
    """Return ``file_no, file_name, text`` for each log file, with line endings normalized to LF."""
    return filter_log_files(files).select(
        *FILE_SORT_COLUMNS, normalize_line_endings(col("content")).alias("text")
    )


def ends_line(text: Column) -> Column:
    """Return whether a file ends in a line feed. Empty files yield null so they do not affect concatenation."""
    return when(text != "", text.endswith("\n"))


def order_file_summaries(summaries: DataFrame) -> Series:
    """Order the small per-file summary rows and derive ``starts_line`` from the preceding files' ``ends_line``."""
    file_ending = when(
        col("ends_line").isNotNull(), struct(*FILE_SORT_COLUMNS, "ends_line")
    )
    return (
        Series.of(summaries, [], FILE_SORT_COLUMNS)
        .running(starts_line=running_max(file_ending, exclusive=True))
        .with_columns(starts_line=coalesce("starts_line.ends_line", lit(True)))
    )
