"""Read a folder of text files as one row per file."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_valid_utf8, lit, substring_index, when

from cellarbook.errors import InputError
from cellarbook.session import (
    materialize,
    materialize_as_parquet,
    observe_metrics,
    temporary_defaults,
)
from cellarbook.sources import executor_io
from cellarbook.sources.location import NAMES_PER_TASK, Location

logger = logging.getLogger(__name__)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default Spark assigns only a few dozen files to each task, regardless of how small they are.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}
MAX_REPORTED_NAMES = 100

Transform = Callable[[DataFrame], DataFrame]


def _identity(files: DataFrame) -> DataFrame:
    return files


def list_folder(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Return the ``file_name`` of each entry in ``folder`` that fully matches the regex, and log ignored names."""
    return _list_matching_names(spark, folder, name_pattern)[0]


def _list_matching_names(
    spark: SparkSession, folder: str, name_pattern: str
) -> tuple[DataFrame, int]:
    """Return the matching names for :func:`list_folder` and the total number of entries in the folder."""
    location = Location(spark, folder)
    if not location.is_folder():
        raise InputError(f"The folder {folder} does not exist")
    listing, total_count = location.counted_listing()
    if not listing.where(col("file_name").contains("=")).isEmpty() and (
        nested_path := location.first_match("*=*/*")
    ):
        name = nested_path.partition("/")[0]
        raise InputError(
            f"Move {name} out of {folder}: Spark takes it for a partition and skips the files beside it"
        )
    if ignored := sorted(
        name
        for (name,) in listing.where(~matches_file_name(name_pattern)).take(
            MAX_REPORTED_NAMES + 1
        )
    ):
        suffix = " and more" if len(ignored) > MAX_REPORTED_NAMES else ""
        logger.info(
            "Ignoring in %s: %s%s",
            folder,
            ", ".join(ignored[:MAX_REPORTED_NAMES]),
            suffix,
        )
    return listing.where(matches_file_name(name_pattern)), total_count


def read_text_files(
    spark: SparkSession,
    folder: str,
    name_pattern: str,
    transform: Transform = _identity,
) -> DataFrame:
    """Read matching files, including empty ones, as ``file_name, content`` rows and apply ``transform``.

    Each file is opened once and the result is materialized, so downstream steps never rescan many small files.
    ``transform`` must preserve one row per file, with its name. Invalid UTF-8 raises :class:`InputError`.
    """
    (listing, total_count), location = _list_matching_names(
        spark, folder, name_pattern
    ), Location(spark, folder)
    if total_count > NAMES_PER_TASK and location.is_local():
        # Read by name on the executors to avoid Spark's single-threaded lookup of every file before a scan.
        files = listing.mapInArrow(
            executor_io.file_reader(location.uri), executor_io.FILE_SCHEMA
        )
    else:
        scanned = filter_files_by_name(
            spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(folder),
            name_pattern,
        )
        files = scanned.unionByName(_find_empty_files(scanned, listing))
    with temporary_defaults(spark, SMALL_FILE_SETTINGS):
        return decode_files(files, lambda df: materialize_as_parquet(transform(df)))[0]


def matches_file_name(name_pattern: str, column: str = "file_name") -> Column:
    """Return a predicate that checks whether the file name fully matches the regex."""
    return col(column).rlike(rf"\A(?:{name_pattern})\z")


def filter_files_by_name(scan: DataFrame, name_pattern: str) -> DataFrame:
    """Select ``file_name`` and binary ``content`` for the matching files in a ``binaryFile`` scan or stream.

    The filter uses file metadata, so Spark pushes it down to the listing and never opens non-matching files.
    """
    matching = scan.where(matches_file_name(name_pattern, "_metadata.file_name"))
    return matching.select(
        substring_index("path", "/", -1).alias("file_name"), "content"
    )


def decode_files(
    files: DataFrame, materialize_fn: Transform = materialize
) -> tuple[DataFrame, int]:
    """Decode binary files and return the materialized text and file count. Invalid UTF-8 raises :class:`InputError`."""
    decoded, observation = observe_metrics(
        files.withColumn("content", col("content").cast("string")),
        invalid=F.min(when(~is_valid_utf8("content"), col("file_name"))),
    )
    materialized = materialize_fn(decoded)
    metrics = observation.get
    if metrics["invalid"] is not None:
        raise InputError(f"The file {metrics['invalid']} is not valid UTF-8")
    return materialized, metrics["count"]


def with_empty_files(
    files: DataFrame, scanned_count: int, listing: DataFrame
) -> DataFrame:
    """Add a row with empty content for each file in ``listing`` that the scan skipped."""
    if listing.offset(scanned_count).first() is None:
        return files
    return files.unionByName(materialize(_find_empty_files(files, listing)))


def _find_empty_files(scanned: DataFrame, listing: DataFrame) -> DataFrame:
    """Return listed files missing from the scan because Spark skips zero-byte files. No file content is read."""
    empty_content = lit("").cast(scanned.schema["content"].dataType).alias("content")
    return (
        listing.join(scanned, "file_name", "left_anti")
        .select("file_name", empty_content)
        .hint("rebalance")
    )
