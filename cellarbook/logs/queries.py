"""Log processing jobs that run on an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.desk import Desk
from cellarbook.logs import audit, entries, ingest, lines
from cellarbook.logs.files import read_log_folder
from cellarbook.logs.parsing import REJECTED_ENTRIES, parse_log, read_split_log
from cellarbook.sources.replay import restore_text_files, split_deliveries
from cellarbook.sources.store import Store, save_table


def read_restored_log_files(archive: Desk) -> DataFrame:
    """Restore the archived log folder and read it as a production run would."""
    return read_log_folder(archive.spark, restore_text_files(archive.log_files))


def read_restored_split_log(archive: Desk) -> DataFrame:
    """Restore the archived log folder and read it as split files, ready for parsing."""
    return read_split_log(archive.spark, restore_text_files(archive.log_files))


def merged_log(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Merge the rotated files into numbered lines, reassembling split lines, and save them as text."""
    log = read_restored_split_log(Desk(spark, folder))
    with Store(spark, output).transaction() as transaction:
        lines.save_merged_log(transaction, log)
        return lines.explode_line_blocks(lines.number_blocks(log))


def log_records(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Parse typed records from log files whose entries span lines and files."""
    log = read_restored_split_log(Desk(spark, folder))
    with Store(spark, output).transaction() as transaction:
        parsed_log = parse_log(log, transaction)
        parsed_log.report()
    return parsed_log.records


def rejected_log_entries(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine incomplete entries, each with a preview and its source file name."""
    rejected_entries = entries.get_rejected_entries(
        entries.extract_log_entries(Desk(spark, folder).log_files)
    )
    return save_table(REJECTED_ENTRIES, rejected_entries, output)


def log_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the log folder for sequence gaps, truncated files, duplicates and late arrivals."""
    return audit.audit_files(Desk(spark, folder).log_files)


def swallowed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find errors, warnings and indented entries that parsing merges into another entry's details."""
    return audit.find_malformed_entry_starts(
        lines.explode_line_blocks(
            lines.build_line_blocks(Desk(spark, folder).log_files)
        )
    )


def incremental_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files in arrival order, rebuilding entries affected by late-arriving files."""
    store = Store(spark)
    for (files,) in split_deliveries([Desk(spark, folder).log_files]):
        ingest.load_log_files(store, files)
    return ingest.read_stored_records(store)
