"""Log stage of a batch run: read the files once, save the merged log, and parse or reject every entry."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if

from cellarbook.logs import entries
from cellarbook.logs.files import LOG_FILE_PATTERN, normalize_file_texts
from cellarbook.logs.lines import save_merged_log, with_boundary_lines
from cellarbook.session import materialize, observe_metrics, run_concurrently
from cellarbook.sources.store import Transaction
from cellarbook.sources.text_files import read_text_files

logger = logging.getLogger(__name__)

REJECTED_ENTRIES = "rejected_log_entries"


@dataclass(frozen=True)
class ParsedLog:
    """A log's typed records and raw entries, with the metrics observed while its tables are written."""

    records: DataFrame
    raw_entries: DataFrame
    _transaction: Transaction
    _files: Observation
    _entries: Observation

    def report(self) -> dict[str, int]:
        """Wait for pending writes, log a summary, and return the ``log_files``, ``entries`` and ``records`` counts."""
        self._transaction.wait()
        entry_count = self._entries.get["count"]
        rejected_count = self._entries.get["skipped"]
        logger.info(
            "The log has %d entries; %d are incomplete and listed in %s",
            entry_count,
            rejected_count,
            REJECTED_ENTRIES,
        )
        return {
            "log_files": self._files.get["count"],
            "entries": entry_count,
            "records": entry_count - rejected_count,
        }


def read_split_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read a log folder into the run's single materialized copy, split at entry starts and with boundary line columns.

    The copy is columnar, so steps that need only the file boundaries benefit from column pruning.
    """

    def normalize_and_split(files: DataFrame) -> DataFrame:
        return entries.split_files(
            with_boundary_lines(normalize_file_texts(files))
        ).drop("text")

    split_df = read_text_files(spark, folder, LOG_FILE_PATTERN, normalize_and_split)
    return split_df.withColumn("text", concat_ws("\n", "head", "inner", "tail"))


def extract_clean_entries(log: DataFrame) -> DataFrame:
    """Return reusable cleaned entries from :func:`read_split_log` output. Only boundary entries are materialized."""
    return entries.clean_entries(
        _extract_raw_entries(log, entries.select_file_boundaries(log))
    )


def _extract_raw_entries(log: DataFrame, boundaries: DataFrame) -> DataFrame:
    return entries.extract_inner_entries(log).unionByName(
        materialize(
            entries.assemble_boundary_entries(
                entries.build_boundary_fragments(boundaries)
            )
        )
    )


def parse_log(log: DataFrame, transaction: Transaction) -> ParsedLog:
    """Parse the output of :func:`read_split_log`, writing the merged log and rejected entries in ``transaction``."""
    boundaries, file_observation = observe_metrics(entries.select_file_boundaries(log))
    raw_df, _ = run_concurrently(
        log.sparkSession,
        lambda: _extract_raw_entries(log, boundaries),
        lambda: save_merged_log(transaction, log),
    )
    cleaned_df = entries.clean_entries(raw_df)
    observed_df, entry_observation = observe_metrics(
        cleaned_df, skipped=count_if(~entries.is_complete())
    )
    transaction.replace(REJECTED_ENTRIES, entries.get_rejected_entries(observed_df))
    return ParsedLog(
        entries.records(cleaned_df),
        raw_df,
        transaction,
        file_observation,
        entry_observation,
    )
