"""Backfill a streaming job by replaying archived input into its inbox in chunks.

The query is stopped after each delivery and resumed from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cellarbook.logs.files import filter_log_files
from cellarbook.sources.replay import (
    DEFAULT_DELIVERIES,
    restore_text_files,
    split_deliveries,
)
from cellarbook.streaming.job import StreamJob


def backfill(
    job: StreamJob,
    feeds: Mapping[str, DataFrame],
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay archived tables in arrival order and return the job's result. ``feeds`` maps input folders to tables."""
    for index, tables in enumerate(
        split_deliveries(list(feeds.values()), num_deliveries)
    ):
        for folder, df in zip(feeds, tables):
            df.withColumnRenamed("timestamp", "ts").write.parquet(
                f"{folder}/backfill-{index}"
            )
        job.catch_up()
    job.finish()
    return job.result()


def backfill_log(
    job: StreamJob, files: DataFrame, num_deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay archived log files in log order and return the job's result."""
    for (log_files,) in split_deliveries(
        [filter_log_files(files)], num_deliveries, by="file_no"
    ):
        restore_text_files(log_files, job.inbox)
        job.catch_up()
    job.finish()
    return job.result()
