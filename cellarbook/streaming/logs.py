"""Parse rotated log files continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    substr,
    when,
)

from cellarbook.errors import InputError
from cellarbook.logs import entries
from cellarbook.logs.files import (
    FILE_SORT_COLUMNS,
    LOG_FILE_PATTERN,
    normalize_file_texts,
    filter_log_files,
)
from cellarbook.logs.parsing import REJECTED_ENTRIES
from cellarbook.session import materialize_with_metrics
from cellarbook.sources.location import Location
from cellarbook.sources.store import Transaction
from cellarbook.sources.text_files import decode_files, with_empty_files
from cellarbook.streaming.feeds import read_file_stream
from cellarbook.streaming.job import StreamJob

RECORDS = "log_records"
OPEN_ENTRY = "open_entry"


class LogRecords(StreamJob):
    """Append each entry as a record once the next one has started, and quarantine incomplete entries.

    The only state is the last entry, which may continue in the next file and is prepended to the next
    batch. Files must arrive in order; for out-of-order files, use
    :func:`cellarbook.logs.ingest.load_log_files`.
    """

    def stream(self) -> DataFrame:
        return read_file_stream(self.spark, self.inbox, LOG_FILE_PATTERN)

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        split_files = entries.split_files(
            normalize_file_texts(self._whole_batch(transaction, batch))
        )
        boundaries = entries.select_file_boundaries(split_files)
        fragments, last_offsets = materialize_with_metrics(
            entries.build_boundary_fragments(
                boundaries.unionByName(transaction.read(OPEN_ENTRY, like=boundaries))
            ),
            entry=F.max("start.offset"),
            line=F.max("line"),
            fragment=F.max("offset"),
        )
        transaction.replace(
            OPEN_ENTRY, _get_open_entry_fragments(fragments, last_offsets)
        )
        closed_entries = entries.assemble_boundary_entries(
            fragments.where(col("offset") < last_offsets["entry"])
        )
        self._emit(
            transaction,
            entries.extract_inner_entries(split_files).unionByName(closed_entries),
        )

    def finish(self) -> None:
        boundaries = self.store.read(OPEN_ENTRY)
        with self.store.transaction() as transaction:
            transaction.replace(OPEN_ENTRY, boundaries.limit(0))
            self._emit(
                transaction,
                entries.assemble_boundary_entries(
                    entries.build_boundary_fragments(boundaries)
                ),
            )

    def result(self) -> DataFrame:
        return self.store.read(RECORDS)

    @staticmethod
    def _emit(transaction: Transaction, raw_entries: DataFrame) -> None:
        cleaned = entries.clean_entries(raw_entries)
        transaction.append(RECORDS, entries.records(cleaned))
        transaction.append(REJECTED_ENTRIES, entries.get_rejected_entries(cleaned))

    def _whole_batch(self, transaction: Transaction, batch: DataFrame) -> DataFrame:
        """Decode a batch, validate file order, and add the empty files Spark skipped up to the batch's last file."""
        files, file_count = decode_files(batch)
        if not file_count:
            return files
        sort_key = struct(*FILE_SORT_COLUMNS)
        first_file, last_file = map(
            tuple,
            normalize_file_texts(files).agg(F.min(sort_key), F.max(sort_key)).first(),
        )
        last_processed = tuple(transaction.notes.get("last_file", (-1, "")))
        if first_file <= last_processed:
            raise InputError(
                f"The log file {first_file[1]} appeared after {last_processed[1]}"
            )
        transaction.notes["last_file"] = last_file

        def to_literal(key: tuple[int, str]) -> Column:
            return struct(
                lit(key[0]).cast("long").alias("file_no"),
                lit(key[1]).alias("file_name"),
            )

        listing = filter_log_files(Location(self.spark, self.inbox).listing())
        batch_listing = listing.where(
            (sort_key > to_literal(last_processed))
            & (sort_key <= to_literal(last_file))
        )
        return with_empty_files(files, file_count, batch_listing)


def _get_open_entry_fragments(
    fragments: DataFrame, last_offsets: dict[str, int | None]
) -> DataFrame:
    """Return the last entry as one ``head`` fragment per file, from which its text can be reassembled.

    If the log has no entry yet, only the prefix of the last line and the final fragment are needed.
    """
    offset, text = col("offset"), col("text")
    start = (
        last_offsets["line"] if last_offsets["entry"] is None else last_offsets["entry"]
    )
    is_needed = (
        col("start").isNotNull()
        | (offset - start < entries.MAX_ENTRY_PREFIX_LENGTH)
        | (offset == last_offsets["fragment"])
    )
    # Strip the leading newline, which is restored when the fragments are reassembled.
    fragment = struct(
        offset,
        when(offset == start, substr(text, lit(2))).otherwise(text).alias("text"),
    )
    heads = (
        fragments.where((offset >= start) & is_needed)
        .groupBy(*FILE_SORT_COLUMNS)
        .agg(
            bool_or((offset == last_offsets["fragment"]) & text.endswith("\n")).alias(
                "ends_line"
            ),
            array_join(sort_array(collect_list(fragment))["text"], "").alias("head"),
        )
    )
    return heads.where(col("head") != "").withColumn("tail", lit(None).cast("string"))
