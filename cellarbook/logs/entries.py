"""Reassemble log entries that span lines and files, and parse them into typed records.

An entry contained in a single file is extracted in the partition that reads the file, without a
shuffle. The rest of the file is its *head*, up to the first entry that starts after a line feed, and
its *tail*, from the last such entry onward. Only heads and tails are regrouped across files, into
*boundary entries*. Their start offsets are resolved before any text is aggregated, so no row is ever
longer than one file or one entry. Text before the log's first entry is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode_outer,
    get,
    greatest,
    left,
    lit,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    try_element_at,
    when,
)

from cellarbook.functions.text import strip
from cellarbook.functions.times import parse_time
from cellarbook.logs.files import (
    FILE_SORT_COLUMNS,
    order_file_summaries,
    ends_line,
    normalize_file_texts,
)
from cellarbook.operators.columns import with_column_once
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.series import Series, running_max, running_sum

# The log format: "<time> | <type> | <trace id> | <details>". Only these types start an entry.
MESSAGE_TYPES = ("ORDER", "RESULT", "TRANSACTION", "RESPONSE")
LOG_TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
ENTRY_START_PATTERN = rf"{LOG_TIME_PATTERN} \| (?:{'|'.join(MESSAGE_TYPES)}) \|"
FIELD_SEPARATOR = " | "
RECORD_COLUMNS = ("timestamp", "message_type", "trace_id", "details")
PREVIEW_LENGTH = 50
# Length of the longest entry prefix, including the leading line feed.
MAX_ENTRY_PREFIX_LENGTH = len("\n2024-01-01 00:00:00 |  |") + max(
    map(len, MESSAGE_TYPES)
)


def extract_log_entries(files: DataFrame) -> DataFrame:
    """Return each entry on one line as ``file_name, entry``, where ``file_name`` is the file it starts in."""
    return clean_entries(raw_entries(files))


def raw_entries(files: DataFrame) -> DataFrame:
    """Return each entry as ``file_name, entry``, preserving its line breaks."""
    split_df = split_files(normalize_file_texts(files))
    return extract_inner_entries(split_df).unionByName(
        assemble_boundary_entries(
            build_boundary_fragments(select_file_boundaries(split_df))
        )
    )


def split_files(texts: DataFrame) -> DataFrame:
    """Add each file's ``head``, its ``inner`` entries and its ``tail``. Without a tail, the head is the whole text."""
    text = col("text")
    num_pieces = size("_pieces")
    split_columns = {
        "ends_line": ends_line(text),
        "head": get("_pieces", 0),
        "inner": F.slice("_pieces", 2, greatest(num_pieces - 2, lit(0))),
        "tail": when(num_pieces > 1, element_at("_pieces", -1)),
    }
    return (
        texts.withColumn("_pieces", split(text, rf"\n(?={ENTRY_START_PATTERN})"))
        .withColumns(split_columns)
        .drop("_pieces")
    )


def extract_inner_entries(split_df: DataFrame) -> DataFrame:
    """Return the raw entries between each file's head and tail."""
    return split_df.select("file_name", explode_outer("inner").alias("entry")).where(
        col("entry").isNotNull()
    )


def select_file_boundaries(split_df: DataFrame) -> DataFrame:
    """Select the columns of :func:`split_files` needed to assemble boundary entries."""
    return split_df.select(*FILE_SORT_COLUMNS, "ends_line", "head", "tail")


def build_boundary_fragments(boundaries: DataFrame) -> DataFrame:
    """Split file boundaries into ordered fragments and assign each fragment to its entry.

    A fragment is a file's head (``part`` 0), its tail (1), or a last line that is too short to tell whether it starts
    an entry (2). If it starts a line, its ``text`` has a leading line feed. ``offset`` is its position in the
    concatenated text, and ``line`` is the offset of the latest fragment that starts a line. ``start`` identifies the
    entry's first fragment and its ``anchor``, the last file with a tail up to that point. ``start`` is null before
    the log's first entry.
    """
    text, offset = col("text"), col("offset")
    # Only fragments within a line's prefix share a window partition, however many files the line spans.
    prefix_window = Window.partitionBy(
        when(offset - col("line") < MAX_ENTRY_PREFIX_LENGTH, col("line")).otherwise(
            offset
        )
    )
    prefixes = collect_list(
        struct(offset, left(text, lit(MAX_ENTRY_PREFIX_LENGTH)).alias("text"))
    ).over(prefix_window)
    is_entry_start = text.startswith("\n") & array_join(
        sort_array(prefixes)["text"], ""
    ).rlike(rf"\A\n{ENTRY_START_PATTERN}")
    fragments = _order_fragments(boundaries).withColumn(
        "start", when(is_entry_start, struct(offset, "file_name", "part", "anchor"))
    )
    return (
        Series.of(fragments.drop("anchor"), [], ["offset"])
        .running(start=running_max("start"))
        .rows
    )


def assemble_boundary_entries(fragments: DataFrame, *start_fields: str) -> DataFrame:
    """Concatenate boundary fragments into raw ``file_name, entry`` rows, plus the given fields of ``start``."""
    entry_text = array_join(
        sort_array(collect_list(struct("offset", "text")))["text"], ""
    )
    return (
        fragments.where(col("start").isNotNull())
        .groupBy("start")
        .agg(substr(entry_text, lit(2)).alias("entry"))
        .select("start.file_name", "entry", *(f"start.{name}" for name in start_fields))
    )


def starts_entry(text: Column) -> Column:
    """Return whether text at the start of a line begins an entry."""
    return text.rlike(rf"\A{ENTRY_START_PATTERN}")


def clean_entries(entries: DataFrame) -> DataFrame:
    """Strip each ``entry`` and replace its line feeds with spaces."""
    return entries.withColumn(
        "entry", replace(strip(col("entry")), lit("\n"), lit(" "))
    )


def records(entries: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return :func:`entry_fields` with a parsed timestamp. Invalid timestamps become null and the record is kept."""
    return entry_fields(entries, *passthrough_columns).withColumn(
        "timestamp", parse_time(col("timestamp"))
    )


def parse_records_by_type(raw_df: DataFrame, *message_types: str) -> DataFrame:
    """Parse raw entries of the given types into :func:`records`. Filtering on one type skips parsing the others."""

    def parse_message_type(message_type: str) -> DataFrame:
        candidates = raw_df.where(
            col("entry").contains(f"{FIELD_SEPARATOR}{message_type} |")
        )
        matching_records = records(clean_entries(candidates)).where(
            col("message_type") == message_type
        )
        return matching_records.withColumn("message_type", lit(message_type))

    return union_by_name(*map(parse_message_type, message_types))


def entry_fields(entries: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` and the four fields of each complete cleaned entry. Details may contain separators."""
    complete_entries = with_column_once(entries, "fields", _split_fields()).where(
        size("fields") == len(RECORD_COLUMNS)
    )
    fields = {name: get("fields", index) for index, name in enumerate(RECORD_COLUMNS)}
    fields["details"] = replace(fields["details"], lit("\n"), lit(FIELD_SEPARATOR))
    return complete_entries.select(
        *passthrough_columns, *(field.alias(name) for name, field in fields.items())
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return ``file_name, preview`` for the entries that :func:`records` skips."""
    return entries.where(~is_complete()).select(
        "file_name", substring("entry", 1, PREVIEW_LENGTH).alias("preview")
    )


def is_complete() -> Column:
    """Return whether a cleaned ``entry`` has all four fields."""
    return size(_split_fields()) == len(RECORD_COLUMNS)


def _split_fields() -> Column:
    """Split a cleaned ``entry`` into fields.

    Cleaned entries contain no line feeds, so one can replace the separator. This avoids compiling a regex per row.
    """
    return split(
        replace(col("entry"), lit(FIELD_SEPARATOR), lit("\n")),
        "\n",
        len(RECORD_COLUMNS),
    )


def _order_fragments(boundaries: DataFrame) -> DataFrame:
    """Compute the fragments and offsets for :func:`build_boundary_fragments`, without the ``start`` column."""
    text, part = col("text"), col("part")
    head = concat(when(col("starts_line"), "\n").otherwise(""), "head")
    tail = concat(lit("\n"), "tail")
    ending = split(
        coalesce(tail, head),
        rf"\n(?!{ENTRY_START_PATTERN})(?=\d[^\n]{{0,{MAX_ENTRY_PREFIX_LENGTH}}}\z)",
    )
    parts = array(
        when(tail.isNull(), get("ending", 0)).otherwise(head),
        when(tail.isNotNull(), get("ending", 0)),
        concat(lit("\n"), get("ending", 1)),
    )
    length = F.length(head) + coalesce(F.length(tail), lit(0))
    last_part = try_element_at(array_compact("parts"), lit(-1))
    last_line_offset = when(
        last_part.startswith("\n"), col("end") - F.length(last_part)
    )
    anchor_key = when(tail.isNotNull(), struct(*FILE_SORT_COLUMNS))
    files = (
        order_file_summaries(boundaries)
        .with_columns(ending=ending)
        .with_columns(parts=parts)
        .running(end=running_sum(length))
        .running(
            line=running_max(last_line_offset, exclusive=True),
            anchor=running_max(anchor_key, exclusive=True),
        )
    )
    fragment_offset = col("end") - F.length(
        array_join(F.slice("parts", part + 1, 3), "")
    )
    return (
        files.rows.select("*", posexplode("parts").alias("part", "text"))
        .where(text != "")
        .select(
            *FILE_SORT_COLUMNS,
            part,
            text,
            fragment_offset.alias("offset"),
            when(text.startswith("\n"), fragment_offset)
            .otherwise(col("line"))
            .alias("line"),
            coalesce(when(part > 0, anchor_key), "anchor").alias("anchor"),
        )
    )
