"""Merge rotated log files into one numbered sequence of lines.

Only a file's first and last lines can span files, so only those are regrouped. The lines between
them are processed as one text block and numbered from a running sum of per-file line feed counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    col,
    collect_list,
    get,
    inline,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from cellarbook.functions.text import count_line_feeds
from cellarbook.logs.entries import (
    build_boundary_fragments,
    select_file_boundaries,
    assemble_boundary_entries,
    starts_entry,
)
from cellarbook.logs.files import (
    FILE_SORT_COLUMNS,
    order_file_summaries,
    ends_line,
    normalize_file_texts,
)
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.joins import broadcast_if_small
from cellarbook.operators.series import running_sum
from cellarbook.sources.formats import TEXT
from cellarbook.sources.store import Transaction

MERGED_LOG = "merged_log"

# Sort order of a file's parts, starting with the empty line that concatenation may insert.
_ADDED, _FIRST, _MIDDLE, _LAST = range(4)
_POSITION_COLUMNS = (*FILE_SORT_COLUMNS, "part")


def with_boundary_lines(texts: DataFrame) -> DataFrame:
    """Add each file's ``first`` and ``last`` line, line feed count (``breaks``) and ``ends_line`` flag."""
    text = col("text")
    return texts.withColumns(
        {
            "first": substring_index(text, "\n", 1),
            "last": substring_index(text, "\n", -1),
            "breaks": count_line_feeds(text),
            "ends_line": ends_line(text),
        }
    )


def build_line_blocks(files: DataFrame) -> DataFrame:
    """Return the merged log as blocks of whole lines, each with its starting ``line_no`` and ``text``."""
    return number_blocks(with_boundary_lines(normalize_file_texts(files)))


def number_blocks(texts: DataFrame) -> DataFrame:
    """Build numbered line blocks from the output of :func:`with_boundary_lines`."""
    line_offsets = _compute_line_offsets(texts)
    block_starts = broadcast_if_small(
        line_offsets.select("file_name", (col("first_no") + 1).alias("line_no"))
    )
    return union_by_name(
        _extract_inner_blocks(texts).join(block_starts, "file_name"),
        _merge_boundary_lines(line_offsets),
    ).select("line_no", "text")


def number_entries(split_df: DataFrame) -> DataFrame:
    """Return each raw entry with its starting ``line_no``. Expects split files with boundary line columns."""
    first_line_no = col("first_no")
    last_line_no = col("first_no") + col("breaks")
    files = split_df.join(
        broadcast_if_small(
            _compute_line_offsets(split_df).select("file_name", "first_no")
        ),
        "file_name",
    )

    file_lines = split("text", "\n")
    entry_starts = transform(
        file_lines,
        lambda line, index: when(
            (index > 0) & starts_entry(line), first_line_no + index
        ),
    )
    line_numbers = F.slice(array_compact(entry_starts), 1, size("inner"))
    inner_entries = files.select(
        "file_name",
        inline(arrays_zip(col("inner").alias("entry"), line_numbers.alias("line_no"))),
    )

    tail_line_no = last_line_no - count_line_feeds(col("tail"))
    part_starts = files.select(
        "file_name", array(first_line_no, tail_line_no, last_line_no).alias("starts")
    )
    boundary_entries = assemble_boundary_entries(
        build_boundary_fragments(select_file_boundaries(split_df)), "part"
    ).join(part_starts, "file_name")
    return inner_entries.unionByName(
        boundary_entries.select(
            "file_name", "entry", get("starts", col("part")).alias("line_no")
        )
    )


def _compute_line_offsets(texts: DataFrame) -> DataFrame:
    """Return one summary row per file with ``first_no``, its starting line number in the merged log."""
    return (
        order_file_summaries(
            texts.select(*FILE_SORT_COLUMNS, "first", "last", "breaks", "ends_line")
        )
        .running(
            breaks_so_far=running_sum(col("starts_line").cast("long") + col("breaks"))
        )
        .rows.withColumn("first_no", col("breaks_so_far") - col("breaks") + 1)
    )


def _extract_inner_blocks(texts: DataFrame) -> DataFrame:
    """Return the text between each file's first and last line."""
    text = col("text")
    prefix_length = length("first") + 1
    inner_text = substr(
        text, prefix_length + 1, length(text) - prefix_length - length("last") - 1
    )
    return texts.where(col("breaks") >= 2).select(
        *FILE_SORT_COLUMNS, lit(_MIDDLE).alias("part"), inner_text.alias("text")
    )


def _merge_boundary_lines(line_offsets: DataFrame) -> DataFrame:
    """Return the lines at file boundaries, reassembling those split across files."""

    def build_fragment(
        part: int, condition: Column, line_no: Column, text: Column
    ) -> Column:
        return when(
            condition,
            struct(
                lit(part).alias("part"), line_no.alias("line_no"), text.alias("text")
            ),
        )

    first_line_no = col("first_no")
    num_breaks = col("breaks")
    fragments = array(
        build_fragment(_ADDED, col("starts_line"), first_line_no - 1, lit("")),
        build_fragment(
            _FIRST, col("ends_line").isNotNull(), first_line_no, col("first")
        ),
        build_fragment(
            _LAST,
            (num_breaks > 0) & ~col("ends_line"),
            first_line_no + num_breaks,
            col("last"),
        ),
    )
    return (
        line_offsets.select(*FILE_SORT_COLUMNS, inline(array_compact(fragments)))
        .groupBy("line_no")
        .agg(
            sort_array(collect_list(struct(*_POSITION_COLUMNS, "text"))).alias("pieces")
        )
        .select(
            "line_no",
            *(col("pieces")[0][name].alias(name) for name in _POSITION_COLUMNS),
            array_join("pieces.text", "").alias("text"),
        )
    )


def explode_line_blocks(blocks: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_line_blocks` into ``line_no, line`` rows, numbered consecutively from 1."""
    lines = blocks.select(
        "line_no", posexplode(split("text", "\n")).alias("offset", "line")
    )
    return lines.select((col("line_no") + col("offset")).alias("line_no"), "line")


def save_merged_log(transaction: Transaction, texts: DataFrame) -> None:
    """Write the merged log as ordered text part files. Expects the output of :func:`with_boundary_lines`.

    Blocks are sorted by start position, so the text is shuffled once and needs no line numbers.
    """
    blocks = union_by_name(
        _extract_inner_blocks(texts),
        _merge_boundary_lines(_compute_line_offsets(texts)),
    )
    transaction.replace(
        MERGED_LOG,
        blocks.orderBy(*_POSITION_COLUMNS).select(col("text").alias("line")),
        TEXT,
    )
