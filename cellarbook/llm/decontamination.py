"""Detect benchmark passages in documents with a prefix-filtered set join, using built-in Spark functions.

Each item is split into overlapping *windows* of words, and each window is a set of shingles. A document containing
a fraction t of a set's n members must contain one of any n - ceil(t * n) + 1 of them. Full containment is required,
so that prefix is a single shingle, and the most selective choice is the rarest one in the corpus. These shingles
are the only join keys. The shingle's offset in its window then determines the candidate span, and words are
compared only at that span, provided it fits within the document (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", WWW 2008).

The corpus is scanned twice: once to count shingles and once to join. As long as the benchmark's measured size
allows a broadcast, only counts and matches are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cellarbook.llm.selection import (
    DOCUMENT_KEY_COLUMNS,
    text_hash,
    anti_join_documents,
)
from cellarbook.operators.columns import with_column_once
from cellarbook.operators.copies import repeat_rows
from cellarbook.operators.joins import broadcast_if_small, splittable_join
from cellarbook.session import materialize_with_metrics

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Sentinel position that every document has and no window can match. It keeps clean documents in the result.
_MARKER = -1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find overlaps between documents and a benchmark (``item_id``, ``text``).

    Text is split into words on non-alphanumeric ASCII characters, and A-Z are lowercased. An item with fewer
    than ``window_words`` words forms a single window. ``shingle_words`` affects only performance. Returns:

    - ``doc_id``, ``text_hash``: one row per input row, so duplicates are preserved. Ids may be null.
    - ``n_words``: 0 for null or empty text. Texts are never truncated.
    - ``passages``: the word spans covered by matching windows, as zero-based ``start`` and exclusive ``end``.
    - ``n_hit``: the number of words in those spans.
    - ``item_ids``: the sorted, distinct items with a matching window. Items with a null id match but are not listed.

    Items without words and empty benchmarks produce no matches. Other columns of both inputs are ignored.
    """
    return repeat_rows(
        _find_distinct_contamination(documents, benchmark, window_words, shingle_words),
        "copies",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows containing a benchmark window. All columns, null texts and duplicate clean rows are preserved."""
    contamination_df = _find_distinct_contamination(
        documents, benchmark, window_words, SHINGLE_WORDS
    )
    return anti_join_documents(documents, contamination_df.where(col("n_hit") > 0))


def _find_distinct_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the :func:`find_contamination` result per distinct id and text, with the row count in ``copies``."""
    window_shingles, metrics = materialize_with_metrics(
        _build_window_shingles(
            _build_benchmark_windows(benchmark, window_words), shingle_words
        ),
        widths=collect_set("width"),
    )
    widths = sorted(metrics["widths"]) or [shingle_words]
    doc_shingles = _build_document_shingles(documents, widths)
    prefixes = broadcast_if_small(
        _select_rarest_shingles(window_shingles, doc_shingles)
    )

    # Keep only the words that a window covering this position could span, to limit row size in case of a shuffle.
    slice_start = greatest(col("position") - (window_words - 1), lit(0))
    doc_shingles = doc_shingles.withColumn(
        "nearby", F.slice("words", slice_start + 1, 2 * window_words - 1)
    ).drop("words")
    start = col("position") - col("offset")
    length = size("window")
    in_bounds = (
        (length <= col("n_words")) & (start >= 0) & (start + length <= col("n_words"))
    )
    words_match = when(
        in_bounds, F.slice("nearby", start - slice_start + 1, length) == col("window")
    )
    is_hit = col("window").isNotNull()
    is_marker = col("position") == _MARKER
    hits_df = (
        doc_shingles.join(
            prefixes, (col("shingle") == col("prefix")) & words_match, "left"
        )
        .where(is_hit | is_marker)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "n_words")
        .agg(
            collect_set(
                when(
                    is_hit, struct(start.alias("start"), (start + length).alias("end"))
                )
            ).alias("hits"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
            (count_if(is_marker) / len(widths)).cast("long").alias("copies"),
        )
    )
    covered_positions = flatten(
        transform("hits", lambda span: sequence(span["start"], span["end"] - 1))
    )
    return hits_df.withColumn(
        "covered", sort_array(array_distinct(covered_positions))
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        col("n_words").cast("long"),
        _consecutive_runs(col("covered")).alias("passages"),
        size("covered").cast("long").alias("n_hit"),
        "item_ids",
        "copies",
    )


def _with_words(df: DataFrame, *keep_columns: Column | str) -> DataFrame:
    from_chars = string.ascii_uppercase + _SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = translate(
        coalesce(col("text").cast("string"), lit("")), from_chars, to_chars
    )
    return with_column_once(
        df.select(*keep_columns, "text"),
        "words",
        array_remove(split(normalized, " "), ""),
    ).drop("text")


def _shingle_hash(words_col: str, position_col: str, width: int) -> Column:
    """Hash ``width`` consecutive words. A collision only adds a candidate that the exact word comparison rejects."""
    return xxhash64(
        lit(width),
        *(get(words_col, col(position_col) + offset) for offset in range(width)),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``item_ids``, so a shared instruction is searched for only once."""
    starts = sequence(lit(1), greatest(size("words") - (window_words - 1), lit(1)))
    return (
        _with_words(benchmark, "item_id")
        .where(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), window_words).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode windows into one row per shingle. A window shorter than ``shingle_words`` forms a single shingle."""
    hashes_by_width = array(
        *(
            _shingle_hash("window", "offset", width)
            for width in range(1, shingle_words + 1)
        )
    )
    return (
        windows.withColumn("width", least(size("window"), lit(shingle_words)))
        .withColumn("offset", explode(sequence(lit(0), size("window") - col("width"))))
        .withColumn("shingle", element_at(hashes_by_width, col("width")))
    )


def _build_document_shingles(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode documents into one row per shingle width and word position, including the sentinel position."""
    return (
        _with_words(documents, "doc_id", text_hash())
        .withColumn("n_words", size("words"))
        .withColumn("position", explode(sequence(lit(_MARKER), col("n_words") - 1)))
        .withColumn(
            "shingle",
            explode(
                array(*(_shingle_hash("words", "position", width) for width in widths))
            ),
        )
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Return each window with its ``prefix`` (its least frequent shingle in the corpus) and that shingle's offset."""
    shingle_keys = broadcast_if_small(window_shingles.select("shingle").distinct())
    frequencies = (
        doc_shingles.select("shingle")
        .join(shingle_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), "shingle", "offset")
    return (
        splittable_join(window_shingles, frequencies, ["shingle"], "left")
        .groupBy("window", "item_ids")
        .agg(F.min(sort_key).alias("rarest"))
        .select(
            "window", "item_ids", col("rarest.shingle").alias("prefix"), "rarest.offset"
        )
    )


def _consecutive_runs(numbers: Column) -> Column:
    """Collapse a sorted array of distinct integers into half-open ranges of consecutive values."""
    run_starts = F.filter(
        numbers, lambda number, index: ~get(numbers, index - 1).eqNullSafe(number - 1)
    )
    run_ends = F.filter(
        numbers, lambda number, index: ~get(numbers, index + 1).eqNullSafe(number + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
