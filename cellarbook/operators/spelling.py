"""An exact similarity join for words that are at most one edit apart.

Each word is indexed by blocking keys with one wildcard, which either replaces a character or is inserted. Two
words are within one edit if and only if a replacement key of one equals a key of the other, so an equi-join
finds all matches and no other pairs, however many words share a prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    xxhash64,
)

from cellarbook.operators.joins import broadcast_if_small, splittable_join


def match_within_one_edit(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match distinct ``word`` values to distinct dictionary ``entry`` values within Levenshtein distance 1.

    Returns ``word, entry, edits``. An edit inserts, deletes or replaces one code point.
    """
    word, entry = col("word"), col("entry")
    words = words.where(
        length(word) <= dictionary.agg(F.max(length(entry)) + 1).scalar()
    )
    # Keys include the expected entry length so that two insertion keys cannot match each other.
    word_keys = concat(
        _blocking_keys(word, blanked=True, entry_length=length(word)),
        _blocking_keys(word, blanked=True, entry_length=length(word) - 1),
        _blocking_keys(word, blanked=False, entry_length=length(word) + 1),
        array(xxhash64(word)),
    )
    entry_keys = concat(
        _blocking_keys(entry, blanked=True, entry_length=length(entry)),
        _blocking_keys(entry, blanked=False, entry_length=length(entry)),
        array(xxhash64(entry)),
    )
    candidates = splittable_join(
        dictionary.select(entry, explode(entry_keys).alias("form")),
        broadcast_if_small(words.select(word, explode(word_keys).alias("form"))),
        ["form"],
    )
    # Hashed keys can collide, so verify the edit distance on the original strings.
    distances = candidates.select(
        word, entry, levenshtein(word, entry, 1).alias("edits")
    )
    return distances.where(col("edits") >= 0).distinct()


def _blocking_keys(text: Column, *, blanked: bool, entry_length: Column) -> Column:
    """Return a hash of the prefix and suffix around each possible wildcard position."""
    width = int(blanked)
    positions = F.slice(sequence(lit(0), length(text)), 1, length(text) + 1 - width)
    return transform(
        positions,
        lambda pos: xxhash64(
            entry_length, pos, left(text, pos), substr(text, pos + 1 + width)
        ),
    )
