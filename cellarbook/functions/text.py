"""String expressions with Unicode whitespace support. Spark's defaults handle only ASCII whitespace."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    when,
)

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def count_line_feeds(text: Column) -> Column:
    """Count the LF characters in ``text``."""
    return (octet_length(text) - octet_length(replace(text, lit("\n"), lit("")))).cast(
        "long"
    )


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, returning null if it is empty or unmatched."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
