"""Expressions over prices, amounts and sums."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, replace

from cellarbook.functions.text import regexp_extract_or_null

# A logged amount: 1234.50, $1234.50 or USD 1,234.50.
AMOUNT_PATTERN = r"\A(?:\$|USD )?(\d[\d,]*+(?:\.\d++)?)\z"


def nan_to_null(number: Column) -> Column:
    """Treat NaN as missing, so that it neither wins a comparison nor spoils a sum."""
    return nanvl(number, lit(None).cast("double"))


def is_positive_finite(number: Column) -> Column:
    """True for a finite number above 0, and false for all else, null included."""
    return number.isNotNull() & (number > 0) & (number < math.inf)


def sum_or_zero(number: Column | str) -> Column:
    """A sum that skips nulls and is 0 over nothing."""
    return coalesce(F.sum(number), lit(0))


def parse_amount(text: Column) -> Column:
    """Read a logged amount of dollars. Any other text gives null."""
    return replace(
        regexp_extract_or_null(text, AMOUNT_PATTERN), lit(","), lit("")
    ).cast("double")
