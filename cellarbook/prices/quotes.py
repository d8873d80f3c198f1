"""Parse price file rows into quotes. A quote is valid until the next quote for the same SKU."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    struct,
    substring,
    substring_index,
    when,
)

from cellarbook.errors import InputError
from cellarbook.functions.numbers import is_positive_finite, nan_to_null
from cellarbook.functions.times import parse_spelled_time, parse_time
from cellarbook.operators.columns import with_column_once
from cellarbook.operators.combining import union_by_name
from cellarbook.session import observe_metrics
from cellarbook.sources.formats import CSV
from cellarbook.sources.store import Transaction

MARKET_DATA = "market_data"
UNREADABLE_QUOTES = "unreadable_quotes"
# Column holding the raw timestamp string if parsing failed, and null otherwise.
UNREADABLE_TIME = "unreadable_time"


def extract_quote_sku(quote_id: Column) -> Column:
    """Extract the SKU from a ``<sku>-<digits>`` quote id, or return null for any other format."""
    suffix = substring_index(quote_id, "-", -1)
    sku = substring(quote_id, 1, length(quote_id) - length(suffix) - 1)
    return when(quote_id.contains("-") & suffix.rlike(r"\A[0-9]+\z"), sku)


def normalize_price_tables(
    *tables: DataFrame, more_spellings: bool = False
) -> DataFrame:
    """Union price tables by column name, parse timestamps, replace NaN prices with null and add ``sku``.

    Missing columns are filled with null. Rows with an unparseable timestamp are kept and flagged in
    ``unreadable_time``. ``more_spellings`` also accepts date-only values, slash-separated dates,
    timestamps without seconds and timestamps with a time zone.
    """
    combined = union_by_name(
        *(_with_parsed_timestamp(table, more_spellings) for table in tables)
    )
    price = nan_to_null(col("price_usd").cast("double"))
    return combined.withColumns(
        {"price_usd": price, "sku": extract_quote_sku(col("quote_id"))}
    )


def _with_parsed_timestamp(df: DataFrame, more_spellings: bool) -> DataFrame:
    raw_time = col("timestamp") if "timestamp" in df.columns else lit(None)
    if dict(df.dtypes).get("timestamp") != "string":
        return df.withColumns(
            {
                "timestamp": raw_time.cast("timestamp_ntz"),
                UNREADABLE_TIME: lit(None).cast("string"),
            }
        )
    parse = parse_spelled_time if more_spellings else parse_time
    parsed = with_column_once(df, "_typed", parse(raw_time))
    parsed_time = col("_typed")
    return parsed.withColumns(
        {
            "timestamp": parsed_time,
            UNREADABLE_TIME: when(parsed_time.isNull(), raw_time),
        }
    ).drop("_typed")


def timestamp_parse_status() -> Column:
    """Label each timestamp from :func:`normalize_price_tables` as ``read``, ``missing`` or ``unreadable``."""
    failure_status = when(col(UNREADABLE_TIME).isNull(), "missing").otherwise(
        "unreadable"
    )
    return when(col("timestamp").isNotNull(), "read").otherwise(failure_status)


def typed_quotes(*tables: DataFrame, more_spellings: bool = False) -> DataFrame:
    """Return the rows from :func:`normalize_price_tables` with a parsed or missing timestamp."""
    normalized = normalize_price_tables(*tables, more_spellings=more_spellings)
    return normalized.where(col(UNREADABLE_TIME).isNull()).drop(UNREADABLE_TIME)


def unreadable_quotes(*tables: DataFrame, more_spellings: bool = False) -> DataFrame:
    """Return the rows from :func:`normalize_price_tables` with an unparseable timestamp."""
    return normalize_price_tables(*tables, more_spellings=more_spellings).where(
        col(UNREADABLE_TIME).isNotNull()
    )


def strict_quotes(*tables: DataFrame, more_spellings: bool = False) -> DataFrame:
    """All rows as :func:`typed_quotes`. An unreadable time raises :class:`InputError`."""
    invalid_row = unreadable_quotes(*tables, more_spellings=more_spellings).first()
    if invalid_row is not None:
        raise InputError(
            f"The quote {invalid_row['quote_id']} has the unreadable time {invalid_row[UNREADABLE_TIME]!r}"
        )
    return typed_quotes(*tables, more_spellings=more_spellings)


def validate_timestamps(
    transaction: Transaction,
    *tables: DataFrame,
    strict: bool = False,
    more_spellings: bool = False,
) -> DataFrame:
    """Return the :func:`typed_quotes`. Rows with unreadable times are quarantined or, if ``strict``, an error."""
    quotes = (strict_quotes if strict else typed_quotes)(
        *tables, more_spellings=more_spellings
    )
    transaction.replace(
        UNREADABLE_QUOTES, unreadable_quotes(*tables, more_spellings=more_spellings)
    )
    return quotes


def save_market_data(
    transaction: Transaction,
    *tables: DataFrame,
    strict: bool = False,
    more_spellings: bool = False,
) -> tuple[DataFrame, Observation]:
    """Write the quotes that pass :func:`validate_timestamps` as CSV.

    Return the quotes and an observation whose ``count`` metric is available once the write completes.
    """
    quotes = validate_timestamps(
        transaction, *tables, strict=strict, more_spellings=more_spellings
    )
    quotes = quotes.drop("file_name", "received_at")
    observed_quotes, observation = observe_metrics(quotes)
    transaction.replace(MARKET_DATA, observed_quotes, CSV)
    return quotes, observation


def to_quote_events(quotes: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``sku, timestamp, quote`` and ``extra_columns`` from typed quotes with a non-null SKU and timestamp.

    The greatest ``quote`` struct takes precedence. Structs compare by timestamp, then quote id, then price.
    """
    quote = struct(
        col("timestamp").alias("price_time"),
        "quote_id",
        col("price_usd").alias("market_price"),
    )
    timestamped = with_column_once(
        quotes.where(col("timestamp").isNotNull()), "sku", col("sku")
    )
    return timestamped.where(col("sku").isNotNull()).select(
        "sku", "timestamp", quote.alias("quote"), *extra_columns
    )


def get_valid_quote_events(prices: DataFrame) -> DataFrame:
    """Return the quote events (see :func:`to_quote_events`) for rows with a positive, finite price."""
    return to_quote_events(
        typed_quotes(prices).where(is_positive_finite(col("price_usd")))
    )


def get_prevailing_quotes(events: DataFrame) -> DataFrame:
    """Return ``sku, price_time, quote_id, market_price`` for the highest-precedence quote per SKU and timestamp."""
    return (
        events.groupBy("sku", "timestamp")
        .agg(F.max("quote").alias("quote"))
        .select("sku", "quote.*")
    )


def clean_quotes(prices: DataFrame) -> DataFrame:
    """Deduplicate to one valid price per SKU and timestamp: ``sku, price_time, quote_id, price``. Outliers are kept."""
    return get_prevailing_quotes(get_valid_quote_events(prices)).withColumnRenamed(
        "market_price", "price"
    )
