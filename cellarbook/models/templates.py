"""Mine recurring templates from free-text log details.

Timestamps, numbers, SKUs and IDs are masked first, which leaves few distinct templates. Other variables are then
inferred: a token is a variable if otherwise identical templates have enough distinct tokens at its position.
A template is never generalized just because it is rare, so new failure types stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    regexp_replace,
    split,
    transform,
    when,
    xxhash64,
)

from cellarbook.functions.text import strip
from cellarbook.logs.entries import LOG_TIME_PATTERN
from cellarbook.operators.combining import aggregate_by
from cellarbook.operators.joins import splittable_join
from cellarbook.session import materialize_with_metrics
from cellarbook.trades.orders import has_message_type, is_parsable_order

WILDCARD_TOKEN = "<*>"
# Patterns that are always treated as variables, mapped to their placeholders. Applied in order.
MASKS = {
    r"(?U)\s++": " ",
    LOG_TIME_PATTERN: "<TIME>",
    r"\b[A-Za-z]++-[A-Za-z0-9]++-\d++\b": "<SKU>",
    r"(?<![\w.])\d[\d,.]*+(?!\w)": "<NUM>",
    r"\b[A-Za-z_]*+\d\w*+": "<ID>",
}

_TEMPLATE_AGGREGATES = {
    "n_messages": F.sum,
    "n_unreadable_orders": F.sum,
    "first_seen": F.min,
    "last_seen": F.max,
    "example": F.min,
}


def mine_templates(messages: DataFrame, min_variants: int = 8) -> DataFrame:
    """Return one row per message type and ``template``, with its counts, time range and an ``example``.

    Every message with details is counted under exactly one template. ``n_unreadable_orders`` reveals order
    formats that the parser misses, and a recent ``first_seen`` reveals new ones.
    """
    is_unparsable_order = has_message_type("ORDER") & ~is_parsable_order()
    masked = messages.where(col("details").isNotNull()).select(
        "message_type",
        _mask_variables(col("details")).alias("template"),
        lit(1).alias("n_messages"),
        is_unparsable_order.cast("int").alias("n_unreadable_orders"),
        col("timestamp").alias("first_seen"),
        col("timestamp").alias("last_seen"),
        col("details").alias("example"),
    )
    templates, metrics = materialize_with_metrics(_merged(masked))
    # Masking one variable can align templates that differed in two tokens, so iterate until none merge.
    while True:
        previous_count = metrics["count"]
        templates, metrics = materialize_with_metrics(
            _merged(_generalize_templates(templates, min_variants))
        )
        if metrics["count"] == previous_count:
            return templates


def _mask_variables(details: Column) -> Column:
    text = strip(details)
    for pattern, placeholder in MASKS.items():
        text = regexp_replace(text, pattern, placeholder)
    return text


def _merged(templates: DataFrame) -> DataFrame:
    return aggregate_by(templates, ["message_type", "template"], _TEMPLATE_AGGREGATES)


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Replace tokens that have at least ``min_variants`` variants in the same context with a wildcard."""
    tokens = split("template", " ")
    # A template's fingerprint is the XOR of its token hashes, so removing a token takes just one more XOR.
    hashes = transform(tokens, lambda token, position: xxhash64(position, token))
    fingerprinted = templates.withColumn(
        "fingerprint",
        aggregate(hashes, xxhash64("message_type"), lambda acc, x: acc.bitwiseXOR(x)),
    )
    slots = fingerprinted.select(
        "fingerprint", posexplode(hashes).alias("place", "word")
    ).withColumn("context", col("fingerprint").bitwiseXOR(col("word")))
    is_variable = (count("*") >= min_variants) | bool_or(
        col("word") == xxhash64("place", lit(WILDCARD_TOKEN))
    )
    variable_slots = (
        slots.groupBy("context", "place")
        .agg(is_variable.alias("is_variable"))
        .where("is_variable")
    )
    variable_positions = (
        splittable_join(slots, variable_slots, ["context", "place"])
        .groupBy("fingerprint")
        .agg(collect_set("place").alias("places"))
    )

    def generalize_token(token: Column, position: Column) -> Column:
        return when(
            array_contains("places", position) & ~token.isin(*MASKS.values()),
            WILDCARD_TOKEN,
        ).otherwise(token)

    template = array_join(transform(tokens, generalize_token), " ")
    return fingerprinted.join(variable_positions, "fingerprint", "left").withColumn(
        "template", template
    )
