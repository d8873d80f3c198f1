"""Track each SKU's brand and region as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from cellarbook.catalog.files import extract_products, parse_files
from cellarbook.functions.times import timestamp_literal
from cellarbook.operators.asof import asof_join
from cellarbook.operators.joins import splittable_join
from cellarbook.operators.series import Series, running_max, running_min, running_sum
from cellarbook.session import materialize
from cellarbook.sources.store import Store

TRACKED_COLUMNS = ("brand_id", "brand_name", "region_id", "region_name")
HISTORY_TABLE = "catalog_history"
STATES_TABLE = "catalog_states"


def catalog_states(catalog: DataFrame) -> DataFrame:
    """Extract SKU states from the base catalog, with an unbounded ``valid_from``. The highest id takes precedence."""
    precedence = struct(lit("").alias("file_name"), col("id").alias("position"))
    return _select_states(
        catalog.withColumns(
            {"valid_from": lit(None).cast("timestamp_ntz"), "precedence": precedence}
        )
    )


def extract_delivery_states(files: DataFrame) -> DataFrame:
    """Extract SKU states from deliveries, valid from arrival. Ties go to the highest file name, then position."""
    precedence = struct("file_name", col("position").cast("long").alias("position"))
    products = extract_products(parse_files(files), "received_at")
    return _select_states(
        products.withColumns(
            {"valid_from": col("received_at"), "precedence": precedence}
        )
    )


def _select_states(products: DataFrame) -> DataFrame:
    state = struct(*TRACKED_COLUMNS).alias("state")
    return products.where(col("sku").isNotNull()).select(
        "sku", "valid_from", "precedence", state
    )


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Build one row per SKU and state change, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A null bound means unbounded. An unchanged state does not create a new version.
    """
    deduplicated = states.groupBy("sku", "valid_from").agg(
        max_by("state", "precedence").alias("state")
    )
    return (
        Series.of(deduplicated, ["sku"], ["valid_from"])
        .running(previous=running_max(struct("valid_from", "state"), exclusive=True))
        .where(~col("state").eqNullSafe(col("previous.state")))
        .running(
            version=running_sum(lit(1)),
            valid_to=running_min("valid_from", backward=True, exclusive=True),
        )
        .rows.select(
            "sku", col("version").cast("int"), "state.*", "valid_from", "valid_to"
        )
    )


def load_states(store: Store, states: DataFrame) -> None:
    """Add states to the stored history, rebuilding only the affected SKUs. States may arrive out of order."""
    states = materialize(states)
    affected_skus = states.select("sku").distinct()
    existing_states = splittable_join(
        store.read(STATES_TABLE, like=states), affected_skus, ["sku"], "left_semi"
    )
    rebuilt = build_scd2_versions(existing_states.unionByName(states))
    unchanged = splittable_join(
        store.read(HISTORY_TABLE, like=rebuilt), affected_skus, ["sku"], "left_anti"
    )
    with store.transaction() as transaction:
        transaction.append(STATES_TABLE, states)
        transaction.replace(HISTORY_TABLE, unchanged.unionByName(rebuilt))


def join_catalog_as_of(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Join each trade to its SKU's version as of ``timestamp``. Unmatched trades get nulls."""
    versions = history.select(
        "sku",
        coalesce("valid_from", timestamp_literal(datetime.min)).alias("timestamp"),
        struct("version", *TRACKED_COLUMNS).alias("product"),
    )
    return asof_join(trades, versions, ["sku"], "timestamp").select(
        *trades.columns, "product.*"
    )
