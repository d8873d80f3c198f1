"""Star schema of trades for reporting tools.

Every fact references exactly one member of each dimension. Trades with an unknown SKU or id reference the unknown
member, so inner joins drop no rows and totals reconcile across dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cellarbook.catalog.products import get_latest_products
from cellarbook.errors import IntegrityError
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.joins import splittable_join
from cellarbook.session import materialize
from cellarbook.sources.store import Store, Snapshot
from cellarbook.trades.orders import explode_trades

FACTS = "trade_facts"
# Maps each dimension to its (id, name) columns in the catalog.
DIMENSIONS = {
    "product": ("id", "sku"),
    "product_category": ("product_category_id", "product_category_name"),
    "country": ("country_id", "country_name"),
    "region": ("region_id", "region_name"),
    "sub_varietal": ("sub_varietal_id", "sub_varietal_name"),
    "brand": ("brand_id", "brand_name"),
}
# Keys are strings because any numeric sentinel could collide with a real member id.
UNKNOWN_MEMBER_KEY = "unknown"


def load_warehouse(store: Store, priced_trades: DataFrame, catalog: DataFrame) -> None:
    """Overwrite all tables from ``priced_trades``, expanding trade counts into fact rows. The load is idempotent.

    Duplicate SKUs resolve to the catalog row with the highest id. Raises :class:`IntegrityError` and commits nothing
    unless every foreign key in the written facts matches exactly one dimension member.
    """
    id_columns = [id_column for id_column, _ in DIMENSIONS.values()]
    foreign_keys = [
        _key(col(id_column)).alias(f"{name}_key")
        for name, id_column in zip(DIMENSIONS, id_columns)
    ]
    facts = splittable_join(
        priced_trades, get_latest_products(catalog, *id_columns), ["sku"], "left"
    )
    members = materialize(_build_dimension_members(catalog))
    with store.transaction() as transaction:
        for name in DIMENSIONS:
            transaction.replace(
                name, members.where(col("dimension") == name).drop("dimension")
            )
        transaction.replace(
            FACTS, explode_trades(facts.select(*priced_trades.columns, *foreign_keys))
        )
        check_referential_integrity(transaction)


def check_referential_integrity(snapshot: Snapshot) -> None:
    """Raise :class:`IntegrityError` unless every foreign key in the facts matches exactly one dimension member."""
    member_counts = (
        _read_dimension_members(snapshot).groupBy("dimension", "member_key").count()
    )
    foreign_keys = (
        _read_fact_references(snapshot).select("dimension", "member_key").distinct()
    )
    violation = foreign_keys.join(
        member_counts.where(col("count") == 1), ["dimension", "member_key"], "left_anti"
    ).first()
    if violation is not None:
        raise IntegrityError(
            f"The {violation['dimension']} {violation['member_key']} is not exactly one member"
        )


def aggregate_by_member(snapshot: Snapshot) -> DataFrame:
    """Return trade count, net quantity and sales revenue per dimension member, including members with no trades."""
    measures = {
        "n_trades": count("*"),
        "net_quantity": F.sum("quantity"),
        "revenue": F.sum(when(col("action") == "sell", col("transaction_value"))),
    }
    totals = (
        _read_fact_references(snapshot)
        .groupBy("dimension", "member_key")
        .agg(*(measures[name].alias(name) for name in measures))
    )
    return (
        _read_dimension_members(snapshot)
        .join(totals, ["dimension", "member_key"], "left")
        .select(
            "dimension",
            "member_id",
            "name",
            *(coalesce(name, lit(0)).alias(name) for name in measures),
        )
    )


def _key(member_id: Column) -> Column:
    return coalesce(member_id.cast("string"), lit(UNKNOWN_MEMBER_KEY))


def _build_dimension_members(catalog: DataFrame) -> DataFrame:
    """Return each member id with its most frequent name (lowest on ties), plus one unknown member per dimension."""
    member_structs = [
        struct(
            lit(name).alias("dimension"),
            col(id_column).alias("member_id"),
            col(name_column).alias("name"),
        )
        for name, (id_column, name_column) in DIMENSIONS.items()
    ]
    most_frequent_name = F.min(
        when(col("name").isNotNull(), struct(-col("count"), "name"))
    )["name"]
    known_members = (
        catalog.select(inline(array(*member_structs)))
        .where(col("member_id").isNotNull())
        .groupBy("dimension", "member_id", "name")
        .count()
        .groupBy("dimension", "member_id")
        .agg(most_frequent_name.alias("name"))
    )
    unknown_members = catalog.sparkSession.range(1).select(
        explode(lit(list(DIMENSIONS))).alias("dimension")
    )
    return union_by_name(known_members, unknown_members).select(
        "dimension", _key(col("member_id")).alias("member_key"), "member_id", "name"
    )


def _read_dimension_members(snapshot: Snapshot) -> DataFrame:
    return union_by_name(
        *(snapshot.read(name).withColumn("dimension", lit(name)) for name in DIMENSIONS)
    )


def _read_fact_references(snapshot: Snapshot) -> DataFrame:
    foreign_keys = create_map(
        *(expr for name in DIMENSIONS for expr in (lit(name), col(f"{name}_key")))
    )
    return snapshot.read(FACTS).select(
        "*", explode(foreign_keys).alias("dimension", "member_key")
    )
