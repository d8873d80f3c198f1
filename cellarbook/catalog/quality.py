"""Catalog data quality checks, fuzzy SKU matching and entity resolution."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, translate

from cellarbook.functions.text import matching_labels
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.components import connected_components
from cellarbook.operators.joins import splittable_join
from cellarbook.operators.spelling import match_within_one_edit
from cellarbook.session import materialize


def find_catalog_violations(catalog: DataFrame) -> DataFrame:
    """Return one ``rule, subject, n_products`` row per data quality violation.

    Duplicate codes fan out trades in joins, an id with multiple names splits report groups, and an invalid
    code or a missing brand or region drops trades from reports.
    """
    duplicate_codes = (
        catalog.where(col("sku").isNotNull())
        .groupBy("sku")
        .agg(count("*").alias("n_products"))
        .where(col("n_products") > 1)
        .select(
            lit("repeated_code").alias("rule"),
            col("sku").alias("subject"),
            "n_products",
        )
    )
    violation_conditions = {
        "bad_code": col("sku").isNull() | col("sku").rlike(r"(?U)\A\z|\s"),
        "no_brand": col("brand_id").isNull() | col("brand_name").isNull(),
        "no_region": col("region_id").isNull() | col("region_name").isNull(),
    }
    row_violations = catalog.select(
        explode(matching_labels(violation_conditions)).alias("rule"),
        col("id").cast("string").alias("subject"),
        lit(1).cast("long").alias("n_products"),
    )
    ambiguous_names = (
        _find_ambiguous_names(catalog, entity) for entity in ("brand", "region")
    )
    return union_by_name(duplicate_codes, *ambiguous_names, row_violations)


def _find_ambiguous_names(catalog: DataFrame, entity: str) -> DataFrame:
    key = col(f"{entity}_id")
    name = col(f"{entity}_name")
    return (
        catalog.where(key.isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("n_products"),
            (F.min(name) != F.max(name)).alias("is_ambiguous"),
        )
        .where("is_ambiguous")
        .select(
            lit(f"{entity}_names").alias("rule"),
            key.cast("string").alias("subject"),
            "n_products",
        )
    )


def suggest_codes(skus: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows of ``skus`` (one per ``sku``) missing from the catalog, with a suggested correction.

    Candidates are within edit distance 1 after uppercasing ASCII letters. ``suggested_code`` is the candidate
    with the fewest ``edits``, with ties broken by the lowest code.
    """
    codes = catalog.where(col("sku").isNotNull()).select("sku").distinct()
    unmatched = materialize(
        skus.join(codes, "sku", "left_anti").withColumn(
            "word", _upper_ascii(col("sku"))
        )
    )
    code_lookup = materialize(
        codes.groupBy(_upper_ascii(col("sku")).alias("entry")).agg(
            count("*").alias("n_codes"), F.min("sku").alias("suggested_code")
        )
    )
    suggestions = (
        splittable_join(
            match_within_one_edit(unmatched.select("word").distinct(), code_lookup),
            code_lookup,
            ["entry"],
        )
        .groupBy("word")
        .agg(
            F.sum("n_codes").alias("n_candidates"),
            F.min(struct("edits", "suggested_code")).alias("best"),
        )
    )
    return splittable_join(unmatched, suggestions, ["word"], "left").select(
        *skus.columns,
        coalesce("n_candidates", lit(0)).alias("n_candidates"),
        "best.suggested_code",
        "best.edits",
    )


def _upper_ascii(text: Column) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def build_identity_groups(products: DataFrame) -> DataFrame:
    """Group SKUs into connected components by shared product id, following renames transitively.

    Returns each ``sku`` with the lowest SKU in its group and the group size.
    """
    id_sku_pairs = materialize(
        products.where(col("sku").isNotNull()).select("id", "sku").distinct()
    )
    # Link each SKU to the lowest SKU with the same id, which connects them without generating all pairs.
    min_sku_by_id = (
        id_sku_pairs.where(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("sku").alias("a"))
    )
    edges = splittable_join(id_sku_pairs, min_sku_by_id, ["id"]).select(
        "a", col("sku").alias("b")
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "sku")
    )
    groups = components.groupBy("component").agg(
        F.min("sku").alias("group_sku"), count("*").alias("group_size")
    )
    return (
        id_sku_pairs.select("sku")
        .distinct()
        .join(splittable_join(components, groups, ["component"]), "sku", "left")
        .select(
            "sku",
            coalesce("group_sku", "sku").alias("group_sku"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
