"""Connected components by randomized contraction.

In each iteration every node merges into the neighbour with the lowest hash, and the resulting self-loops
are dropped. The graph shrinks by a constant fraction each time, so a chain of any length takes a
logarithmic number of iterations and the later ones are cheap (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cellarbook.operators.joins import splittable_join
from cellarbook.session import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``node, component`` row for each node in the undirected ``edges`` (``a``, ``b``).

    ``component`` is an arbitrary node of the component. Nodes that only have self-loops are omitted.
    """
    merge_history = []
    edges, metrics = materialize_with_metrics(_normalize_edges(edges))
    while metrics["count"]:
        merge_targets = materialize(_find_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merge_targets)
        edges, metrics = materialize_with_metrics(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", merge_targets), "b", merge_targets
                )
            )
        )

    labels = edges.select(col("a").alias("node"), col("b").alias("target")).limit(0)
    for merge_targets in reversed(merge_history):
        labels = _relabel_nodes(merge_targets, "target", labels)
    return labels.withColumnRenamed("target", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("node"))
        for name in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("target"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, merge_targets: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, if it has one."""
    lookup = merge_targets.select(
        col("node").alias(node_col), col("target").alias("_merged")
    )
    return (
        splittable_join(df, lookup, [node_col], "left")
        .withColumn(node_col, coalesce("_merged", node_col))
        .drop("_merged")
    )
