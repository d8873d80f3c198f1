"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Vectors and queries are first mapped to a unit sphere with one extra dimension, where a higher inner product means a
shorter distance (Bachrach et al., RecSys 2014). Each point is then assigned to the cell of its nearest pivot. Compact
per-cell statistics bound the distance from a cell's queries to their nearest neighbours. Query cells are packed into
groups, and a vector is replicated only to the groups whose bounds it satisfies (Lu, Shen, Chen and Ooi, "Efficient
processing of k nearest neighbor joins using MapReduce", VLDB 2012).

Each group's vectors are split into blocks, so every task multiplies two matrices of bounded size even if cells are
skewed. The choice of pivots affects only the amount of replication. The bounds prune little on unclustered data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    forall,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from cellarbook.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MAX_PIVOTS = 512
# Target maximum number of matrix elements in a query group or vector block.
BLOCK_VALUES = 2**21
MIN_BLOCK_ROWS = 256

_VALUES_PER_BATCH = 2**20
# Added to every bound to absorb rounding error. Distances on the sphere are at most 2.
_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)


def top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Return each query's top ``k`` vectors (all, if fewer) as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Self-matches are excluded, and ties are
    broken by the smaller id. If both inputs hold integers, scores are exact longs that saturate on overflow.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Ids are deduplicated by keeping
    the lexicographically greatest vector. Shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    kind = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    (queries, query_stats), (vectors, vector_stats) = _filter_valid_vectors(
        queries, kind
    ), _filter_valid_vectors(vectors, kind)
    schema = f"query_id long, vec_id long, score {kind}"

    candidates = vectors.sparkSession.createDataFrame([], schema)
    if query_stats["count"] and vector_stats["count"]:
        sphere = _UnitSphereTransform(
            max(query_stats["width"], vector_stats["width"], 1),
            vector_stats["longest"] or 1.0,
        )
        num_partitions = get_shuffle_partitions(vectors.sparkSession)
        balanced_side = max(
            MIN_BLOCK_ROWS,
            math.isqrt(query_stats["count"] * vector_stats["count"] // num_partitions),
        )
        side = block_rows or min(balanced_side, math.ceil(BLOCK_VALUES / sphere.width))
        tiled_dfs = _tiled(
            queries,
            vectors,
            sphere,
            min(MAX_PIVOTS, 2 * math.isqrt(vector_stats["count"])),
            side,
            k,
        )

        def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            return _compute_tile_top_k(tile_queries, tile_vectors, sphere.width, k)

        left, right = (df.groupBy("group", "block") for df in tiled_dfs)
        candidates = left.cogroup(right).applyInArrow(search_tile, schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _UnitSphereTransform:
    """Maps vectors with at most ``width`` dimensions and a norm of at most ``longest`` onto the unit sphere."""

    width: int
    longest: float

    def vector_points(self, embeddings: pa.Array) -> np.ndarray:
        scaled = _to_matrix(embeddings, self.width) / self.longest
        return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])

    def query_points(self, embeddings: pa.Array) -> np.ndarray:
        """Normalise queries to unit length. A zero query scores all vectors equally, so it stays at the origin."""
        points = _to_matrix(embeddings, self.width + 1).astype(np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        return points / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class _CellStats:
    """The point count and radius (maximum distance to the pivot) of each Voronoi cell."""

    counts: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, assignments: DataFrame, pivot_count: int) -> _CellStats:
        counts = np.zeros(pivot_count, np.int64)
        radii = np.zeros(pivot_count)
        for cell, count, radius in (
            assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            counts[cell], radii[cell] = count, radius
        return cls(counts, radii)


class _QueryGroups:
    """Query cells ordered by proximity and split into groups of ``side`` queries, with their pruning bounds."""

    def __init__(
        self,
        pivots: np.ndarray,
        cell_stats: _CellStats,
        pivot_neighbours: pa.Table,
        k: int,
        side: int,
    ):
        self._pivots, self._side = pivots, side
        self._between = _compute_distances(pivots, pivots)
        self._chain = _nearest_neighbour_chain(
            self._between, np.flatnonzero(cell_stats.counts)
        )
        counts = cell_stats.counts[self._chain]
        ends = counts.cumsum()
        self.first_places = np.zeros(len(pivots), np.int64)
        self.first_places[self._chain] = ends - counts
        group_starts = np.arange(0, ends[-1], side)
        self._first_cells = np.searchsorted(ends, group_starts, side="right")
        self._cell_ends = np.searchsorted(ends - counts, group_starts + side)

        # By the triangle inequality via two pivots, k + 1 vectors lie within this distance. One may be a self-match.
        upper_bounds = (
            self._between[self._chain][:, pivot_neighbours["cell"].to_numpy()]
            + pivot_neighbours["distance"].to_numpy()
        )
        self._limits = (
            cell_stats.radii[self._chain]
            + np.sort(upper_bounds, axis=1)[:, : k + 1][:, -1]
            + _TOLERANCE
        )
        self._reaches = self._limits + cell_stats.radii[self._chain]

    def __len__(self) -> int:
        return len(self._first_cells)

    def blocks(self, cell_stats: _CellStats) -> np.ndarray:
        """Return the number of blocks each group needs to hold all vectors of the cells within its search radius."""
        in_range = (
            self._between[:, self._chain] - cell_stats.radii[:, None] <= self._reaches
        )
        return (
            np.ceil(cell_stats.counts @ self._any_per_group(in_range) / self._side)
            .clip(1)
            .astype(np.int64)
        )

    def needing(self, points: np.ndarray) -> pa.Array:
        """Return each vector's target groups: those with a cell where it survives radius and hyperplane pruning."""
        distances = _compute_distances(points, self._pivots)
        nearest_cells = distances.argmin(axis=1)
        query_pivot_distances = distances[:, self._chain]
        squared_distance_diff = (
            query_pivot_distances**2 - distances.min(axis=1, keepdims=True) ** 2
        )
        near_hyperplane = (
            squared_distance_diff
            <= 2 * self._between[nearest_cells][:, self._chain] * self._limits
            + _TOLERANCE
        )
        rows, groups = np.nonzero(
            self._any_per_group(
                near_hyperplane & (query_pivot_distances <= self._reaches)
            )
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(points) + 1)), groups
        )

    def _any_per_group(self, cell_mask: np.ndarray) -> np.ndarray:
        prefix_sums = np.pad(cell_mask.cumsum(axis=1), ((0, 0), (1, 0)))
        return prefix_sums[:, self._cell_ends] > prefix_sums[:, self._first_cells]


def _filter_valid_vectors(df: DataFrame, kind: str) -> tuple[DataFrame, dict[str, Any]]:
    """Return valid rows deduplicated by id, with their ``count``, maximum ``width`` and maximum norm (``longest``)."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return materialize_with_metrics(
        df.select(col("vec_id").cast("long"), col("embedding").cast(f"array<{kind}>"))
        .where(col("vec_id").isNotNull() & is_finite)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding")),
        width=F.max(size("embedding")),
        longest=F.max(sqrt(squared_norm)),
    )


def _tiled(
    queries: DataFrame,
    vectors: DataFrame,
    sphere: _UnitSphereTransform,
    pivot_count: int,
    side: int,
    k: int,
) -> tuple[DataFrame, DataFrame]:
    """Key both inputs by ``group`` and ``block``, so each candidate query-vector pair falls in exactly one tile."""
    pivot_sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(pivot_count)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    pivots = np.unique(sphere.vector_points(pivot_sample), axis=0)
    queries = materialize(_assign_nearest_pivot(queries, sphere.query_points, pivots))
    vector_cells = materialize(
        _assign_nearest_pivot(vectors, sphere.vector_points, pivots).select(
            "cell", "distance"
        )
    )
    distance_rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    pivot_neighbours = (
        vector_cells.withColumn("closeness", distance_rank)
        .where(col("closeness") <= k + 1)
        .toArrow()
    )
    query_cell_stats = _CellStats.of(queries, len(pivots))
    groups = _QueryGroups(pivots, query_cell_stats, pivot_neighbours, k, side)

    num_blocks = _lookup_by_index(
        groups.blocks(_CellStats.of(vector_cells, len(pivots))), "group"
    )
    position = _lookup_by_index(groups.first_places, "cell") + pmod(
        xxhash64("vec_id"), _lookup_by_index(query_cell_stats.counts, "cell")
    )
    tiled_queries = queries.withColumn("group", floor(position / side)).select(
        "group",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        "vec_id",
        "embedding",
    )
    target_groups = _apply_in_batches(
        lambda batch: groups.needing(sphere.vector_points(batch)),
        "array<long>",
        len(groups),
    )
    tiled_vectors = vectors.withColumn("group", explode(target_groups)).select(
        "group",
        pmod(xxhash64("vec_id"), num_blocks).alias("block"),
        "vec_id",
        "embedding",
    )
    return tiled_queries, tiled_vectors


def _assign_nearest_pivot(
    df: DataFrame, to_points: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    """Add the ``cell`` of the nearest pivot, and the ``distance`` to it."""

    def find_nearest_pivot(embeddings: pa.Array) -> pa.Array:
        distances = _compute_distances(to_points(embeddings), pivots)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
        )

    nearest = _apply_in_batches(find_nearest_pivot, "cell long, distance double")
    return df.withColumns({"cell": nearest["cell"], "distance": nearest["distance"]})


def _apply_in_batches(
    func: Callable[[pa.Array], pa.Array], result_type: str, values_per_row: int = 0
) -> Column:
    """Apply ``func`` to the embeddings in small batches to bound the size of intermediate matrices."""
    batch_size = math.ceil(_VALUES_PER_BATCH / max(values_per_row, MAX_PIVOTS))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch[start : start + batch_size])
            for batch in batches
            for start in range(0, len(batch), batch_size)
        )

    return arrow_udf(map_batches, result_type)("embedding")


def _lookup_by_index(values: np.ndarray, index: str) -> Column:
    return get(
        from_json(lit(str(values.tolist())), "array<long>"), col(index).cast("int")
    )


def _compute_tile_top_k(
    queries: pa.Table, vectors: pa.Table, width: int, k: int
) -> pa.Table:
    """Find each query's top k + 1 vectors within one tile, then drop self-matches."""
    vectors = vectors.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    left, right = (
        _to_matrix(table["embedding"].combine_chunks(), width)
        for table in (queries, vectors)
    )
    score_type = left.dtype
    # Doubles represent integers exactly up to 2**53. Beyond that, fall back to arbitrary-precision Python integers.
    score_bound = width * math.prod(
        np.abs(matrix.astype(np.float64)).max(initial=0) for matrix in (left, right)
    )
    exact_type = object if score_type.kind == "i" and score_bound >= 2**53 else float
    left, right = left.astype(exact_type), right.astype(exact_type)

    results = [(query_ids[:0], vector_ids[:0], np.empty(0, score_type))]
    num_candidates = min(k + 1, len(right))
    batch_size = math.ceil(_VALUES_PER_BATCH / max(len(right), 1))
    for start in range(0, len(left) if num_candidates else 0, batch_size):
        scores = left[start : start + batch_size] @ right.T
        if scores.dtype == object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        cutoff = np.partition(scores, -num_candidates, axis=1)[:, [-num_candidates]]
        above_cutoff = scores > cutoff
        at_cutoff = scores == cutoff
        max_ties = num_candidates - above_cutoff.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above_cutoff
            | (at_cutoff & (at_cutoff.cumsum(axis=1, dtype=np.int32) <= max_ties))
        )
        results.append(
            (
                query_ids[start + rows],
                vector_ids[columns],
                scores[rows, columns].astype(score_type),
            )
        )
    result_query_ids, result_vector_ids, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {"query_id": result_query_ids, "vec_id": result_vector_ids, "score": scores}
    ).filter(result_query_ids != result_vector_ids)


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(embeddings), width), values.dtype)
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _compute_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1, keepdims=True)
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(squared_distances.clip(0))


def _nearest_neighbour_chain(
    pivot_distances: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    chain, unvisited = [cells[0]], list(cells[1:])
    while unvisited:
        chain.append(unvisited.pop(pivot_distances[chain[-1], unvisited].argmin()))
    return np.array(chain)
