"""Running aggregates by key and time that avoid processing a hot key in a single task.

A window partitioned by SKU sends all rows of the busiest SKU to a single task, and adaptive
execution cannot split it. :class:`Series` range-partitions such keys into slices at sampled quantiles of the
sort order. Windows run per slice, and each result is then combined with the aggregate of the preceding slices.
These offsets take one row per slice, so ordinary keys cost one shuffle and hot keys only slightly more.

Boundaries cannot separate rows that tie in the sort order, such as duplicates. If there are many, however, a
boundary falls exactly on them. They share the same aggregates, so they read them from that slice's offset row
and are salted across tasks.

Sampling only determines the slice boundaries. Results are exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cellarbook.operators.columns import with_column_once
from cellarbook.session import materialize_with_metrics, get_shuffle_partitions

# Session config key for the minimum number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.cellarbook.minSliceRows"
MIN_SLICE_ROWS = 100_000
SLICES_PER_SHUFFLE_PARTITION = 8
# Caps the sample, the boundary array and the broadcast of slice offsets, regardless of input size.
MAX_SLICES = 16_384
SAMPLE_ROWS_PER_SLICE = 20
ROWS_PER_SALT = 20_000

SLICE = "_slice"
_SALT = "_salt"
_DUMMY_KEY = "_only_key"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the current row and all preceding rows with the same key.

    The frame includes rows that tie in the sort order. ``backward`` uses the following rows instead.
    ``exclusive`` excludes the current row and requires an order without ties.
    """

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    backward: bool = False
    exclusive: bool = False

    def overall(self) -> Column:
        """Return the aggregate over a whole group."""
        return self.aggregate(self.value)

    def over(self, partition_cols: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a window expression."""
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(desc if self.backward else asc, order)
        )
        if self.exclusive:
            return self.overall().over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        return self.overall().over(window.rangeBetween(Window.unboundedPreceding, 0))


def running_sum(
    value: Column | str, *, backward: bool = False, exclusive: bool = False
) -> RunningAggregate:
    """Build a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        F.sum, lambda a, b: coalesce(a + b, a, b), value, backward, exclusive
    )


def running_max(
    value: Column | str, *, backward: bool = False, exclusive: bool = False
) -> RunningAggregate:
    """Build a running maximum. For structs that start with a timestamp, this selects the latest one."""
    return RunningAggregate(F.max, greatest, value, backward, exclusive)


def running_min(
    value: Column | str, *, backward: bool = False, exclusive: bool = False
) -> RunningAggregate:
    """Build a running minimum. Run backward over structs that start with a timestamp, this selects the next one."""
    return RunningAggregate(F.min, least, value, backward, exclusive)


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys``, sorted by ``order`` and split into slices of bounded size.

    Create one with :meth:`of`, chain transformations and read :attr:`rows`. All steps share one shuffle.

    In :attr:`sliced`, the ``SLICE`` column is 0 for keys that are not split. Slices of hot keys have
    unique IDs that increase with the sort order: odd for rows exactly on a boundary, even for rows
    between two boundaries.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_hot_key: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Series:
        """Materialize ``df`` and slice its hot keys. Without keys, all rows form one series."""
        if not keys:
            df = df.withColumn(_DUMMY_KEY, lit(True))
            keys = [_DUMMY_KEY]
        df, metrics = materialize_with_metrics(df)
        boundaries, n_boundaries = _find_slice_boundaries(
            df.select(*keys, *order), keys, metrics["count"]
        )
        sliced = (
            _with_slice(df, keys, order, boundaries.scalar(), n_boundaries)
            if n_boundaries
            else df.withColumn(SLICE, lit(0))
        )
        # Materialized rows keep their order, so a retried task assigns the same salts.
        salt = when(
            _is_boundary_slice(), floor(monotonically_increasing_id() / ROWS_PER_SALT)
        )
        return cls(
            sliced.withColumn(_SALT, salt),
            tuple(keys),
            tuple(order),
            has_hot_key=n_boundaries > 0,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal partitioning columns."""
        return self.sliced.drop(_DUMMY_KEY, SLICE, _SALT)

    @property
    def slice_columns(self) -> list[str]:
        """The window partition columns of :attr:`sliced`."""
        return [*self.keys, SLICE, _SALT]

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns other than the key and sort columns."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def where(self, condition: Column) -> Series:
        """Keep the rows that satisfy ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add or replace one column for each running aggregate."""
        within_slice = {
            f"_within_{name}": agg.over(self.slice_columns, self.order)
            for name, agg in aggregates.items()
        }
        df = self.sliced.withColumns(within_slice)
        results = {name: col(f"_within_{name}") for name in aggregates}
        if self.has_hot_key:
            df = df.join(
                broadcast(self._carried(aggregates)),
                col(SLICE) == col("_carried_to"),
                "left",
            )
            results = {
                name: aggregates[name].combine(
                    when(~_is_boundary_slice(), partial), col(f"_carried.{name}")
                )
                for name, partial in results.items()
            }
        return replace(
            self,
            sliced=df.withColumns(results).drop(
                "_carried_to", "_carried", *within_slice
            ),
        )

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return each hot-key slice's offset: the aggregate of preceding slices, including itself if on a boundary."""
        per_slice = (
            self.sliced.where(col(SLICE) > 0)
            .groupBy(*self.keys, SLICE)
            .agg(*(agg.overall().alias(name) for name, agg in aggregates.items()))
        )

        def compute_offset(name: str, agg: RunningAggregate) -> Column:
            on_boundary = replace(agg, value=name).over(self.keys, [SLICE])
            between_boundaries = replace(agg, value=name, exclusive=True).over(
                self.keys, [SLICE]
            )
            return (
                when(_is_boundary_slice(), on_boundary)
                .otherwise(between_boundaries)
                .alias(name)
            )

        offsets = struct(
            *(compute_offset(name, agg) for name, agg in aggregates.items())
        )
        return per_slice.select(
            col(SLICE).alias("_carried_to"), offsets.alias("_carried")
        )


def _is_boundary_slice() -> Column:
    return col(SLICE).bitwiseAND(1) == 1


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> tuple[DataFrame | None, int]:
    """Return a single-row DataFrame with the sorted hot-key boundaries in ``cuts``, and the number of boundaries.

    A key is hot if it spans two consecutive sampled quantiles. It gets a boundary at the later one, plus a lower
    bound whose null sort columns order it first within the key.
    """
    conf = df.sparkSession.conf
    n_slices = min(
        row_count // int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        get_shuffle_partitions(df.sparkSession) * SLICES_PER_SHUFFLE_PARTITION,
        MAX_SLICES,
    )
    if n_slices < 2:
        return None, 0

    def matches_previous_key(quantile: Column, index: Column) -> Column:
        return (index > 0) & (
            _extract_key(quantile, keys)
            == _extract_key(get("quantiles", index - 1), keys)
        )

    def get_key_lower_bound(boundary: Column) -> Column:
        return struct(
            *(
                when(lit(name in keys), boundary[name]).alias(name)
                for name in df.columns
            )
        )

    stride = min(SAMPLE_ROWS_PER_SLICE, row_count // n_slices)
    quantiles = F.filter(
        sort_array(collect_list(struct("*"))), lambda _, index: index % stride == 0
    )
    boundaries, metrics = materialize_with_metrics(
        df.sample(n_slices * stride / row_count, seed=0)
        .agg(quantiles.alias("quantiles"))
        .select(F.filter("quantiles", matches_previous_key).alias("inner"))
        .select(
            sort_array(concat(transform("inner", get_key_lower_bound), "inner")).alias(
                "cuts"
            )
        ),
        size=F.max(size("cuts")),
    )
    return boundaries, metrics["size"]


def _with_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: Column,
    n_boundaries: int,
) -> DataFrame:
    """Assign each row's slice ID by binary search over ``boundaries``, unrolled so that Spark can compile it."""
    sort_key = struct(*keys, *order)
    position = col(SLICE)
    df = df.withColumn(SLICE, lit(0))
    for stride in (1 << bit for bit in reversed(range(n_boundaries.bit_length()))):
        should_advance = get(boundaries, position + (stride - 1)) <= sort_key
        df = df.withColumn(SLICE, position + when(should_advance, stride).otherwise(0))
    lower_bound = get(boundaries, position - 1)
    slice_id = when(lower_bound == sort_key, 2 * position - 1).when(
        _extract_key(lower_bound, keys) == struct(*keys), 2 * position
    )
    return with_column_once(df, SLICE, slice_id.otherwise(0))


def _extract_key(sort_key: Column, keys: Sequence[str]) -> Column:
    return struct(*(sort_key[key].alias(key) for key in keys))
