"""Diff the published output tables of two runs of the batch job."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide, when

from cellarbook.functions.numbers import sum_or_zero
from cellarbook.logs.lines import MERGED_LOG
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.copies import repeat_rows
from cellarbook.operators.nested import column_named
from cellarbook.plans.etl import OUTPUT_TOTALS
from cellarbook.sales import brands
from cellarbook.session import materialize, observe_metrics, run_concurrently
from cellarbook.sources.manifest import read_published
from cellarbook.sources.store import Store

CSV_OUTPUTS = tuple(output for output in OUTPUT_TOTALS if output != MERGED_LOG)
# Relative tolerance for floating-point sums, which vary with summation order.
TOTALS_TOLERANCE = 1e-9

_COUNT_COLUMNS = ("n_before", "n_after")


def read_published_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the CSV outputs currently listed in the manifest in ``root``. They stay readable after later runs."""
    return {output: read_published(spark, root, output) for output in CSV_OUTPUTS}


def compare_runs(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], store: Store
) -> DataFrame:
    """Return before, after, added and removed row counts per output, including duplicates.

    A modified row counts as both removed and added. Differing rows are written to the table
    ``<output>_changes`` in ``store``, with ``change`` set to added or removed.
    """
    delta = col("n_after") - col("n_before")
    count_exprs = {
        **{name: col(name) for name in _COUNT_COLUMNS},
        "n_added": delta,
        "n_removed": -delta,
    }
    metric_exprs = {
        name: sum_or_zero(greatest(expr, lit(0))) for name, expr in count_exprs.items()
    }

    def diff_output(output: str) -> tuple[DataFrame, dict[str, int]]:
        has_totals = output in (brands.RANKING, brands.TOP_BRANDS)
        baseline = (
            _align_totals_within_tolerance(before[output], after[output])
            if has_totals
            else before[output]
        )
        # Most rows are unchanged, so count them with observed metrics and materialize only the differences.
        row_counts, observation = observe_metrics(
            _count_row_occurrences(baseline, after[output]), **metric_exprs
        )
        return materialize(row_counts.where(delta != 0)), observation.get

    diffs = dict(
        zip(
            before,
            run_concurrently(
                store.spark, *(partial(diff_output, output) for output in before)
            ),
        )
    )
    with store.transaction() as transaction:
        for output, (diff, _) in diffs.items():
            changed = diff.withColumns(
                {
                    "change": when(delta > 0, "added").otherwise("removed"),
                    "_n": F.abs(delta),
                }
            )
            transaction.replace(
                f"{output}_changes", repeat_rows(changed.drop(*_COUNT_COLUMNS), "_n")
            )

    counts = {
        name: [metrics[name] for _, metrics in diffs.values()] for name in metric_exprs
    }
    return store.spark.createDataFrame(pa.table({"output": list(diffs), **counts}))


def _count_row_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in ``before`` and ``after``."""
    rows = union_by_name(
        *(
            df.withColumn(name, lit(1))
            for df, name in zip((before, after), _COUNT_COLUMNS)
        )
    )
    columns = [
        column_named(name) for name in rows.columns if name not in _COUNT_COLUMNS
    ]
    return rows.groupBy(*columns).agg(
        *(count(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _align_totals_within_tolerance(before: DataFrame, after: DataFrame) -> DataFrame:
    """Replace each old brand total with the new one where they differ only by rounding error."""
    old = col("old.transaction_value")
    new = col("new.transaction_value")
    join_condition = [
        col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in brands.BRAND_AND_SKU
    ]
    aligned_total = when(
        F.abs(try_divide(new, old) - 1) <= TOTALS_TOLERANCE, new
    ).otherwise(old)
    joined = before.alias("old").join(after.alias("new"), join_condition, "left")
    return joined.select(
        *(f"old.{key}" for key in brands.BRAND_AND_SKU),
        aligned_total.alias("transaction_value"),
    )
