"""Spark session helpers and the shared directory in which jobs store intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cellarbook.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Checkpointing serializes every row, and the default Java serializer is slow.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # A run compiles several hundred generated classes, and a stream needs the same ones for every micro-batch.
    # Cache them and share them across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from spark-submit unless provided."""
    builder = SparkSession.builder.appName("cellarbook").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that the user has not set explicitly.

    The settings are visible to other threads, so they must only affect performance.
    """
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def read_with_defaults(
    spark: SparkSession,
    settings: Mapping[str, str | int],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Open a file source with ``read_fn``, pinning to it the ``settings`` that the user has not set explicitly.

    A source reads its session's config whenever it lists or scans files, which a stream does long after startup.
    It is therefore opened in a copy of ``spark``. The returned DataFrame, and any query on it, belongs to ``spark``.
    """
    source_session = spark.newSession()
    view_name = f"source_{uuid.uuid4().hex}"
    for key, value in {
        **settings,
        **spark.conf.getAll,
    }.items() - source_session.conf.getAll.items():
        source_session.conf.set(key, value)
    read_fn(source_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        Location(spark, configured_dir).uri
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = Location(
            spark, f"file:{tempfile.gettempdir()}/cellarbook-{uuid.uuid4().hex}"
        )
        temp_dir.make_temporary_folder()
        sc.setCheckpointDir(temp_dir.uri)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = (
        Location(spark, get_shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return scratch_dir.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so readers benefit from column pruning and predicate pushdown.

    Unlike a checkpoint, the files are not cleaned up until the application exits.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``count`` and the given aggregates during the first action on ``rows``."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"count": count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *metric_cols), observation


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute ``count`` and the given aggregates in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
