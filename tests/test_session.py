"""Tests for session helpers, including the shared folder for intermediate results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellarbook.session import (
    CHECKPOINT_SETTING,
    materialize_with_metrics,
    create_scratch_folder,
    get_shared_folder,
    run_concurrently,
    temporary_defaults,
)
from cellarbook.sources.location import Location


def test_checkpoints_and_scratch_folders_are_created_in_shared_folder(spark):
    shared_folder = Location(spark, get_shared_folder(spark))
    existing_names = set(shared_folder.names())
    df, metrics = materialize_with_metrics(spark.range(5), total=F.sum("id"))
    assert (df.count(), metrics) == (5, {"count": 5, "total": 10})
    assert any(
        name.startswith("rdd-") for name in set(shared_folder.names()) - existing_names
    )
    assert create_scratch_folder(spark, "test").startswith(shared_folder.uri)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_defaults_respect_user_config_and_are_reverted(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with temporary_defaults(spark, {configured_key: 3, unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1k",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
