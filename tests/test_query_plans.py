"""Tests for physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import re

import pytest

from cellarbook.jobs import discover_jobs
from cellarbook.operators import joins

JOBS = discover_jobs()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def plans_of(spark, odd_archive, monkeypatch, capsys, configure):
    """Return a function that captures the physical plans of a job's result and checkpoints, with broadcasts disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def capture_plans(job_name: str) -> str:
        JOBS[job_name](spark, odd_archive).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_class, "checkpoint", explain_and_checkpoint)
    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "prune_columns",
        "stitch_log_files",
        "trade_price_range",
        "sku_revenue_pareto",
        "open_order_backlog",
        "unknown_sku_matches",
    ],
)
def test_plans_avoid_cross_joins_global_windows_and_forced_broadcasts(plans_of, name):
    plans = plans_of(name)
    assert not [
        operator
        for operator in (*UNSCALABLE_OPERATORS, "BroadcastExchange")
        if operator in plans
    ]
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plans)


def test_scans_use_predicate_pushdown_and_column_pruning(plans_of):
    plans = plans_of("sum_value_by_brand_sku")
    assert "EqualTo(message_type,ORDER)" in plans
    assert re.search(
        r"EqualTo\(message_type,TRANSACTION\).*ReadSchema: struct<trace_id:string,message_type:string>",
        plans,
    )
    assert (
        "ReadSchema: struct<quote_id:string,ts:timestamp_ntz,price_usd:double>" in plans
    )
    assert (
        "ReadSchema: struct<code:string,brand:struct<id:bigint,name:string>>" in plans
    )


def test_brand_report_pushes_down_time_filters_and_scans_prices_once(plans_of):
    scans = [
        line
        for line in plans_of("sum_value_by_brand_sku").splitlines()
        if "FileScan" in line
    ]
    (quotes_scan,) = (scan for scan in scans if "market_prices" in scan)
    (orders_scan,) = (scan for scan in scans if "EqualTo(message_type,ORDER)" in scan)
    assert "LessThan(ts,2025-01-01T00:00)" in quotes_scan
    assert (
        "GreaterThanOrEqual(ts,2024-01-01T00:00)" in orders_scan
        and "LessThan(ts,2025-01-01T00:00)" in orders_scan
    )
