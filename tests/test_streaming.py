"""Tests for streaming job state across micro-batches, batch boundary edge cases and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cellarbook.logs.parsing import REJECTED_ENTRIES
from cellarbook.sources.location import NAMES_PER_TASK, Location
from cellarbook.streaming.job import StreamJob
from cellarbook.streaming.logs import OPEN_ENTRY, LogRecords
from cellarbook.streaming.messages import FeedLag, OverdueOrders
from cellarbook.streaming.orders import (
    CLOSED_BURSTS,
    OPEN_BURSTS,
    QUARANTINED_ORDERS,
    HourlyOrderFlow,
    OrderBursts,
)
from cellarbook.streaming.prices import LatestPrices, PricedOrders
from cellarbook.streaming.trades import RECENT_MESSAGES, ExecutedTrades, Inventory
from tests.builders import at, messages, prices, make_trade_messages, write_folder
from tests.comparison import assert_same_rows


@pytest.fixture
def inbox(tmp_path):
    for feed in ("messages", "prices"):
        (tmp_path / "inbox" / feed).mkdir(parents=True)
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, tmp_path, inbox):
    """Return a helper that appends DataFrames to the inbox and runs a new job instance from its checkpoint."""

    def write_and_run(job_class: type[StreamJob], **feeds: DataFrame) -> StreamJob:
        for feed, df in feeds.items():
            df.withColumnRenamed("timestamp", "ts").write.mode("append").parquet(
                str(inbox / feed)
            )
        job = job_class(spark, str(inbox), str(tmp_path / "store"))
        job.catch_up()
        return job

    return write_and_run


@pytest.mark.parametrize("published", [False, True])
def test_commit_failure_does_not_lose_or_duplicate_trades(
    spark, deliver, monkeypatch, published
):
    deliver(
        Inventory,
        messages=messages(
            spark,
            [
                ("a", "2024-01-01", "TRANSACTION", "1"),
                *make_trade_messages("b", "2024-01-01", "buy X 1"),
            ],
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_commit_failure(patch, published)
        deliver(
            Inventory,
            messages=messages(
                spark,
                [
                    ("a", "2024-09-01", "ORDER", "sell X 9"),
                    ("b", None, "TRANSACTION", "1"),
                ],
            ),
        )
    assert_same_rows(deliver(Inventory).result(), [("X", 3, 7, at("2024-09-01"))])


def test_spark_state_is_consistent_after_batch_replay(spark, deliver, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_commit_failure(patch, published=True)
        deliver(LatestPrices, prices=prices(spark, [("X-2", "2024-02-01", None)]))
    job = deliver(LatestPrices, prices=prices(spark, [("X-1", "2024-01-01", 5.0)]))
    assert_same_rows(job.result(), [("X", "X-2", at("2024-02-01"), None, 2)])


def inject_commit_failure(patch: pytest.MonkeyPatch, published: bool) -> None:
    original_move_to = Location.move_to

    def fail_commit(staging_dir: Location, commit_dir: Location) -> None:
        if published:
            original_move_to(staging_dir, commit_dir)
        raise OSError("power cut")

    patch.setattr(Location, "move_to", fail_commit)


def test_complete_log_entry_is_emitted_when_next_entry_starts(spark, tmp_path):
    def ingest_logs(contents: dict[str, str]) -> LogRecords:
        job = LogRecords(
            spark, write_folder(tmp_path / "logs", contents), str(tmp_path / "store")
        )
        job.catch_up()
        return job

    assert ingest_logs({"log_1.txt": "noise\n2024-01-01 00:0"}).result().isEmpty()
    assert (
        ingest_logs({"log_2.txt": "0:00 | ORDER | a | sell\n", "log_3.txt": ""})
        .result()
        .isEmpty()
    )
    assert (
        ingest_logs(
            {"log_4.txt": "X 1\n2024-01-01 00:00:01 | RES", "log_4.tmp": "stray"}
        )
        .result()
        .isEmpty()
    )
    job = ingest_logs(
        {"log_10.txt": "ULT | a\n2024-01-01 00:00:02 | RESPONSE | a | ok"}
    )
    assert_same_rows(job.result().select("details"), [("sell   X 1",)])
    assert_same_rows(
        job.store.read(REJECTED_ENTRIES),
        [("log_4.txt", "2024-01-01 00:00:01 | RESULT | a")],
    )

    for _ in range(2):
        job.finish()
        assert_same_rows(job.result().select("details"), [("sell   X 1",), ("ok",)])
    with pytest.raises(
        StreamingQueryException, match=r"log_5\.txt appeared after log_10\.txt"
    ):
        ingest_logs({"log_5.txt": "late"})


def test_messages_expire_after_exactly_one_week(spark, deliver):
    orders = [
        ("kept", "2024-01-02 00:00:00", "ORDER", "sell X 1"),
        ("gone", "2024-01-01 23:59:59", "ORDER", "sell X 1"),
    ]
    deliver(ExecutedTrades, messages=messages(spark, orders))
    job = deliver(
        ExecutedTrades,
        messages=messages(spark, [("gone", "2024-01-09", "TRANSACTION", "1")]),
    )
    assert job.store.partitions(RECENT_MESSAGES) == ["2024-01-02", "2024-01-09"]
    job = deliver(
        ExecutedTrades,
        messages=messages(spark, [("kept", "2024-01-09", "TRANSACTION", "1")]),
    )
    assert_same_rows(
        job.result().select("trace_id", "matched_at"), [("kept", at("2024-01-09"))]
    )


def test_order_uses_quote_with_same_arrival_time_from_next_batch(spark, deliver):
    order_df = messages(spark, [("a", "2024-01-05", "ORDER", "sell X 2", "2024-01-07")])
    initial_prices_df = prices(
        spark, [("X-1", "2024-01-01", 1.0), ("X-2", "2024-01-06", 9.0)]
    )
    assert (
        deliver(PricedOrders, messages=order_df, prices=initial_prices_df)
        .result()
        .isEmpty()
    )
    job = deliver(
        PricedOrders, prices=prices(spark, [("X-3", "2024-01-03", 3.0, "2024-01-07")])
    )
    job.finish()
    assert_same_rows(job.result().select("market_price", "order_value"), [(3.0, 6.0)])


def test_late_order_merges_two_bursts_and_expired_bursts_close(spark, deliver):
    def make_orders(*event_times: str, received_at: str) -> DataFrame:
        return messages(
            spark,
            [
                ("t", event_time, "ORDER", "sell X 1", received_at)
                for event_time in event_times
            ],
        )

    job = deliver(
        OrderBursts,
        messages=make_orders(
            "2024-01-01 10:10", "2024-01-01 10:40", received_at="2024-01-01 11:00"
        ),
    )
    assert job.result().isEmpty()
    deliver(
        OrderBursts,
        messages=make_orders("2024-01-01 10:20", received_at="2024-01-02 10:20"),
    )
    job = deliver(
        OrderBursts, messages=make_orders("2024-01-05", received_at="2024-01-05")
    )
    assert_same_rows(
        job.store.read(CLOSED_BURSTS),
        [("X", at("2024-01-01 10:10"), at("2024-01-01 10:40"), 3, 3)],
    )
    assert job.store.read(OPEN_BURSTS).count() == 1


def test_undated_and_too_late_orders_are_quarantined(spark, deliver):
    event_times = {
        "in time": "2024-01-01 10:30:00",
        "late": "2024-01-01 10:29:59",
        "undated": None,
    }
    job = deliver(
        HourlyOrderFlow,
        messages=messages(
            spark,
            [
                (trace_id, ts, "ORDER", "buy X 2", "2024-01-02 10:30")
                for trace_id, ts in event_times.items()
            ],
        ),
    )
    assert_same_rows(job.result(), [("X", at("2024-01-01 10:00"), 1, 2, 0)])
    assert_same_rows(
        job.store.read(QUARANTINED_ORDERS).select("trace_id"), [("late",), ("undated",)]
    )


def test_alert_fires_after_deadline_and_records_late_confirmation(spark, deliver):
    def ingest_and_get_alerts(*rows: tuple) -> DataFrame:
        return (
            deliver(OverdueOrders, messages=messages(spark, rows))
            .result()
            .select("trace_id", "confirmed_at")
        )

    assert ingest_and_get_alerts(
        ("a", "2024-01-01 10:00", "ORDER", None),
        (None, "2024-01-01 10:15", "RESULT", None),
    ).isEmpty()
    assert_same_rows(
        ingest_and_get_alerts((None, "2024-01-01 10:15:01", "RESULT", None)),
        [("a", None)],
    )
    assert_same_rows(
        ingest_and_get_alerts(("a", "2024-06-01", "TRANSACTION", None)),
        [("a", at("2024-06-01"))],
    )


def test_feed_lag_includes_out_of_order_file_and_final_hour(spark, deliver):
    def make_messages(*timestamps: tuple[str | None, str]) -> DataFrame:
        return messages(
            spark,
            [
                ("t", logged_at, "RESULT", None, received_at)
                for logged_at, received_at in timestamps
            ],
        )

    deliver(
        FeedLag,
        messages=make_messages(
            ("2024-01-01 10:00", "2024-01-01 10:01"), (None, "2024-06-01 12:00")
        ),
    )
    original_conf = dict(spark.conf.getAll)
    job = deliver(
        FeedLag,
        messages=make_messages(
            ("2024-01-01 10:00", "2024-01-01 10:30"), (None, "2024-06-01 12:59")
        ),
    )
    assert_same_rows(
        job.result(),
        [
            (at("2024-01-01 10:00"), "RESULT", 2, 0, 1, 1800.0),
            (at("2024-06-01 12:00"), "RESULT", 2, 2, 0, None),
        ],
    )
    assert spark.conf.getAll == original_conf


def test_text_before_first_entry_does_not_accumulate_in_state(spark, tmp_path):
    noise_files = {f"log_{i}.txt": "no entry yet " * 100 for i in range(20)}
    job = LogRecords(
        spark, write_folder(tmp_path / "logs", noise_files), str(tmp_path / "store")
    )
    job.catch_up()
    assert job.store.read(OPEN_ENTRY).count() == 2

    entry_prefix = "2024-01-01 00:00:00 | RESULT | a | "
    write_folder(
        tmp_path / "logs",
        {"log_20.txt": f"{entry_prefix}in mid-line\n{entry_prefix}first"},
    )
    job.catch_up()
    job.finish()
    assert_same_rows(job.result().select("details"), [("first",)])


def test_running_stream_packs_small_log_files_into_fewer_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    num_files = 25 * max(spark.sparkContext.defaultParallelism, 8)
    contents = {
        f"log_{i}.txt": f"2024-01-01 00:00:00 | RESULT | a | {i}\n"
        for i in range(num_files)
    }
    job = LogRecords(
        spark, write_folder(tmp_path / "logs", contents), str(tmp_path / "store")
    )
    original_conf = dict(spark.conf.getAll)
    query = job.start()
    try:
        assert spark.conf.getAll == original_conf
        assert query.id in [active_query.id for active_query in spark.streams.active]
        query.processAllAvailable()
    finally:
        query.stop()

    tracker = spark.sparkContext.statusTracker()
    spark_jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(query.runId)
    ]
    stages = [
        tracker.getStageInfo(stage_id)
        for spark_job in spark_jobs
        for stage_id in spark_job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= num_files / 10
    job.finish()
    assert_same_rows(
        job.result().select("details"), [(str(i),) for i in range(num_files)]
    )


def test_large_directory_listing_is_distributed_and_excludes_checksum_files(
    spark, tmp_path
):
    file_names = [f"log_{i}.txt" for i in range(NAMES_PER_TASK + 1)]
    listing_df = Location(
        spark,
        write_folder(tmp_path, dict.fromkeys([*file_names, ".log_1.txt.crc"], "")),
    ).listing()
    assert "LocalRelation" not in listing_df._jdf.queryExecution().analyzed().toString()
    assert sorted(name for (name,) in listing_df.collect()) == sorted(file_names)
