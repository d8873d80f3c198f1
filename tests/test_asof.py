"""Test as-of joins against a brute-force reference implementation."""

from __future__ import annotations

import random

from pyspark.sql.functions import struct

from cellarbook.operators.asof import asof_join, bitemporal_asof_join
from tests.builders import table
from tests.comparison import assert_same_rows

KEYS = ["hot", "hot", "hot", "a", "b"]


def test_asof_join_matches_latest_event_and_preserves_all_rows(spark, tiny_slices):
    rng = random.Random(1)
    rows = [
        (rng.choice([*KEYS, "unquoted"]), rng.choice([None, *range(60)]))
        for _ in range(200)
    ]
    events = [
        (rng.choice(KEYS), rng.choice([None, *range(5, 50, 3)]), event_id)
        for event_id in range(60)
    ]

    joined_df = asof_join(
        table(spark, "key string, time int", rows),
        table(spark, "key string, time int, number int", events).select(
            "key", "time", struct("time", "number").alias("event")
        ),
        ["key"],
        "time",
    )

    def get_latest_event_id(key: str, time: int | None) -> int | None:
        candidates = [
            (event_time, event_id)
            for event_key, event_time, event_id in events
            if event_key == key
            and None not in (event_time, time)
            and event_time <= time
        ]
        return max(candidates)[1] if candidates else None

    assert_same_rows(
        joined_df.select("key", "time", "event.number"),
        [(*row, get_latest_event_id(*row)) for row in rows],
    )


def test_bitemporal_asof_join_matches_latest_known_event(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), rng.randrange(30), rng.randrange(-2, 40)) for _ in range(300)
    ]
    events = [
        (rng.choice(KEYS), rng.randrange(30), rng.choice([None, *range(32)]), event_id)
        for event_id in range(200)
    ]

    joined_df = bitemporal_asof_join(
        table(spark, "key string, time int, known int", rows),
        table(spark, "key string, time int, known int, number int", events).select(
            "key", "time", "known", struct("time", "number").alias("event")
        ),
        ["key"],
        "time",
        "known",
    )

    def get_latest_event_id(key: str, time: int, knowledge_time: int) -> int | None:
        candidates = [
            (event_time, event_id)
            for event_key, event_time, known_since, event_id in events
            if event_key == key
            and event_time <= time
            and (known_since is None or known_since <= knowledge_time)
        ]
        return max(candidates)[1] if candidates else None

    assert_same_rows(
        joined_df.select("key", "time", "known", "event.number"),
        [(*row, get_latest_event_id(*row)) for row in rows],
    )
