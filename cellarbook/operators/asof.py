"""As-of joins: match each row to the event in effect at its timestamp, without generating all row-event pairs.

Rows and events are unioned into one series per key, and the matching event is forward-filled. The
cost is linear in the input size, whereas an inequality join would be quadratic per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from cellarbook.operators.combining import aggregate_by, union_by_name
from cellarbook.operators.joins import prune_history
from cellarbook.operators.series import (
    RunningAggregate,
    Series,
    running_max,
    running_sum,
)
from cellarbook.session import materialize_with_metrics


def accumulate_events(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **aggregates: RunningAggregate,
) -> Series:
    """Return ``df`` as a series, with running aggregates over the events for each row's key.

    Both inputs must have the columns ``keys`` and ``time_col``, and no others in common. Events with a
    null timestamp are ignored.
    """
    combined = union_by_name(
        df.withColumn("_is_row", lit(True)), events.where(col(time_col).isNotNull())
    )
    return (
        Series.of(combined, keys, [time_col])
        .running(**aggregates)
        .where(col("_is_row"))
    )


def asof_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to the maximum value among its key's events at or before its timestamp.

    Every column of ``events`` other than ``keys`` and ``time_col`` is a value column. To get the latest event,
    use a struct that starts with the event time and its tie-breakers. No row is dropped or
    duplicated; a row with a null timestamp or no prior event gets null.
    """
    value_cols = [name for name in events.columns if name not in (*keys, time_col)]
    series = accumulate_events(
        df, events, keys, time_col, **{name: running_max(name) for name in value_cols}
    )
    return series.rows.select(*df.columns, *value_cols)


def bitemporal_asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    arrival_col: str,
) -> DataFrame:
    """As-of join on event time and arrival time: an event is eligible if neither is later than the row's.

    An event with a null ``arrival_col`` is treated as always known. One pass in arrival order resolves every row
    that arrives before any event with a later ``time_col``. Only the remaining, late rows need a second pass.
    """
    value_cols = [
        name for name in events.columns if name not in (*keys, time_col, arrival_col)
    ]
    combined = union_by_name(
        df.withColumn("_row", monotonically_increasing_id()),
        events.where(col(time_col).isNotNull()),
    )
    is_event = col("_row").isNull()
    is_late = col("_is_late")
    by_arrival = Series.of(combined, keys, [arrival_col]).running(
        _number=running_sum((is_event & col(arrival_col).isNotNull()).cast("long")),
        _newest=running_max(when(is_event, col(time_col))),
        **{f"_best_{name}": running_max(name) for name in value_cols},
    )
    all_eligible = col("_newest") <= col(time_col)
    first_pass, metrics = materialize_with_metrics(
        by_arrival.rows.select(
            *df.columns,
            *(
                when(is_event, col(name))
                .when(all_eligible, col(f"_best_{name}"))
                .alias(name)
                for name in value_cols
            ),
            coalesce(~is_event & ~all_eligible, lit(False)).alias("_is_late"),
            "_row",
            "_number",
        ),
        late=count_if(is_late),
        highest=F.max("_number"),
    )
    result = first_pass.where(~is_event & ~is_late)
    if metrics["late"]:
        late_rows = first_pass.where(is_late).drop(*value_cols)
        sequenced_events = first_pass.where(is_event).select(
            *keys, time_col, *value_cols, "_number"
        )
        result = union_by_name(
            result,
            _asof_join_by_sequence(
                late_rows,
                metrics["late"],
                sequenced_events,
                keys,
                time_col,
                metrics["highest"],
            ),
        )
    return result.select(*df.columns, *value_cols)


def _asof_join_by_sequence(
    df: DataFrame,
    row_count: int,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_seq_num: int,
) -> DataFrame:
    """As-of join each of ``row_count`` rows to only the events whose ``_number`` is at most its own.

    One number is less than another if, at exactly one bit, it has 0 where the other has 1 and the higher bits
    match. This turns the inequality into an equality on a bit prefix, which a regular as-of join handles by
    replicating each row O(log n) times. Events numbered 0 appear once, under a root prefix that every row matches.
    """
    value_cols = [
        name for name in events.columns if name not in (*keys, time_col, "_number")
    ]
    seq_num = col("_number")
    root_prefix = array(lit(0).cast("long"))
    n_bits = max(1, max_seq_num.bit_length())

    def explode_prefixes(table: DataFrame, prefixes: Column) -> DataFrame:
        return (
            table.withColumn("_branch", explode(prefixes))
            .where(col("_branch").isNotNull())
            .drop("_number")
        )

    probes = explode_prefixes(
        df, concat(root_prefix, _bit_prefixes(seq_num, n_bits, digit=1))
    )
    candidates = explode_prefixes(
        events,
        when(seq_num == 0, root_prefix).otherwise(
            _bit_prefixes(seq_num - 1, n_bits, digit=0)
        ),
    )
    join_keys = [*keys, "_branch"]
    matches = asof_join(
        probes,
        prune_history(candidates, probes, row_count * (n_bits + 1), join_keys),
        join_keys,
        time_col,
    )
    return aggregate_by(
        matches,
        [name for name in probes.columns if name != "_branch"],
        dict.fromkeys(value_cols, F.max),
    )


def _bit_prefixes(number: Column, n_bits: int, digit: int) -> Column:
    """For each bit of ``number``, return the higher bits with a leading 1 if it equals ``digit``, otherwise null."""
    with_leading_bit = number + (1 << n_bits)
    return array(
        *(
            when(
                bit_get(with_leading_bit, lit(bit)) == digit,
                shiftright(with_leading_bit, bit + 1),
            )
            for bit in range(n_bits)
        )
    )
