"""Compute anomaly scores for trades using one histogram per feature.

Each feature assigns a trade to a bin. The feature score is the log ratio of the most frequent bin's weight to
that bin's weight, and a trade's score is the sum over all features (Goldstein and Dengel,
"Histogram-based outlier score", KI 2012). The method is unsupervised, and every score is explainable.

Each trace has a total weight of 1, so a trace that is booked thousands of times cannot dominate the
distribution. Bins are logarithmic, which keeps their number small even for extreme values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    ceil,
    col,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    hour,
    lit,
    log,
    log2,
    struct,
    weekday,
    when,
)

from cellarbook.functions.numbers import is_positive_finite, parse_amount
from cellarbook.functions.times import seconds_between
from cellarbook.gateway.traces import COUNT_COLUMNS_BY_TYPE
from cellarbook.operators.joins import broadcast_if_small, splittable_join
from cellarbook.session import materialize
from cellarbook.trades.orders import (
    TRADE_COLUMNS,
    has_message_type,
    is_parsable_order,
    get_traced_orders,
    join_confirmation_amounts,
)
from cellarbook.trades.valuation import with_market_price

ANOMALY_FEATURES = ("size", "hour", "delay", "amount", "sequence")


def compute_anomaly_scores(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return every trade with a score per feature, their sum as ``anomaly_score``, and the ``main_reason``.

    The features are the size relative to the SKU's typical lot, the hour of the week, the delay until the first
    confirmation, the logged amount relative to the market value, and the trace's message sequence.
    """
    binned_trades = materialize(_bin_trade_features(messages, quotes))
    feature_bins = create_map(
        *(expr for feature in ANOMALY_FEATURES for expr in (lit(feature), col(feature)))
    )
    bin_score = log(F.max("weight").over(Window.partitionBy("aspect")) / col("weight"))
    histograms = broadcast_if_small(
        binned_trades.select(explode(feature_bins).alias("aspect", "bin"), "weight")
        .groupBy("aspect", "bin")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("score", bin_score)
    )

    scored_trades = binned_trades
    for feature in ANOMALY_FEATURES:
        histogram = (
            histograms.where(col("aspect") == feature)
            .select("bin", "score")
            .toDF(feature, f"{feature}_score")
        )
        scored_trades = splittable_join(scored_trades, histogram, [feature])
    scores = {feature: col(f"{feature}_score") for feature in ANOMALY_FEATURES}
    top_feature = greatest(
        *(
            struct(score.alias("score"), lit(feature).alias("aspect"))
            for feature, score in scores.items()
        )
    )
    return scored_trades.select(
        *TRADE_COLUMNS,
        *scores.values(),
        sum(scores.values()).alias("anomaly_score"),
        when(top_feature["score"] > 0, top_feature["aspect"]).alias("main_reason"),
    )


def _bin_trade_features(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the trades with their ``weight`` and a bin index per feature. Missing values go into a null bin."""
    orders = get_traced_orders(messages).select(*TRADE_COLUMNS)
    count_bins = [
        ceil(log2(count_if(has_message_type(message_type)) + 1))
        for message_type in COUNT_COLUMNS_BY_TYPE
    ]
    trace_stats = messages.groupBy("trace_id").agg(
        sum(
            count_bin * 100**position
            for position, count_bin in enumerate(reversed(count_bins))
        ).alias("sequence"),
        F.min(when(has_message_type("TRANSACTION"), col("timestamp"))).alias(
            "confirmed_at"
        ),
        count_if(has_message_type("ORDER") & is_parsable_order()).alias("n_orders"),
        count_if(has_message_type("TRANSACTION")).alias("n_confirmations"),
    )
    confirmed_orders = splittable_join(
        orders, trace_stats.where(col("n_confirmations") > 0), ["trace_id"]
    )
    priced_orders = materialize(with_market_price(confirmed_orders, quotes))

    log_lot = log2(F.abs("quantity") + 1.0)
    order_weight = 1 / col("n_orders")
    mean_log_lots = broadcast_if_small(
        priced_orders.groupBy("sku").agg(
            (F.sum(log_lot * order_weight) / F.sum(order_weight)).alias("usual_lot")
        )
    )
    market_value = F.abs("transaction_value")
    deviation_pct = when(
        is_positive_finite(market_value),
        100 * (parse_amount(col("transaction_amount")) / market_value - 1),
    )
    return join_confirmation_amounts(
        splittable_join(priced_orders, mean_log_lots, ["sku"]), messages
    ).select(
        *TRADE_COLUMNS,
        (order_weight / col("n_confirmations")).alias("weight"),
        _bin_index(log_lot - col("usual_lot")).alias("size"),
        (weekday("timestamp") * 24 + hour("timestamp")).cast("long").alias("hour"),
        _bin_index(
            asinh(seconds_between(col("timestamp"), col("confirmed_at")) / 60)
        ).alias("delay"),
        _bin_index(asinh(deviation_pct / 10)).alias("amount"),
        "sequence",
    )


def _bin_index(value: Column) -> Column:
    return floor(value + 0.5)
