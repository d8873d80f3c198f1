"""Predict an order's confirmation probability at the time it is placed.

The model is a logistic regression on the order's hour, weekday, action and size. No features come from the trace's
other messages. Orders with identical features are pre-aggregated, so training iterates over a small weighted table.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log1p, struct, try_divide, weekday

from cellarbook.operators.series import Series, running_sum
from cellarbook.session import materialize_with_metrics
from cellarbook.trades.orders import COPIES, count_confirmations, readable_orders

logger = logging.getLogger(__name__)

DEFAULT_SPLIT_TIME = datetime(2025, 1, 1)

_CONSTANT_PROBABILITY_SQL = "SELECT *, 0.5D AS probability FROM __THIS__"


def get_first_orders(messages: DataFrame) -> DataFrame:
    """Return each trace's earliest parsable, timestamped order, labeled with whether the trace was ``confirmed``."""
    first_orders = (
        readable_orders(messages)
        .dropna(subset=["trace_id", "timestamp"])
        .groupBy("trace_id")
        .agg(F.min(struct("timestamp", "quantity", "sku", "action")).alias("first"))
    )
    labeled_orders = first_orders.join(
        count_confirmations(messages), "trace_id", "left"
    )
    return labeled_orders.select(
        "trace_id", "first.*", col(COPIES).isNotNull().alias("confirmed")
    )


def train_confirmation_model(orders: DataFrame, path: str) -> None:
    """Fit a model to the output of :func:`get_first_orders` and save it to ``path``, which must not exist yet.

    If there are no orders, save a fallback model that always predicts 0.5.
    """
    features = _feature_columns()
    training_df, metrics = materialize_with_metrics(
        _with_order_attributes(orders)
        .groupBy(
            "hour",
            "weekday",
            "action",
            "lot",
            col("confirmed").cast("double").alias("label"),
        )
        .count()
    )
    if not metrics["count"]:
        logger.warning(
            "There are no orders to learn confirmations from, so every order gets even odds"
        )
        PipelineModel([SQLTransformer(statement=_CONSTANT_PROBABILITY_SQL)]).save(path)
        return
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(
            weightCol="count", regParam=0.001, tol=1e-4, family="binomial"
        ),
    ]
    Pipeline(stages=stages).fit(training_df.withColumns(features)).save(path)


def with_probability(orders: DataFrame, path: str) -> DataFrame:
    """Add the ``probability`` of confirmation according to the model saved at ``path``."""
    predictions = PipelineModel.load(path).transform(
        _with_order_attributes(orders).withColumns(_feature_columns())
    )
    if dict(predictions.dtypes)["probability"] == "vector":
        predictions = predictions.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return predictions.select(*orders.columns, "probability")


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the exact ROC AUC, or None unless both confirmed and unconfirmed orders are present."""
    positives = col("n_confirmed")
    negatives = col("n_others")
    counts_by_score = predictions.groupBy("probability").agg(
        count_if("confirmed").cast("double").alias("n_confirmed"),
        count_if(~col("confirmed")).alias("n_others"),
    )
    cumulative_counts = (
        Series.of(counts_by_score, [], ["probability"])
        .running(others_up_to=running_sum(negatives))
        .rows
    )
    u_statistic = F.sum(positives * (col("others_up_to") - negatives / 2))
    return cumulative_counts.agg(
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).first()[0]


def _with_order_attributes(orders: DataFrame) -> DataFrame:
    timestamp = col("timestamp")
    return orders.withColumns(
        {
            "hour": F.hour(timestamp),
            "weekday": weekday(timestamp),
            "lot": F.abs("quantity"),
        }
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "log_lot": log1p("lot"),
        "is_sell": col("action") == "sell",
        **{f"hour_{hour}": col("hour") == hour for hour in range(24)},
        **{f"weekday_{day}": col("weekday") == day for day in range(7)},
    }
