"""Cluster SKUs by trade count, mean trade size and sell share."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log, log1p

from cellarbook.trades.orders import count_trades, sum_trades


def trading_profiles(trades: DataFrame, min_trades: int = 5) -> DataFrame:
    """Compute ``n_trades``, ``mean_units`` and ``sell_share`` for each SKU with at least ``min_trades`` trades."""
    trade_count = count_trades(trades)
    profiles = trades.groupBy("sku").agg(
        trade_count.alias("n_trades"),
        (sum_trades(trades, F.abs("quantity").cast("double")) / trade_count).alias(
            "mean_units"
        ),
        (count_trades(trades, col("action") == "sell") / trade_count).alias(
            "sell_share"
        ),
    )
    return profiles.where(col("n_trades") >= min_trades)


def train_segments(
    profiles: DataFrame, path: str, n_segments: int = 5, seed: int = 1
) -> None:
    """Standardize the profiles, fit k-means, and save the scaler and centroids to the new folder ``path``."""
    stages = [
        StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"),
    ]
    Pipeline(stages=stages).fit(_with_feature_vector(profiles)).save(path)


def with_segment(profiles: DataFrame, path: str) -> DataFrame:
    """Add the ``segment`` with the nearest centroid in the model saved at ``path``. Unseen SKUs are allowed."""
    return (
        PipelineModel.load(path)
        .transform(_with_feature_vector(profiles))
        .select(*profiles.columns, "segment")
    )


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn(
        "habits",
        array_to_vector(array(log("n_trades"), log1p("mean_units"), "sell_share")),
    )
