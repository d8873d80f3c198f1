"""Modelling jobs that run on an archive folder.

Training jobs save their model to the new folder ``model_path`` (a scratch folder by default) and use the saved
model for prediction.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellarbook.desk import Desk
from cellarbook.functions.times import timestamp_literal
from cellarbook.logs.entries import extract_log_entries, records
from cellarbook.models import (
    anomalies,
    confirmation,
    demand,
    prices,
    segments,
    templates,
)
from cellarbook.operators.combining import union_by_name
from cellarbook.session import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from cellarbook.sources.store import save_table

logger = logging.getLogger(__name__)


def price_from_attributes(
    spark: SparkSession, folder: str, *, model_path: str | None = None
) -> DataFrame:
    """Learn bottle prices from product attributes, to value SKUs that have no quotes."""
    tables = Desk(spark, folder)
    path = model_path or _create_scratch_model_path(spark)
    products = materialize(
        prices.build_labelled_products(tables.catalog, tables.clean_quotes)
    )
    prices.train_price_model(products, path)
    predictions = prices.PriceModel.load(spark, path).predict(products)
    predictions = materialize(
        predictions.select("sku", "split", "actual_price", "predicted_price")
    )
    logger.info(
        "Test error in log price: %s, against a baseline of %s",
        *prices.compute_test_rmse(predictions),
    )
    return predictions


def confirmation_model(
    spark: SparkSession, folder: str, *, model_path: str | None = None
) -> DataFrame:
    """Train on orders before 2025 and predict the confirmation probability of each later order."""
    path = model_path or _create_scratch_model_path(spark)
    orders = materialize(confirmation.get_first_orders(Desk(spark, folder).messages))
    is_train = col("timestamp") < timestamp_literal(confirmation.DEFAULT_SPLIT_TIME)
    confirmation.train_confirmation_model(orders.where(is_train), path)
    scored = confirmation.with_probability(orders.where(~is_train), path)
    logger.info("Area under the ROC curve: %s", confirmation.area_under_roc(scored))
    return scored.select("trace_id", "timestamp", "confirmed", "probability")


def weekly_demand_forecast(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Forecast each SKU's units sold for eight weeks, save the forecasts and evaluate them against actual sales."""
    trades = materialize(
        Desk(spark, folder)
        .counted_trades.where(col("action") == "sell")
        .drop("trace_id")
    )
    forecasts = save_table(demand.FORECASTS, demand.forecast_demand(trades), output)
    logger.info(
        "Forecast error in units: %s, against a baseline of %s",
        *demand.compute_forecast_errors(forecasts, trades),
    )
    return forecasts


def sku_segments(
    spark: SparkSession, folder: str, *, model_path: str | None = None
) -> DataFrame:
    """Cluster SKUs into five segments by trade count, mean trade size and sell share."""
    profiles, metrics = materialize_with_metrics(
        segments.trading_profiles(Desk(spark, folder).counted_trades)
    )
    if not metrics["count"]:
        return profiles.withColumn("segment", lit(0))
    path = model_path or _create_scratch_model_path(spark)
    segments.train_segments(profiles, path)
    return segments.with_segment(profiles, path)


def trade_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score trades by how unusual their size, timing, logged amount and message sequence are."""
    tables = Desk(spark, folder)
    return anomalies.compute_anomaly_scores(tables.messages, tables.quotes)


def log_template_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Mine templates from both gateways' log details to reveal unparsed order formats and new failure types."""
    tables = Desk(spark, folder)
    return templates.mine_templates(
        union_by_name(records(extract_log_entries(tables.log_files)), tables.messages)
    )


def _create_scratch_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/model"
