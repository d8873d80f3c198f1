"""Score new data with models saved by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellarbook.desk import Desk
from cellarbook.models import confirmation, prices, segments


def _predict_prices(desk: Desk, path: str) -> DataFrame:
    predictions = prices.PriceModel.load(desk.spark, path).predict(
        prices.get_product_attributes(desk.catalog)
    )
    return predictions.select("sku", "predicted_price")


def _predict_confirmation_probability(desk: Desk, path: str) -> DataFrame:
    return confirmation.with_probability(
        confirmation.get_first_orders(desk.messages), path
    )


def _predict_segments(desk: Desk, path: str) -> DataFrame:
    return segments.with_segment(segments.trading_profiles(desk.counted_trades), path)


# Maps each training job's name to a scoring function that takes the archive tables and the model path.
SCORERS = {
    "price_from_attributes": _predict_prices,
    "confirmation_model": _predict_confirmation_probability,
    "sku_segments": _predict_segments,
}
