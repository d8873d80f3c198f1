"""Tests for model accuracy on held-out data and robustness to edge-case rows."""

from __future__ import annotations

import math
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellarbook.catalog.products import flatten_products
from cellarbook.models import anomalies, confirmation, demand, queries, templates
from cellarbook.models import prices as price_model
from cellarbook.prices.quotes import clean_quotes, typed_quotes
from cellarbook.session import materialize
from cellarbook.sources.archive import Archive
from cellarbook.specifications import build_specification_query
from cellarbook.trades.orders import TRADE_COLUMNS, counted_trades
from tests.builders import messages, prices, table, make_trade_messages
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def sample(spark, archives) -> Archive:
    return Archive(spark, str(archives / "sf0.1"))


def test_medians_are_exact(spark, tiny_slices):
    prices_by_sku = {
        "odd": [1, 2, 9],
        "even": [1, 2, 4, 9],
        "tied": [1, 1, 1, 5],
        "halves": [1, 1, 5, 5],
        "one": [3],
        "hot": list(range(100)),
    }
    quotes = table(
        spark,
        "sku string, price double",
        [
            (sku, float(price))
            for sku, values in prices_by_sku.items()
            for price in values
        ],
    )
    assert_same_rows(
        price_model.compute_median_prices(quotes),
        [
            (sku, float(statistics.median(values)))
            for sku, values in prices_by_sku.items()
        ],
    )


def test_price_model_beats_mean_baseline_on_held_out_skus(spark, sample):
    result = queries.price_from_attributes(spark, sample.folder)
    assert_matches_sql(
        result.drop("predicted_price"),
        sample.folder,
        build_specification_query("labelled_skus"),
    )
    rows = result.toPandas()
    train, test = (rows[rows.split == split] for split in ("train", "test"))
    model_rmse = math.sqrt(
        (np.log(test.predicted_price / test.actual_price) ** 2).mean()
    )
    baseline_rmse = math.sqrt(
        ((np.log(test.actual_price) - np.log(train.actual_price).mean()) ** 2).mean()
    )
    assert model_rmse <= 0.75 * baseline_rmse
    assert tuple(price_model.compute_test_rmse(result)) == pytest.approx(
        (model_rmse, baseline_rmse)
    )
    assert rows.sku.is_unique and np.isfinite(np.log(rows.predicted_price)).all()


def test_held_out_prices_do_not_leak_into_training(spark, odd_archive, tmp_path):
    archive = Archive(spark, odd_archive)
    held_out_outlier = table(spark, "sku string, price double", [("DRY-5", 1e30)])
    catalog = flatten_products(archive.products).unionByName(
        table(spark, "id bigint, sku string, brand_id bigint", [(999, "DRY-5", 7)]),
        allowMissingColumns=True,
    )
    products = materialize(
        price_model.build_labelled_products(
            catalog,
            clean_quotes(archive.market_prices)
            .select("sku", "price")
            .union(held_out_outlier),
        )
    )
    price_model.train_price_model(products, str(tmp_path))
    predictions = (
        price_model.PriceModel.load(spark, str(tmp_path)).predict(products).collect()
    )
    assert {row.split for row in predictions} == {"train", "test", "unquoted"}
    assert all(1 < row.predicted_price < 1000 for row in predictions)


def test_confirmation_model_meets_auc_threshold_on_later_orders(spark, sample):
    result = queries.confirmation_model(spark, sample.folder)
    assert_matches_sql(
        result.drop("probability"),
        sample.folder,
        build_specification_query("held_out_orders"),
    )
    rows = result.toPandas()
    positive_scores, negative_scores = (
        rows.probability[rows.confirmed == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.65
    assert confirmation.area_under_roc(result) == pytest.approx(auc)
    assert (
        rows.trace_id.is_unique
        and rows.probability.between(0, 1).all()
        and rows.timestamp.min() >= datetime(2025, 1, 1)
    )


def test_confirmation_model_handles_single_class_training_data(spark, tmp_path):
    rows = [
        *make_trade_messages("a", "2024-01-02", "sell X 1"),
        ("a", "2024-01-01", "ORDER", f"buy Y {2**62}"),
        *make_trade_messages("b", None, "buy X 0"),
    ]
    orders = confirmation.get_first_orders(messages(spark, rows))
    confirmation.train_confirmation_model(orders, str(tmp_path / "model"))
    assert_same_rows(
        confirmation.with_probability(orders, str(tmp_path / "model")).select(
            "sku", "probability"
        ),
        [("Y", 1.0)],
    )


def test_forecast_error_is_within_tolerance_of_yearly_mean_baseline(spark, sample):
    forecasts = queries.weekly_demand_forecast(spark, sample.folder)
    assert_matches_sql(
        forecasts.drop("forecast_units"),
        sample.folder,
        build_specification_query("actual_weekly_demand"),
    )
    totals = (
        forecasts.toPandas()
        .groupby("sku")
        .agg({"actual_units": "sum", "forecast_units": "sum", "week_start": "nunique"})
    )
    model_error, baseline_error = demand.compute_forecast_errors(
        forecasts, counted_trades(sample.messages)
    )
    assert model_error == pytest.approx(
        (totals.forecast_units - totals.actual_units).abs().sum()
    )
    assert model_error <= 1.15 * baseline_error
    assert totals.forecast_units.sum() == pytest.approx(
        totals.actual_units.sum(), rel=0.4
    )
    assert (totals.week_start == 8).all()


def test_forecast_trains_only_on_historical_data(spark):
    start = datetime(2025, 2, 3)
    sales = [(start - timedelta(weeks=week), "sell STEADY 6") for week in range(1, 5)]
    sales += [
        (start, "sell STEADY 9000"),
        (start, "sell NEW 1"),
        (start - timedelta(seconds=1), "sell NONE 0"),
        (None, "sell UNDATED 1"),
    ]
    trades = counted_trades(
        messages(
            spark,
            [
                row
                for i, (timestamp, order) in enumerate(sales)
                for row in make_trade_messages(
                    str(i), timestamp and str(timestamp), order
                )
            ],
        )
    )
    assert_same_rows(
        demand.forecast_demand(trades, weeks=2).drop("week_start"),
        [("STEADY", 9000, 6.0), ("STEADY", 0, 6.0), ("NONE", 0, 0.0), ("NONE", 0, 0.0)],
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    result = queries.sku_segments(spark, sample.folder)
    assert_matches_sql(
        result.drop("segment"),
        sample.folder,
        build_specification_query("trading_profiles"),
    )
    rows = result.toPandas()
    features = np.column_stack(
        [np.log(rows.n_trades), np.log1p(rows.mean_units), rows.sell_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(rows.segment) == set(range(5)) and rows.n_trades.min() == 5
    centroids = np.array(
        [features[rows.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.95
    assert ((features - centroids[rows.segment]) ** 2).sum() <= 0.6 * (
        features**2
    ).sum()


def test_segmentation_handles_few_or_no_skus(spark, odd_archive, empty_archive):
    assert {
        row.segment for row in queries.sku_segments(spark, odd_archive).collect()
    } <= set(range(5))
    assert queries.sku_segments(spark, empty_archive).isEmpty()


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    noon = "2024-01-10 12:00"
    rows = [
        row
        for i in range(50)
        for row in make_trade_messages(f"usual {i}", noon, "sell X 6", "60")
    ]
    rows += [
        *make_trade_messages("size", noon, "sell X 6000", "60000"),
        *make_trade_messages("hour", "2024-01-14 03:00", "sell X 6", "60"),
    ]
    rows += [
        *make_trade_messages("amount", noon, "sell X 6", "600"),
        *make_trade_messages("sequence", noon, "sell X 6", "60"),
        ("sequence", noon, "RESULT", "again"),
    ]
    rows += [
        ("delay", noon, "ORDER", "sell X 6"),
        ("delay", "2024-01-20", "TRANSACTION", "60"),
    ]
    scores = anomalies.compute_anomaly_scores(
        messages(spark, rows),
        typed_quotes(prices(spark, [("X-1", "2024-01-01", 10.0)])),
    )
    assert_same_rows(
        scores.where(col("anomaly_score") > 0).select(
            "trace_id", "main_reason", "anomaly_score"
        ),
        [(feature, feature, math.log(54)) for feature in anomalies.ANOMALY_FEATURES],
    )


def test_high_fanout_trace_does_not_skew_anomaly_baseline(spark):
    noon = "2024-01-10 12:00"
    rows = [
        row
        for i in range(200)
        for row in make_trade_messages(f"usual {i}", noon, "sell X 6", "60")
    ]
    rows += [("broken", noon, "ORDER", "sell X 6")] * 10 + [
        ("broken", noon, "TRANSACTION", "60")
    ] * 500
    scores = anomalies.compute_anomaly_scores(
        messages(spark, rows),
        typed_quotes(prices(spark, [("X-1", "2024-01-01", 10.0)])),
    )
    assert_same_rows(
        scores.where(col("anomaly_score") > 0)
        .groupBy("trace_id", "main_reason", "anomaly_score")
        .count(),
        [("broken", "sequence", math.log(200), 5000)],
    )


def test_empty_training_set_falls_back_to_constant_predictions(spark, tmp_path):
    catalog = flatten_products(
        table(spark, "id bigint, code string", [(1, "HELD-OUT-5"), (2, "UNQUOTED-1")])
    )
    products = price_model.build_labelled_products(
        catalog, table(spark, "sku string, price double", [("HELD-OUT-5", 9.0)])
    )
    price_model.train_price_model(products, str(tmp_path / "prices"))
    predictions = price_model.PriceModel.load(spark, str(tmp_path / "prices")).predict(
        products
    )
    assert_same_rows(
        predictions.select("split", "predicted_price"),
        [("test", 1.0), ("unquoted", 1.0)],
    )

    orders = confirmation.get_first_orders(
        messages(spark, make_trade_messages("a", "2025-01-02", "sell X 1"))
    )
    confirmation.train_confirmation_model(orders.limit(0), str(tmp_path / "odds"))
    assert_same_rows(
        confirmation.with_probability(orders, str(tmp_path / "odds")).select(
            "probability"
        ),
        [(0.5,)],
    )


def test_invalid_numeric_features_yield_finite_prices(spark, tmp_path):
    sizes = [375.0, 750.0, 1500.0] * 20 + [None, math.nan, -math.inf, -5.0, 1e300]
    rows = [(i, f"SKU-{i}-1", size) for i, size in enumerate(sizes)]
    catalog = flatten_products(
        table(spark, "id bigint, code string, bottle_ml double", rows)
    )
    catalog = catalog.withColumn("abv", col("bottle_ml"))
    quotes = table(
        spark,
        "sku string, price double",
        [(sku, size / 10) for _, sku, size in rows[:60]],
    )
    products = materialize(price_model.build_labelled_products(catalog, quotes))
    price_model.train_price_model(products, str(tmp_path))
    predictions = (
        price_model.PriceModel.load(spark, str(tmp_path)).predict(products).collect()
    )
    assert all(1 < row.predicted_price < 10_000 for row in predictions)


def test_forecast_is_robust_to_single_outlier_order(spark):
    sales = [
        ("STEADY", datetime(2025, 2, 3) - timedelta(days=day), "sell", 6)
        for day in range(1, 500)
    ]
    sales.append(("STEADY", datetime(2025, 1, 20), "sell", 10**12))
    trades = table(
        spark,
        "sku string, timestamp timestamp_ntz, action string, quantity bigint",
        sales,
    )
    assert_same_rows(
        demand.forecast_demand(trades).select("forecast_units"), [(42.0,)] * 8
    )


def test_all_edge_case_trades_are_scored(spark, odd_archive):
    scores = queries.trade_anomaly_scores(spark, odd_archive).where(
        col("anomaly_score").between(0, 100)
    )
    assert_matches_sql(
        scores.select(*TRADE_COLUMNS),
        odd_archive,
        build_specification_query("bare_trades"),
    )


def test_templates_mask_variable_tokens_and_preserve_rare_patterns(spark):
    names = [letter * 3 for letter in "abcdefghij"]
    texts = [
        ("RESULT", f"moved from {a} to {b} in {n} ms")
        for n, a in enumerate(names)
        for b in names
    ]
    texts += [
        ("RESULT", "moved from here to there in 1 ms"),
        ("RESULT", "cellar flooded"),
        ("RESULT", None),
        ("RESULT", ""),
    ]
    texts += [
        ("ORDER", "sell\xa0 RED-AB-1 5"),
        ("ORDER", "sell red-ab-2 1.5 "),
        ("ORDER", "hold RED-AB-1 5 for C77"),
    ]
    texts += [("RESPONSE", "ok " * 20_000 + "end")]
    mined_templates = templates.mine_templates(
        messages(
            spark, [("t", None, message_type, text) for message_type, text in texts]
        )
    )
    assert_same_rows(
        mined_templates.select("template", "n_messages", "n_unreadable_orders"),
        [
            ("moved from <*> to <*> in <NUM> ms", 100, 0),
            ("moved from here to there in <NUM> ms", 1, 0),
            ("cellar flooded", 1, 0),
            ("", 1, 0),
            ("sell <SKU> <NUM>", 2, 0),
            ("hold <SKU> <NUM> for <ID>", 1, 1),
            ("ok " * 20_000 + "end", 1, 0),
        ],
    )


def test_templates_cover_all_messages_with_details(spark, sample):
    mined_templates = queries.log_template_mining(spark, sample.folder)
    details_count_sql = f"SELECT (SELECT count(details) FROM log_messages) + count(details) AS n FROM ({build_specification_query('log_records')})"
    assert_matches_sql(
        mined_templates.agg(F.sum("n_messages").alias("n")),
        sample.folder,
        details_count_sql,
    )
    counts = sorted(
        (row.n_messages for row in mined_templates.select("n_messages").collect()),
        reverse=True,
    )
    assert sum(counts[:50]) > 0.98 * sum(counts)
