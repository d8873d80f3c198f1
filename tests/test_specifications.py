"""Tests that every job with an exact result matches its SQL specification."""

from __future__ import annotations

import pytest

from cellarbook.jobs import discover_jobs
from cellarbook.specifications import build_specification_query
from tests.comparison import assert_matches_sql

JOBS = discover_jobs()
# Maps job names to specification names where the two differ.
SPECIFICATIONS = {
    "incremental_log_ingest": "located_records",
    "incremental_trade_load": "quarterly_priced_trades",
    "stream_log_records": "log_records",
    "stream_executed_trades": "trades_matched_within_a_week",
    "stream_distinct_messages": "distinct_messages",
    "stream_latest_price": "latest_prices",
    "stream_priced_orders": "orders_priced_on_arrival",
    "stream_hourly_order_flow": "hourly_order_flow",
    "stream_order_bursts": "order_bursts",
    "stream_overdue_orders": "overdue_orders",
    "stream_feed_lag": "hourly_feed_lag",
    "stream_inventory": "current_inventory",
    "stream_brand_revenue": "quarterly_brand_revenue",
    "final_clean_dataset": "saved_clean_dataset",
    "trade_etl_run": "etl_output_totals",
    "scan_log_files": "log_file_texts",
    "scan_price_parquet": "raw_prices",
    "stitch_log_files": "merged_log",
    "assemble_log_entries": "raw_entries",
    "normalize_entry_text": "cleaned_entries",
    "split_log_fields": "entry_fields",
    "parse_timestamp_lenient": "located_records",
    "flatten_skus": "flattened_products",
    "rename_columns": "sku_catalog",
    "union_price_files": "united_price_rows",
    "parse_timestamp_strict": "typed_prices",
    "extract_quote_sku": "quote_skus",
    "filter_orders": "order_messages",
    "extract_order_fields": "order_fields",
    "signed_quantity": "signed_orders",
    "drop_unparsed_orders": "readable_orders",
    "project_confirmations": "confirmations",
    "join_sku_metadata": "trades_with_products",
    "asof_join_price": "trades_with_quotes",
    "derive_calendar": "trades_with_calendar",
    "prune_columns": "enriched_trades",
    "sort_enriched": "enriched_trades",
    "sum_quantity_by_region": "region_volumes",
    "sort_region_volume": "region_volumes",
    "top_one_per_group": "top_region_per_sku",
    "filter_sales_window": "window_sells",
    "sum_value_by_brand_sku": "window_revenues",
    "rank_brand_revenue": "most_profitable_brands",
    "top_k_brands": "two_most_profitable_brands",
    "filter_before_cutoff": "trades_before_cutoff",
    "filter_sku_list": "watched_trades",
    "sum_quantity_by_sku": "positions_at_cutoff",
    "sort_by_sku_list": "ending_inventory",
    "sink_merged_log": "saved_log_lines",
    "sink_market_csv": "saved_quotes",
    "sink_enriched_csv": "saved_enriched_trades",
    "sink_top_region_csv": "saved_top_regions",
    "sink_top_brands_csv": "saved_brand_winners",
    "sink_brand_ranking_csv": "saved_brand_ranking",
}
# These jobs are validated against brute-force results, holdout data or their own input instead.
JOBS_WITHOUT_SPEC = {
    "scan_sku_json",
    "published_run_changes",
    "category_price_index",
    "approx_distinct_traces",
    "approx_heavy_skus",
    "approx_trade_value_quantiles",
    "trade_audit_sample",
    "price_from_attributes",
    "confirmation_model",
    "weekly_demand_forecast",
    "sku_segments",
    "trade_anomaly_scores",
    "log_template_mining",
}
EXACT_MATCH_JOBS = [name for name in JOBS if name not in JOBS_WITHOUT_SPEC]
CORE_JOBS = [
    "trade_etl_run",
    "log_records",
    "catalog_file_products",
    "market_data",
    "enriched_trades",
]
# One job for each method of propagating running aggregates between the slices of a hot key.
SLICED_JOBS = [
    "parse_timestamp_lenient",
    "swallowed_log_lines",
    "catalog_history",
    "nearest_quote",
    "price_validity_intervals",
    "price_drawdown",
    "smoothed_prices",
    "fifo_realized_profit",
    "average_cost_positions",
]
EMPTY_INPUT_JOBS = [
    "trade_etl_run",
    "stage_row_counts",
    "brand_summary_sentence",
    "revenue_rollup",
    "stream_inventory",
]


def check(spark, job_name: str, archive_path: str) -> None:
    assert_matches_sql(
        JOBS[job_name](spark, archive_path),
        archive_path,
        build_specification_query(SPECIFICATIONS.get(job_name, job_name)),
    )


@pytest.mark.parametrize("name", SLICED_JOBS)
def test_job_matches_spec_with_sliced_hot_keys(spark, odd_archive, tiny_slices, name):
    check(spark, name, odd_archive)


@pytest.mark.parametrize(
    "name",
    [
        name if name in CORE_JOBS else pytest.param(name, marks=pytest.mark.thorough)
        for name in EXACT_MATCH_JOBS
    ],
)
def test_job_matches_spec_on_sample_archive(spark, archives, name):
    check(spark, name, str(archives / "sf0.01"))


@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name in EMPTY_INPUT_JOBS
            else pytest.param(name, marks=pytest.mark.thorough)
        )
        for name in EXACT_MATCH_JOBS
    ],
)
def test_job_matches_spec_on_empty_tables(spark, empty_archive, name):
    check(spark, name, empty_archive)
