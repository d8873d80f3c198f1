"""Tests for the CLI commands other than the batch ETL job."""

from __future__ import annotations

from cellarbook.catalog.history import HISTORY_TABLE
from cellarbook.catalog.upsert import get_current_products
from cellarbook.prices.upsert import read_stored_quotes
from cellarbook.sources.store import Store
from cellarbook.specifications import build_specification_query
from tests.builders import write_folder
from tests.comparison import assert_matches_sql, assert_same_rows


def test_list_prints_job_descriptions(command, capsys):
    assert command("list") == 0
    assert "Detect outages" in capsys.readouterr().out


def test_rerun_overwrites_export_and_result(
    spark, odd_archive, tmp_path, command, capsys
):
    for _ in range(2):
        assert (
            command(
                "run",
                "top_region_per_sku",
                "--archive",
                odd_archive,
                "--output",
                tmp_path,
            )
            == 0
        )
    store = Store(spark, str(tmp_path))
    assert_matches_sql(
        store.read("top_region_per_sku"),
        odd_archive,
        build_specification_query("saved_top_regions"),
    )
    assert_matches_sql(
        store.read("top_region_per_sku_result"),
        odd_archive,
        build_specification_query("top_region_per_sku"),
    )

    capsys.readouterr()
    assert command("tables", "--output", tmp_path, "--superseded") == 0
    assert len(capsys.readouterr().out.split()) == 2


def test_missing_table_error_includes_table_name(tmp_path, command, capsys):
    assert command("run", "log_silences", "--archive", tmp_path) == 1
    assert "has no table log_messages" in capsys.readouterr().err


def test_different_load_types_share_one_store(spark, odd_archive, tmp_path, command):
    for load_type in (
        "corrections",
        "quotes",
        "corrections",
        "catalog_files",
        "catalog",
    ):
        assert (
            command("load", load_type, "--delivery", odd_archive, "--output", tmp_path)
            == 0
        )
    store = Store(spark, str(tmp_path))
    assert_matches_sql(
        read_stored_quotes(store),
        odd_archive,
        build_specification_query("quote_upsert"),
    )
    assert_matches_sql(
        get_current_products(store),
        odd_archive,
        build_specification_query("catalog_upsert"),
    )
    assert_matches_sql(
        store.read(HISTORY_TABLE),
        odd_archive,
        build_specification_query("catalog_history"),
    )


def test_stream_finish_flushes_last_entry(spark, tmp_path, command):
    inbox = write_folder(
        tmp_path / "logs", {"log_1.txt": "2024-01-01 00:00:00 | RESULT | t1 | ok"}
    )
    assert (
        command(
            "stream",
            "log_records",
            "--inbox",
            inbox,
            "--output",
            tmp_path / "out",
            "--finish",
        )
        == 0
    )
    assert_same_rows(
        Store(spark, str(tmp_path / "out")).read("log_records").select("details"),
        [("ok",)],
    )


def test_saved_model_assigns_segments_to_new_skus(
    spark, archives, odd_archive, tmp_path, command, capsys
):
    model_args = ["--model-path", tmp_path / "model"]
    assert command("score", "sku_segments", "--archive", odd_archive, *model_args) == 1
    assert (
        command("run", "sku_segments", "--archive", archives / "sf0.001", *model_args)
        == 0
    )
    assert (
        command("run", "sku_segments", "--archive", archives / "sf0.001", *model_args)
        == 1
    )
    assert "exists already" in capsys.readouterr().err

    assert (
        command(
            "score",
            "sku_segments",
            "--archive",
            odd_archive,
            *model_args,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    scores = (
        Store(spark, str(tmp_path / "out"))
        .read("sku_segments_scores")
        .where("segment BETWEEN 0 AND 4")
    )
    assert_matches_sql(
        scores.drop("segment"),
        odd_archive,
        build_specification_query("trading_profiles"),
    )
