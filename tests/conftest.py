"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cellarbook import cli
from cellarbook.operators.series import MIN_SLICE_ROWS_SETTING
from cellarbook.session import build_session
from cellarbook.sources import store
from tests.odd_archive import write_empty_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Deliberately not UTF-8 or UTC: results must not depend on the default charset or the session time zone.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.sql.session.timeZone": "America/New_York",
        # Simulate executors without the package: Python workers cannot import it from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def archives() -> Path:
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_empty_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(configure):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code path."""
    configure({MIN_SLICE_ROWS_SETTING: "8"})


@pytest.fixture
def folders_read(monkeypatch) -> list[str]:
    """Spy on ``store.read_files`` and return a list that records every folder passed to it."""
    recorded_folders = []
    original_read_files = store.read_files

    def read_files_spy(spark, folders, *options):
        recorded_folders.extend(folders)
        return original_read_files(spark, folders, *options)

    monkeypatch.setattr(store, "read_files", read_files_spy)
    return recorded_folders


@pytest.fixture
def command(spark, monkeypatch):
    """Provide a function that runs the CLI in the test Spark session and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])
