"""Shared fixtures for the Spark session and test extracts."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from glomera.session import create_session
from tests.awkward import write_edge_case_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Prague",
    }
    session = create_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def written(monkeypatch) -> list:
    """Record every DataFrame written to Parquet during a test."""
    original_write = DataFrameWriter.parquet
    written_dfs = []

    def record_and_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Directory containing the test tables."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_source(data_folder) -> str:
    """Path to extracts with about 100 patients."""
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_source(data_folder) -> str:
    """Path to extracts with about 1,000 patients, enough to train a model."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(small_source, tmp_path_factory) -> str:
    """Path to a copy of the small extracts with nulls, duplicates and hand-written edge cases added."""
    return write_edge_case_source(small_source, tmp_path_factory.mktemp("awkward"))
