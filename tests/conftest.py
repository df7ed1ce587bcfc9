"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import FakeCarrier, generate_edge_case_tables, write_tables
from waybill.operators import sizing
from waybill.session import CHECKPOINT_DIR, SESSION_OPTIONS
from waybill.sources.folder import Folder
from waybill.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession in a non-UTC time zone with DST. Results must not depend on the session time zone."""
    options = SESSION_OPTIONS | {
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[4]").config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A directory of realistic input tables."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """A 10x larger dataset, for evaluating estimates and models that need more data."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small edge-case tables with ties, nulls, hot keys and malformed records."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """An empty data lake in a directory not created by the library."""
    return Lake(Folder(spark, str(tmp_path / "lake")))


@pytest.fixture
def carrier(spark: SparkSession) -> FakeCarrier:
    """A small fake carrier source with a valid network and no traffic yet."""
    return FakeCarrier(spark)


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(sizing, "PIECE_ROWS", 20)
