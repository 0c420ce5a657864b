"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import corner_shop
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import write_data_folder
from tillhouse.session import build_local_session
from tillhouse.sources.inputs import DataFolder
from tillhouse.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session whose time zone has a DST gap that the edge-case data hits, exposing local time conversions."""
    spark_conf = {
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "8g",
    }
    session = build_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(
    samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return directories of sample data at three scale factors, edge-case data and empty tables."""
    return {
        "small": str(samples / "sf0.001"),
        "medium": str(samples / "sf0.01"),
        "large": str(samples / "sf0.1"),
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFolder]:
    """Return a factory that writes the ``corner_shop`` tables to a data folder, with optional extra rows per table."""

    def make_data_folder(**extra_rows: list) -> DataFolder:
        table_names = {*corner_shop.TABLES, *extra_rows}
        tables = {
            name: corner_shop.TABLES.get(name, []) + extra_rows.get(name, [])
            for name in table_names
        }
        return DataFolder(
            spark, write_data_folder(tmp_path_factory.mktemp("shop"), **tables)
        )

    return make_data_folder
