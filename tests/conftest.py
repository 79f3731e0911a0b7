"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fieldgauge.session import create_session
from tests import warehouses


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # A large UTC offset and daylight saving expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_session("fieldgauge-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to directories: the samples, plus generated edge-case and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    data_dirs = {
        scale: str(samples_dir / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    data_dirs["awkward"] = warehouses.write(
        tmp_path_factory.mktemp("awkward"), warehouses.generate_edge_case_tables()
    )
    data_dirs["empty"] = warehouses.write(tmp_path_factory.mktemp("empty"), {})
    return data_dirs
