"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from salesmill.session import build_session, temporary_settings
from tests import awkward_tables
from tests.support import LARGE_SCALE_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    # The tests run many short jobs, which do not benefit from the optimising (C2) JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
    )
    session = build_session(
        "salesmill tests",
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={folder}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # A zone with a half-hour offset and daylight saving exposes any reliance on UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the code paths used for large tables."""
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables to a temporary folder and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(folder, awkward_tables.generate_tables())
    return str(folder)
