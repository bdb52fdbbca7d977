"""Shared fixtures for the Spark session and test tables."""

import os
import shutil
from functools import partial
from pathlib import Path

import pytest

from fleetlens.session import build_session, changed_settings
from fleetlens.sources.schemas import TABLE_COLUMNS
from tests.fleet import FleetBuilder
from tests.oddities import add_edge_cases

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving to verify that no result depends on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Tests run many tiny jobs, which are fastest with small pages, a small heap and the C1 compiler.
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
        " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", **TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a helper that overrides session settings within a ``with`` block."""
    return partial(changed_settings, spark)


@pytest.fixture(scope="session")
def generated() -> Path:
    """Return the directory of generated tables, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(generated, tmp_path_factory) -> str:
    """Return a directory with the smallest generated tables plus handwritten edge-case rows."""
    fleet = FleetBuilder(tmp_path_factory.mktemp("odd"))
    add_edge_cases(fleet)
    data_dir = fleet.write()
    for table in TABLE_COLUMNS:
        name = f"{table}.parquet"
        shutil.copyfile(
            generated / "sf0.001" / name, Path(data_dir, name, "generated.parquet")
        )
    return data_dir


@pytest.fixture
def fleet(tmp_path) -> FleetBuilder:
    return FleetBuilder(tmp_path / "source")


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")
