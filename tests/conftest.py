"""Shared pytest fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from gaugebook import Store, build_session
from tests.awkward import write_edge_case_tables
from tests.compare import connect


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=8,
        settings={
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            # The tests run many small plans once each, so limit the JIT to the fast C1 compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(sample_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def awkward_db(awkward_dir):
    with connect(awkward_dir) as connection:
        yield connection


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
