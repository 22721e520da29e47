import os
from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables
from topupwatch.session import SHARED_FOLDER_SETTING, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        SHARED_FOLDER_SETTING: str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # Use a half-hour UTC offset with DST: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        # Each query runs on several datasets, so reuse its compiled code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
    }
    session = build_session("topupwatch-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a small but realistic ten-day sample feed."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write synthetic tables with ties, boundary values, hot keys and malformed lines."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_with(tmp_path):
    """Return a factory that writes the given tables to a data directory, leaving the rest empty."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
