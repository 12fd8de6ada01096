import os
from pathlib import Path

import pytest

from deskmetrics import build_session
from tests.awkward_desk import generate_edge_case_tables
from tests.helpers import LARGE_DATA_SETTINGS, settings, write_desk


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_desk() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_desk(sample_desk) -> str:
    return str(Path(sample_desk).with_name("sf0.1"))


@pytest.fixture(scope="session")
def awkward_desk(spark, tmp_path_factory) -> str:
    return write_desk(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_desk(spark, tmp_path_factory) -> str:
    return write_desk(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_desk(spark, tmp_path_factory):
    """Return a factory that writes a desk dataset and returns its path. Omitted tables are written empty."""
    return lambda **tables: write_desk(tmp_path_factory.mktemp("desk"), **tables)


@pytest.fixture
def as_if_huge(spark):
    """Force the code paths used for very large datasets."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
