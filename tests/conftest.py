"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from formlake import Lakehouse, build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.dataset import DataFolder


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward,empty",
        help="comma-separated: awkward, empty, or folders of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--datasets").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results are defined in UTC. Use another zone to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return DataFolder.create(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return DataFolder.create(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(request, samples):
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(request.param)
    return DataFolder(samples / request.param)


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)
