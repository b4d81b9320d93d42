"""Fixtures for a shared Spark session, a fresh workspace per test, and the datasets used in job tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import odd_tables
from tests.support.inputs import InputTables
from tillstream import Workspace, prepare

pytest.register_assert_rewrite("tests.support.compare", "tests.support.expected")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,built",
        help="sets of tables for the whole-job tests: 'built', 'empty', or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries a failed task once, to mimic task retries on a cluster."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return prepare(session)


@pytest.fixture(scope="session")
def recorded() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, recorded, tmp_path_factory) -> str:
    if request.param not in ("built", "empty"):
        return str(recorded / request.param)
    tables = InputTables(tmp_path_factory.mktemp(request.param))
    tables.register_sale_schemas()
    if request.param == "built":
        odd_tables.populate_tables(tables)
    return tables.dir


@pytest.fixture
def inputs(tmp_path) -> InputTables:
    """Return empty input tables for a test to populate."""
    return InputTables(tmp_path / "tables")


@pytest.fixture
def work(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "work"))
    yield workspace
    workspace.stop_streams()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
