"""Shared fixtures for the Spark session and input table folders."""

import os
from pathlib import Path

import pytest

from rollcall.operators.sizing import SINGLE_TASK_BYTES_SETTING
from rollcall.session import create_local_session
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    options = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[4,2]",
        # A large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_local_session(4, memory="3g", options=options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stored():
    """Return the path to the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write small tables with many nulls, ties, duplicates and edge-case strings."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["stored", "odd", "empty"])
def tables(request):
    """Parametrize a test over the sample, edge-case and empty table folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    """Return the path to an output folder that does not exist yet."""
    return str(tmp_path / "out put")


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force operators to treat any input as too large for a single task."""
    configure(SINGLE_TASK_BYTES_SETTING, "-1")
