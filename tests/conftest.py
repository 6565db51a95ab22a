"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from frames import duck_for
from keelson.session import build_session


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="keelson-tests-")
    session = build_session(
        "local[*]", app_name="keelson-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_folder("odd")


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_for(sf01)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)
