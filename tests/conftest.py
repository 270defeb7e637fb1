"""Shared fixtures: one local session per test run and the test-data folders."""

from __future__ import annotations

import os

import pytest

from aerolake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", app_name="aerolake-tests", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": str(scratch / "warehouse"),
                                   "spark.checkpoint.dir": str(scratch / "checkpoints")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    from aerolake.warehouse import Warehouse
    return Warehouse(spark, str(tmp_path / "wh"))
