"""Shared fixtures: a session-scoped local SparkSession and the sample data directories."""

import os
from pathlib import Path

import pytest

from claimtide.session import local_session
from tests.messy import create_messy_source
from tests.support import Source, session_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = local_session(8, {"spark.sql.warehouse.dir": str(temp_dir / "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return create_messy_source(tmp_path_factory.mktemp("messy")).path


@pytest.fixture
def source(tmp_path):
    return Source(tmp_path / "source")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "stored tables")


@pytest.fixture
def few_state_stores(spark):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
