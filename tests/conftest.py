"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from feedlake.session import local_session, session_settings
from tests.awkward import write_edge_case_dataset
from tests.helpers import LARGE_SCALE_CONF, write_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        cores=os.cpu_count(),
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            # The tests run thousands of tiny jobs, too short to benefit from the optimising JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def scratch_contents(spark):
    """Return a function that lists the contents of the session's checkpoint directory."""
    return lambda: set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())


@pytest.fixture
def deliver(tmp_path_factory):
    """Return a function that writes named feed files to a new directory and returns its path."""
    return lambda **files: write_feed(tmp_path_factory.mktemp("feed"), files)
