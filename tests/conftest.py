from __future__ import annotations

import os
from pathlib import Path

import pytest

from hazeline.session import build_session
from tests.folders import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark outside the repository so tasks cannot import the package, as on a cluster without it installed."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a full set of source tables for 24 cities."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Return an empty data folder for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
