"""Shared fixtures: a Spark session and helpers for building small DataFrames and warehouses."""

import os
from functools import partial
from itertools import count

import pytest

from ledgerflow.clock import NOW_ENV_VAR
from ledgerflow.session import build_session
from ledgerflow.warehouse import Warehouse
from tests.support import NOW, build_frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", autouse=True)
def fixed_clock():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(NOW_ENV_VAR, NOW.isoformat())
        yield


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and dicts, with decimals and dates given as strings."""
    return partial(build_frame, spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stages_left(tmp_path_factory, monkeypatch):
    """Return a function that counts the staging directories a test has left behind."""
    root = tmp_path_factory.mktemp("stages")
    counter = count()
    monkeypatch.setattr(
        "ledgerflow.session.work_folder", lambda *_: f"{root}/{next(counter)}"
    )
    return lambda: len(list(root.iterdir()))


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def small_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins to mimic large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
