import os

import pytest
from pyspark.sql import SparkSession

from offcentre import limits
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving to verify that no result depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return odd_tables.write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def unusable_dir(tiny_dir, tmp_path_factory):
    return odd_tables.write_invalid_tables(
        tiny_dir, tmp_path_factory.mktemp("unusable")
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Run a test on the sample tables and on small edge-case tables with hot keys, ties and extreme values."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    changed_keys = set()

    def set_conf(key, value):
        changed_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def tight_limits(monkeypatch, setting):
    """Lower every size limit, so that small tables exercise the large-table code paths."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    overrides = {
        "BROADCAST_BYTES": 200,
        "TASK_ROWS": 40,
        "HOT_KEYS": 2,
        "GROUPS_PER_TURN": 2,
        "TASK_VALUES": 170,
        "FETCHED_PARTIALS": 4,
        "HANDED_VALUES": 12,
        "SCANNED_CLUSTERS": 2,
        "INLINE_VALUES": 0,
        "SEARCH_TILE_ROWS": 40,
        "SEARCH_CELLS": 8,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(limits, name, value)


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request):
    """Run a test on both the small-table and the large-table code paths."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
