from __future__ import annotations

import os

import pytest

from tests import awkward
from worksledger.session import local_session
from worksledger.sources.layers import Warehouse
from worksledger.sources.scratch import SHARED_FOLDER_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A zone with daylight saving time and a half-hour offset exposes any dependence on the session time zone.
    time_zone = "America/St_Johns"
    warehouse_dir = str(tmp_path_factory.mktemp("catalog"))
    session = local_session(
        4,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.warehouse.dir": warehouse_dir,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _get_sample_data_dir(scale_factor):
    root = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1"
    )
    return os.path.join(root, scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_all(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_on_cluster(spark, monkeypatch, tmp_path_factory):
    """Simulate a cluster that uses a mounted drive as shared storage."""
    mount_uri = tmp_path_factory.mktemp("mount").as_uri()
    monkeypatch.setattr(spark.sparkContext, "master", "spark://master:7077")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: mount_uri)


@pytest.fixture
def as_if_on_bare_cluster(spark, monkeypatch):
    """Simulate a cluster with no checkpoint directory. Return the mutable set of config keys that appear unset."""
    hidden_keys = {SHARED_FOLDER_SETTING}
    original_get = spark.conf.get
    monkeypatch.setattr(spark.sparkContext, "master", "spark://master:7077")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: (
            None if key in hidden_keys else original_get(key, *default)
        ),
    )
    monkeypatch.setattr("worksledger.llm.workers._supplied_applications", set())
    return hidden_keys


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths: disable broadcast joins and partition coalescing, and lower the hot-key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr("worksledger.operators.joins.MIN_HOT_ROWS", 10)
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
