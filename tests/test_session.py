"""Test settings derived from the Spark session."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from worksledger.errors import LedgerError
from worksledger.session import get_conf_bytes, run_in_parallel
from worksledger.sources.scratch import (
    SHARED_FOLDER_SETTING,
    SHARED_MOUNT_SETTING,
    get_shared_folder,
)


def _make_stub_session(master, conf):
    """Return a minimal SparkSession stub for testing shared folder resolution."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def _make_stub_cluster(spark, conf, lost_tasks=0):
    """Return a cluster session stub that runs real Spark jobs.

    Rows in the first `lost_tasks` partitions are dropped to simulate a disk that is not shared across nodes.
    """
    cluster = _make_stub_session("yarn", conf)
    for name in ("_jvm", "_jsc", "applicationId", "defaultParallelism"):
        setattr(cluster.sparkContext, name, getattr(spark.sparkContext, name))
    cluster.range = lambda *args: spark.range(*args).filter(
        f"spark_partition_id() >= {lost_tasks}"
    )
    return cluster


def test_shared_folder_is_read_from_cluster_config():
    assert (
        get_shared_folder(
            _make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(LedgerError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(_make_stub_session(master, {}))


def test_local_path_on_cluster_requires_shared_mount(spark, tmp_path):
    """A path counts as a shared mount if it is configured as one or a write/read probe returns every row."""
    conf = {SHARED_FOLDER_SETTING: tmp_path.as_uri()}
    with pytest.raises(LedgerError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(_make_stub_cluster(spark, conf, lost_tasks=1))
    assert (
        get_shared_folder(
            _make_stub_session("yarn", {**conf, SHARED_MOUNT_SETTING: "true"})
        )
        == tmp_path.as_uri()
    )
    assert get_shared_folder(_make_stub_cluster(spark, conf)) == tmp_path.as_uri()


def test_path_without_scheme_resolves_against_default_filesystem(spark, tmp_path):
    conf = {SHARED_FOLDER_SETTING: str(tmp_path)}
    with pytest.raises(LedgerError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(_make_stub_cluster(spark, conf, lost_tasks=1))
    assert get_shared_folder(_make_stub_cluster(spark, conf)) == str(tmp_path)


def test_mount_probe_runs_once_and_cleans_up(spark, tmp_path):
    (tmp_path / "earlier").touch()
    cluster = _make_stub_cluster(spark, {SHARED_FOLDER_SETTING: str(tmp_path)})
    cluster.range = Mock(wraps=cluster.range)
    assert get_shared_folder(cluster) == get_shared_folder(cluster) == str(tmp_path)
    assert cluster.range.call_count == 1
    assert [path.name for path in tmp_path.iterdir()] == ["earlier"]


def test_cluster_without_checkpoint_dir_falls_back_to_warehouse_dir():
    cluster = _make_stub_session("yarn", {"spark.sql.warehouse.dir": "hdfs:///tables/"})
    cluster.sparkContext.setCheckpointDir = Mock()
    assert get_shared_folder(cluster) == "hdfs:///tables/worksledger-scratch"
    cluster.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///tables/worksledger-scratch"
    )


def test_checkpoint_dir_takes_precedence_over_warehouse_dir():
    conf = {
        SHARED_FOLDER_SETTING: "hdfs:///shared",
        "spark.sql.warehouse.dir": "hdfs:///tables",
    }
    assert get_shared_folder(_make_stub_session("yarn", conf)) == "hdfs:///shared"


def test_local_warehouse_dir_must_pass_mount_probe(spark, tmp_path):
    conf = {"spark.sql.warehouse.dir": tmp_path.as_uri()}
    with pytest.raises(LedgerError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(_make_stub_cluster(spark, conf, lost_tasks=1))
    assert (
        get_shared_folder(_make_stub_cluster(spark, conf))
        == f"{tmp_path.as_uri()}/worksledger-scratch"
    )


def test_unwritable_warehouse_dir_error_includes_config_key(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(LedgerError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(
            _make_stub_cluster(
                spark, {"spark.sql.warehouse.dir": str(tmp_path / "file")}
            )
        )


@pytest.mark.parametrize(
    ("text", "size"),
    [("10485760b", 10 * 2**20), ("64MB", 2**26), ("1g", 2**30), ("-1", -1)],
)
def test_get_conf_bytes_parses_size_units(text, size):
    assert get_conf_bytes(_make_stub_session("local", {"size": text}), "size") == size


def test_parallel_actions_preserve_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "test")
    assert run_in_parallel(
        spark, spark.range(3).count, lambda: context.getLocalProperty("owner")
    ) == [3, "test"]
    context.setLocalProperty("owner", None)
