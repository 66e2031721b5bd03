"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from worksledger.errors import LedgerError
from worksledger.sources.files import HadoopFileSystem, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Set to true to treat a local path as mounted on every node and skip the shared storage probe.
SHARED_MOUNT_SETTING = "spark.worksledger.sharedMount"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
# The hyphen prevents a collision with a table's folder.
FOLDER_IN_WAREHOUSE = "worksledger-scratch"

_verified_mounts: set[tuple[str, str]] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. On a cluster, default to one in the SQL warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    is_local = sc.master.partition("[")[0] == "local"
    if folder is None and is_local:
        folder = folder_of_this_process().name
    elif folder is None and (warehouse := spark.conf.get(WAREHOUSE_SETTING, None)):
        folder = f"{warehouse.rstrip('/')}/{FOLDER_IN_WAREHOUSE}"
    if folder is None or not (is_local or _is_reachable(spark, folder)):
        raise _shared_folder_error()
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def _shared_folder_error() -> LedgerError:
    return LedgerError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def _is_reachable(spark: SparkSession, folder: str) -> bool:
    is_mounted = spark.conf.get(SHARED_MOUNT_SETTING, "false").lower() == "true"
    if (
        is_mounted
        or (urlsplit(folder).scheme or HadoopFileSystem(spark, folder).scheme) != "file"
    ):
        return True
    mount_key = spark.sparkContext.applicationId, folder
    if mount_key not in _verified_mounts and _probe_shared_storage(spark, folder):
        _verified_mounts.add(mount_key)
    return mount_key in _verified_mounts


def _probe_shared_storage(spark: SparkSession, folder: str) -> bool:
    """Write one row per core and check that all can be read back. Rows on node-local disks will be missing."""
    probe_folder = OwnedFolder(spark, folder, "trial")
    num_tasks = spark.sparkContext.defaultParallelism
    try:
        return (
            stored(spark.range(0, num_tasks, 1, num_tasks), probe_folder).count()
            == num_tasks
        )
    except Py4JJavaError as error:
        raise _shared_folder_error() from error
    finally:
        probe_folder.discard()


@cache
def folder_of_this_process() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(
        prefix="worksledger-", ignore_cleanup_errors=True
    )


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Return a new scratch folder under the shared folder."""
    return OwnedFolder(spark, get_shared_folder(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so all consumers see the same rows without recomputing it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, folder: OwnedFolder) -> DataFrame:
    """Like ``materialize``, but use Parquet for column pruning and accurate size statistics."""
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
