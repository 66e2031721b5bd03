"""Helpers for creating a SparkSession, reading its configuration and running actions concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile methods above this size, which makes processing wide rows 3x slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a call site for every column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 16


def build_session(
    app_name: str = "worksledger", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession using the master set by ``spark-submit``."""
    options = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def local_session(cores: int, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a local-mode SparkSession with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(conf={**local_conf, **(conf or {})})


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark size setting, such as ``64m``, in bytes."""
    size, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(size) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Overlapping jobs keeps executors busy while one job's last tasks finish. Waits for all
    actions to complete before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
