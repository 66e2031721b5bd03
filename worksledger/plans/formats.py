"""Export tables to text formats and benchmark storage formats."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, median, zeroifnull

from worksledger.errors import ChecksumMismatchError
from worksledger.plans import layout
from worksledger.session import run_in_parallel
from worksledger.sources.files import OwnedFolder
from worksledger.sources.layers import (
    Draft,
    Report,
    Version,
    Warehouse,
    compute_fingerprint,
)
from worksledger.sources.scratch import stored
from worksledger.sources.tables import create_summary_table
from worksledger.sources.text_formats import FORMATS, FileFormat

RUNS = 5
TASKS = ("write", "full_read", "filtered_read")
TIMINGS_SCHEMA = """
    storage_format string, run int, rows_read bigint, rows_filtered bigint, size_bytes bigint,
    write_s double, full_read_s double, filtered_read_s double"""


def export_and_verify(df: DataFrame, file_format: FileFormat, path: str) -> DataFrame:
    """Write a DataFrame to a new path and return the data read back; raise if the fingerprints differ."""
    spark = df.sparkSession
    expected_fingerprint, _ = run_in_parallel(
        spark, lambda: compute_fingerprint(df), lambda: file_format.write(df, path)
    )
    read_back = file_format.read(spark, path, df.schema)
    if compute_fingerprint(read_back) != expected_fingerprint:
        raise ChecksumMismatchError(
            f"the {file_format.name} files in {path} do not hold the table"
        )
    return read_back


def read_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each file's ``path``, ``length`` and ``content``, skipping Spark's marker files."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def _timed(action: Callable[[], Any]) -> tuple[Any, float]:
    start_time = time.perf_counter()
    return action(), time.perf_counter() - start_time


def _decode_all(df: DataFrame) -> int:
    """Force a full scan and return the row count. Unlike ``count``, this decodes every column."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.format("noop").mode(
        "append"
    ).save()
    return observation.get["rows"]


def _run_trial(
    df: DataFrame, file_format: FileFormat, predicate: Column, folder: OwnedFolder
) -> Report:
    def read() -> DataFrame:
        return file_format.read(df.sparkSession, folder.path, df.schema)

    trial = {"storage_format": file_format.name}
    _, trial["write_s"] = _timed(lambda: file_format.write(df, folder.path))
    trial["rows_read"], trial["full_read_s"] = _timed(lambda: _decode_all(read()))
    trial["rows_filtered"], trial["filtered_read_s"] = _timed(
        lambda: _decode_all(read().filter(predicate))
    )
    return trial


def benchmark_formats(
    warehouse: Warehouse,
    df: DataFrame,
    predicate: Column,
    runs: int = RUNS,
    formats: Sequence[FileFormat] = FORMATS,
) -> Version:
    """Time a write, a full read and a read filtered by ``predicate``; publish 'timings' and 'summary'.

    Trials run sequentially to avoid resource contention and share one materialized copy of the input.
    Each trial's files are deleted after measurement.
    """
    spark = warehouse.spark

    def write(draft: Draft) -> Report:
        source_folder = OwnedFolder(spark, draft.folder.path, "source")
        source, trials = stored(df, source_folder), []
        for file_format in formats:
            size_bytes = None
            for run in range(1, runs + 1):
                folder = OwnedFolder(spark, draft.folder.path, file_format.name)
                trial = _run_trial(source, file_format, predicate, folder)
                if size_bytes is None:
                    size_bytes = (
                        read_data_files(spark, folder.path)
                        .agg(zeroifnull(F.sum("length")))
                        .first()[0]
                    )
                trials.append({**trial, "run": run, "size_bytes": size_bytes})
                folder.discard()
        source_folder.discard()

        timings = create_summary_table(spark, trials, TIMINGS_SCHEMA)
        summary = timings.groupBy("storage_format").agg(
            F.max("run").alias("runs"),
            *(
                F.max(name).alias(name)
                for name in ("rows_read", "rows_filtered", "size_bytes")
            ),
            *(median(f"{task}_s").alias(f"{task}_median_s") for task in TASKS),
        )
        draft.write_all({"timings": timings, "summary": summary})
        return {
            "runs": runs,
            "spark_version": spark.version,
            "cores": spark.sparkContext.defaultParallelism,
        }

    return warehouse.layer(layout.FORMATS).publish(write)
