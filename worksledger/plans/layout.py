"""Warehouse layer names and helpers for adding job lineage and publishing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from worksledger.functions.parsing import timestamp_literal
from worksledger.settings import JobRun
from worksledger.sources.layers import Warehouse

# Layers created for each release of the register.
RAW = "raw"
STAGED = "staged"
CURATED = "curated"
PARTITIONED = "partitioned"
LOADED = "loaded"
# Layers shared across releases.
TARGET = "target"
AUDIT = "audit"
VALIDATION = "validation"
DELIVERIES = "deliveries"
LISTINGS = "listings"
STATISTICS = "statistics"
POPULATION = "population"
ANALYSIS = "analysis"
TUNING = "tuning"
SAMPLE = "sample"
FORMATS = "formats"


def with_job_metadata(df: DataFrame, job: JobRun, timestamp_column: str) -> DataFrame:
    """Add the job's run ID and start timestamp as columns."""
    return df.withColumns(
        {
            "job_run_id": lit(job.run_id),
            timestamp_column: timestamp_literal(job.started_at),
        }
    )


def quarantined(rejected: DataFrame, job: JobRun) -> DataFrame:
    """Add job metadata to rejected rows and rebalance them to avoid writing one small file per task."""
    return with_job_metadata(rejected, job, "quarantined_at_utc").hint("rebalance")


def publish_table(
    warehouse: Warehouse, name: str, df: DataFrame, *partition_by: str
) -> DataFrame:
    """Publish a table as a layer of the same name and return the stored data."""
    return (
        warehouse.layer(name)
        .publish(lambda draft: {"rows": draft.write(name, df, partition_by).rows})
        .read(name)
    )


def publish_by_release(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Like ``publish_table``, but partitioned by a copy of ``run_id`` so the column stays in the data files."""
    return publish_table(
        warehouse, name, df.withColumn("release", col("run_id")), "release"
    ).drop("release")
