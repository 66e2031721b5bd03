"""Queries that load a batch into a copy of the target table and reconcile the batch with the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from worksledger.operators.loading import (
    KEY,
    LOAD_COLUMNS,
    filter_valid_rows,
    rejected,
    summarise_partition_loads,
    find_target_mismatches,
    with_load_errors,
)
from worksledger.plans import loading
from worksledger.plans.layout import publish_table, quarantined
from worksledger.plans.partitioning import partition
from worksledger.session import run_in_parallel
from worksledger.settings import JobRun
from worksledger.sources.layers import ExternalTable, Warehouse
from worksledger.sources.partitions import Slice
from worksledger.sources.tables import read_table, create_summary_table

HIGH_VOLUME_MONTH = Slice(2023, 5)
# Run ID recorded in the audit log for loads of the batch table.
BATCH_RUN_ID = "batch"
# Covers a month, its full year, an empty month and a reload of the first month.
AUDITED_SLICES = (HIGH_VOLUME_MONTH, Slice(2023), Slice(1999, 1), HIGH_VOLUME_MONTH)
LOAD_REPORT_SCHEMA = """
    attempt int, rows_read bigint, rows_loadable bigint, rows_quarantined bigint, inserted bigint, updated bigint,
    unchanged bigint, target_rows bigint"""


def _read_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_batch")


def _read_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_contracts")


def load_full_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch and return the full target table with the action applied to each row."""
    warehouse = Warehouse.scratch(spark)
    loading.bootstrap_target(warehouse, _read_target(spark, data_dir))
    version, actions_df = loading.load(
        warehouse, _read_batch(spark, data_dir), JobRun("load_1")
    )
    action = coalesce("action", lit("untouched")).alias("action")
    return (
        loading.TARGET.read(version)
        .join(actions_df, KEY, "left")
        .select(*LOAD_COLUMNS, "load_run_id", action)
    )


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine batch rows that fail load validation and return them with all their error codes."""
    rejected_df = quarantined(
        rejected(with_load_errors(_read_batch(spark, data_dir))), JobRun.manual()
    )
    quarantine_df = publish_table(
        Warehouse.scratch(spark), "load_quarantine", rejected_df
    )
    return quarantine_df.select(
        KEY,
        "project_cost",
        "physical_accomplishment",
        "status_name",
        "record_hash",
        "error_codes",
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch twice and return row counts per attempt. The load is idempotent, so the second is a no-op."""
    warehouse = Warehouse.scratch(spark)
    batch_df = _read_batch(spark, data_dir)
    loading.bootstrap_target(warehouse, _read_target(spark, data_dir))
    reports = [
        {
            "attempt": attempt,
            **loading.load(
                warehouse, batch_df, JobRun(f"load_{attempt}")
            ).version.report,
        }
        for attempt in (1, 2)
    ]
    return create_summary_table(spark, reports, LOAD_REPORT_SCHEMA)


def load_slices_audited(
    spark: SparkSession, data_dir: str, slices: tuple[Slice, ...] = AUDITED_SLICES
) -> DataFrame:
    """Partition the batch, load the given partitions in order and return the audit log, including failures."""
    warehouse = Warehouse.scratch(spark)
    job_run = JobRun.manual()
    run_in_parallel(
        spark,
        lambda: loading.bootstrap_target(warehouse, _read_target(spark, data_dir)),
        lambda: partition(
            warehouse,
            BATCH_RUN_ID,
            ExternalTable(_read_batch(spark, data_dir)),
            job_run,
        ),
    )
    for partition_slice in slices:
        loading.load_slice(warehouse, BATCH_RUN_ID, partition_slice, job_run)
    return loading.read_audit_log(warehouse).select(
        col("load_id").cast("int").alias("attempt"),
        "partition_path",
        "load_year",
        "load_month",
        *loading.AUDIT_COUNTS,
        "status",
        "error_message",
    )


def retry_failed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry every partition whose latest load attempt in the audit log failed."""
    warehouse = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        lambda: loading.bootstrap_target(warehouse, _read_target(spark, data_dir)),
        lambda: loading.bootstrap_audit_log(
            warehouse, read_table(spark, data_dir, "partition_loads")
        ),
    )
    retries_df = loading.retry_failed_slices(
        warehouse, BATCH_RUN_ID, _read_batch(spark, data_dir), JobRun.manual()
    )
    return retries_df.select(
        "failed_load_id", "load_year", "load_month", *loading.AUDIT_COUNTS, "status"
    )


def target_reconcile(
    spark: SparkSession, data_dir: str, month: Slice = HIGH_VOLUME_MONTH
) -> DataFrame:
    """Find missing, mismatched and extra target rows relative to the batch, for the full table and for one month."""
    expected_df = filter_valid_rows(with_load_errors(_read_batch(spark, data_dir)))
    target_df = _read_target(spark, data_dir)
    return find_target_mismatches(expected_df, target_df).union(
        find_target_mismatches(expected_df, target_df, month)
    )


def slice_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the audit log by partition to identify repeated failures and stale partitions."""
    return summarise_partition_loads(read_table(spark, data_dir, "partition_loads"))
