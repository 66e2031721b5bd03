"""Queries that profile published releases and compare them with each other and with the portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worksledger.operators import profiling, releases
from worksledger.operators.listings import get_latest_records
from worksledger.sources.listings import read_pages, read_records
from worksledger.sources.tables import filter_latest_run, read_table


def release_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each release's row count, ID uniqueness and consistency of redundant columns."""
    return profiling.release_profile(read_table(spark, data_dir, "raw_contracts"))


def duplicate_contract_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs within each release, distinguishing exact duplicates from conflicting records."""
    return profiling.find_duplicate_ids(read_table(spark, data_dir, "raw_contracts"))


def source_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each release has malformed IDs, payments, or completed contracts below 100% progress."""
    return profiling.source_expectations(read_table(spark, data_dir, "raw_contracts"))


def null_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose empty-value rate changed by more than five percentage points since the previous release."""
    return profiling.detect_empty_rate_drift(
        read_table(spark, data_dir, "raw_contracts")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each text column, per release and overall."""
    return profiling.distinct_text_profile(
        read_table(spark, data_dir, "raw_contracts", spread=True)
    )


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts added, removed or changed in each release."""
    return releases.release_changes(read_table(spark, data_dir, "raw_contracts"))


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latest release's coverage against the portal's reported count for each status."""
    release_df = filter_latest_run(read_table(spark, data_dir, "raw_contracts"))
    return releases.baseline_coverage(
        release_df, read_table(spark, data_dir, "landed_files")
    )


def listing_release_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest release with the portal's listings at the contract level."""
    listings_df = get_latest_records(
        read_records(
            read_pages(read_table(spark, data_dir, "landed_files", spread=True))
        )
    )
    return releases.reconcile_with_listings(
        filter_latest_run(read_table(spark, data_dir, "raw_contracts")), listings_df
    )


def release_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum per release, independent of row order, to detect duplicate releases."""
    return profiling.release_fingerprints(read_table(spark, data_dir, "raw_contracts"))
