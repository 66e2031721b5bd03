"""Queries that land source files and parse the portal's paginated listings from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from worksledger.operators import listings, manifests
from worksledger.operators.joins import join_lookup
from worksledger.plans import landing
from worksledger.plans.raw_stores import check_raw_stores
from worksledger.session import run_in_parallel
from worksledger.settings import DEFAULTS, JobRun, Settings
from worksledger.sources.layers import Warehouse
from worksledger.sources.listings import read_pages, read_records
from worksledger.sources.tables import read_table


def land_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land files with a valid checksum and new content, and return the outcome for each file."""
    files, manifest = (
        read_table(spark, data_dir, name)
        for name in ("landed_files", "landing_manifest")
    )
    landed = landing.land_files(
        Warehouse.scratch(spark), files, manifest, JobRun.manual()
    )
    return landed.read("outcomes").select(
        *manifests.FILE_KEY, "outcome", "stored_run_id"
    )


def land_onto_existing_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest each source's latest run into a store bootstrapped from its earlier runs.

    Return each file's outcome, the run it is stored under and its fetch metadata. A file is 'unchanged'
    only if that run still matches its manifest.
    """
    warehouse = Warehouse.scratch(spark)
    job = JobRun.manual()
    tables = [
        read_table(spark, data_dir, name)
        for name in ("landed_files", "landing_manifest")
    ]
    latest_run_ids = (
        tables[0].groupBy("source_name").agg(F.max("run_id").alias("newest"))
    )
    tables = [
        join_lookup(df, latest_run_ids, ["source_name"], "inner") for df in tables
    ]
    earlier_tables = (
        df.filter(col("run_id") < col("newest")).drop("newest") for df in tables
    )
    latest_tables = (
        df.filter(col("run_id") == col("newest")).drop("newest") for df in tables
    )
    landing.bootstrap_file_store(warehouse, *earlier_tables, job)
    outcomes = landing.ingest_files(
        warehouse, *latest_tables, job, settings, store_twins=True
    ).read("outcomes")
    stored_run_id = col("stored_run_id").alias("holding_run_id")
    return outcomes.select(
        *manifests.FILE_KEY, "outcome", stored_run_id, "url", "fetched_at_utc"
    )


def validate_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest stored run of each file and statistics source is intact and has the expected content."""
    warehouse = Warehouse.scratch(spark)
    job = JobRun.manual()
    files, manifest = (
        read_table(spark, data_dir, name)
        for name in ("landed_files", "landing_manifest")
    )
    run_in_parallel(
        spark,
        lambda: landing.bootstrap_file_store(warehouse, files, manifest, job),
        lambda: landing.land_statistics(
            warehouse, read_table(spark, data_dir, "stat_cubes", spread=True), job
        ),
    )
    return check_raw_stores(warehouse)


def land_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each listing run page by page, and return its final status and resume point."""
    files = read_table(spark, data_dir, "landed_files", spread=True)
    return (
        landing.land_pages(Warehouse.scratch(spark), files, JobRun.manual())
        .read("runs")
        .drop("stop_reason")
    )


def latest_run_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run of each source, with its file count and size in bytes."""
    return manifests.latest_runs(read_table(spark, data_dir, "landed_files"))


def verify_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the landed files that are missing, modified or not in the manifest."""
    files, manifest = (
        read_table(spark, data_dir, name)
        for name in ("landed_files", "landing_manifest")
    )
    return manifests.verify_manifest(files, manifest)


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each run to detect reruns with unchanged content."""
    return manifests.run_fingerprints(read_table(spark, data_dir, "landed_files"))


def listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the contract records from all landed pages, regardless of response envelope format."""
    return read_records(
        read_pages(read_table(spark, data_dir, "landed_files", spread=True))
    )


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing run's page and contract counts with the totals reported by the portal."""
    return listings.listing_completeness(
        read_table(spark, data_dir, "landed_files", spread=True)
    )


def listing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra fields in each listing run's records, relative to the expected schema."""
    return listings.detect_schema_drift(
        read_pages(read_table(spark, data_dir, "landed_files", spread=True))
    )
