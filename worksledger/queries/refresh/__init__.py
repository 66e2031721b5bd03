"""Queries that run the pipeline from published releases to the validated target, each in a new warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from worksledger.operators.loading import LOAD_COLUMNS
from worksledger.plans import layout
from worksledger.plans.export import summarise_export
from worksledger.plans.loading import read_target
from worksledger.plans.refresh import Refresh, backfill, submit
from worksledger.queries import inputs
from worksledger.queries.loading import HIGH_VOLUME_MONTH
from worksledger.settings import DEFAULTS, Settings
from worksledger.sources.layers import Report, Warehouse
from worksledger.sources.partitions import Slice
from worksledger.sources.tables import (
    latest_run_id,
    read_validated_table,
    read_table,
    create_summary_table,
)

STEPS_SCHEMA = "step string, rows_in bigint, rows_out bigint, rows_quarantined bigint, status string"
SUBMISSIONS_SCHEMA = """
    submission int, run_id string, outcome string, rows_loadable bigint, inserted bigint, updated bigint,
    unchanged bigint, target_rows bigint"""
PRODUCT_SCHEMA = """
    curated_run_id string, curated_checksum string, as_of date, contracts bigint, ongoing bigint, delayed bigint,
    sample_rows bigint, population_cube_id bigint, census_period string, population_revision string,
    population_licence string, population_sha256 string, regions_with_population bigint,
    most_delayed_region string, most_delayed_per_100k double"""
# Default population source for the data product, used when the settings do not specify one.
NATIONAL_CENSUS = "census_0000000"


def _refresh_latest_release(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    partition_slice: Slice | None = None,
) -> tuple[Warehouse, list[Report]]:
    warehouse = Warehouse.scratch(spark)
    refresh = Refresh.of(
        warehouse,
        inputs.get_latest_run_id(read_table(spark, data_dir, "raw_contracts")),
        settings,
    )
    releases_df = read_validated_table(
        spark, data_dir, "raw_contracts", spread=True, run_id=refresh.run_id
    )
    return warehouse, refresh.run(
        releases_df, inputs.read_lookups(spark, data_dir), partition_slice
    )


def daily_refresh_full(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land, stage, curate, partition, load and validate the latest release, then return the target table."""
    warehouse, _ = _refresh_latest_release(spark, data_dir, settings)
    return read_target(warehouse).select(*LOAD_COLUMNS)


def daily_refresh_slice(
    spark: SparkSession,
    data_dir: str,
    partition_slice: Slice = HIGH_VOLUME_MONTH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the daily pipeline, loading only one start-month partition, and return row counts per step."""
    _, step_reports = _refresh_latest_release(
        spark, data_dir, settings, partition_slice
    )
    return create_summary_table(spark, step_reports, STEPS_SCHEMA)


def validate_layers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the daily pipeline and return validation results for the layers it wrote."""
    warehouse, _ = _refresh_latest_release(spark, data_dir, settings)
    return warehouse.layer(layout.VALIDATION).require().read("checks")


def backfill_releases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill all releases into the target in order, then resubmit the latest, which must be a no-op."""
    warehouse = Warehouse.scratch(spark)
    releases_df = read_validated_table(spark, data_dir, "raw_contracts", spread=True)
    lookups = {"geo_codes": read_table(spark, data_dir, "geo_codes")}
    submissions = list(backfill(warehouse, releases_df, lookups, settings))
    if submissions:
        rerun = Refresh.of(warehouse, submissions[-1]["run_id"], settings)
        submissions.append(submit(rerun, rerun.prepare(releases_df, lookups)))
    summary_rows = [
        {"submission": number, **report}
        for number, report in enumerate(submissions, start=1)
    ]
    return create_summary_table(spark, summary_rows, SUBMISSIONS_SCHEMA)


def publish_data_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the latest release's analysis and sample using landed census data; return lineage and key metrics.

    The result is empty if there is no release or no region reference data to curate it against.
    """
    empty_df = create_summary_table(spark, [], PRODUCT_SCHEMA)
    run_id = latest_run_id(read_table(spark, data_dir, "raw_contracts"))
    if run_id is None or inputs.read_regions(spark, data_dir).isEmpty():
        return empty_df
    settings = replace(
        settings, population_source=settings.population_source or NATIONAL_CENSUS
    )
    refresh = Refresh.of(Warehouse.scratch(spark), run_id, settings)
    refresh.publish_product(
        read_validated_table(
            spark, data_dir, "raw_contracts", spread=True, run_id=run_id
        ),
        read_table(spark, data_dir, "geo_codes"),
        read_table(spark, data_dir, "census_responses", spread=True),
    )
    return summarise_export(refresh.warehouse).select(empty_df.columns)
