"""Inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worksledger.operators import curation
from worksledger.operators.population import match_cells, region_population
from worksledger.operators.regions import official_regions
from worksledger.settings import DEFAULTS, Settings
from worksledger.sources.tables import filter_latest_run, latest_run_id, read_table

# Placeholder for an empty input, which has no run ID of its own.
EMPTY_RUN_ID = "empty"


def get_latest_run_id(df: DataFrame, column: str = "run_id") -> str:
    """Return the latest run ID in ``df``, or ``EMPTY_RUN_ID`` if there is none."""
    run_id = latest_run_id(df, column)
    return EMPTY_RUN_ID if run_id is None else run_id


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official regions from the geographic codes table."""
    return official_regions(read_table(spark, data_dir, "geo_codes"))


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the lookup tables for curation: geographic codes and the latest census run."""
    return {
        "geo_codes": read_table(spark, data_dir, "geo_codes"),
        "census_cells": filter_latest_run(read_table(spark, data_dir, "census_cells")),
    }


def get_latest_population(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each region's population from the latest census run, or no rows if that run is rejected."""
    census_run = filter_latest_run(read_table(spark, data_dir, "census_cells"))
    cells = match_cells(
        census_run,
        read_regions(spark, data_dir),
        settings.population_match,
        settings.region_aliases,
    )
    return region_population(cells)


def contract_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the curated contracts without their official region, for queries that do not need it."""
    return curation.with_metrics(
        read_table(spark, data_dir, "staged_contracts"), settings.as_of
    )


def build_curated_contracts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    spread: bool = False,
) -> DataFrame:
    """Build the curated contracts without writing them. Spark prunes the columns that a query does not use."""
    staged = read_table(spark, data_dir, "staged_contracts")
    matches = curation.region_matches(staged, read_regions(spark, data_dir), settings)
    return curation.curate(
        read_table(spark, data_dir, "staged_contracts", spread=spread),
        matches,
        settings.as_of,
    )


def get_staged_run_id(spark: SparkSession, data_dir: str) -> str:
    """Return the raw run ID of the staged contracts."""
    return get_latest_run_id(
        read_table(spark, data_dir, "staged_contracts"), "raw_run_id"
    )
