"""Queries that ingest and parse statistics service responses and derive population by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from worksledger.operators import population
from worksledger.plans import curation, landing
from worksledger.plans.population import build_population
from worksledger.queries import inputs
from worksledger.settings import DEFAULTS, JobRun, Settings
from worksledger.sources import jsonstat, pxweb
from worksledger.sources.layers import ExternalTable, Warehouse
from worksledger.sources.scratch import materialize
from worksledger.sources.tables import (
    filter_latest_run,
    read_table,
    create_summary_table,
)


def land_statistics_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new, valid responses that pass checksum verification, and return the outcome of every response."""
    responses_df = read_table(spark, data_dir, "stat_cubes", spread=True)
    landed_version = landing.land_statistics(
        Warehouse.scratch(spark), responses_df, JobRun.manual()
    )
    return landed_version.read("outcomes").select(
        "cube_id", "source_name", "outcome", "cell_count", "stored_cube_id"
    )


def jsonstat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid JSON-stat cube into one labelled row per cell."""
    return jsonstat.read_cells(read_table(spark, data_dir, "stat_cubes", spread=True))


def pxweb_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each parseable PX-Web response into one labelled row per data item."""
    return pxweb.read_cells(read_table(spark, data_dir, "stat_cubes", spread=True))


def pxweb_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each PX-Web response's row count against the count expected from its query."""
    return pxweb.check_completeness(
        read_table(spark, data_dir, "stat_cubes", spread=True)
    )


def region_population(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the population of each official region from the latest census run, matching on code by default."""
    census_df = filter_latest_run(read_table(spark, data_dir, "census_cells"))
    regions_df = inputs.read_regions(spark, data_dir)
    layer = Warehouse.scratch(spark).layer("population")
    population_version = layer.publish(
        lambda draft: curation.write_population(draft, census_df, regions_df, settings)
    )
    return population_version.read_or_empty(
        "population", like=create_summary_table(spark, [], population.POPULATION_SCHEMA)
    )


def population_by_label(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match census cells to regions by label, for tables whose codes cannot be used as join keys."""
    cells_df = read_table(spark, data_dir, "census_cells")
    regions_df = inputs.read_regions(spark, data_dir)
    return population.match_cells(
        cells_df, regions_df, "label", settings.region_aliases
    ).select(
        "run_id",
        "geo_code",
        "measure_name",
        "source_label",
        "match_status",
        "region_code",
        "population",
    )


def population_guards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each census run as a source of regional population, matching both by code and by label."""
    cells_df = read_table(spark, data_dir, "census_cells")
    regions_df = inputs.read_regions(spark, data_dir)
    aliases = settings.region_aliases
    code_matches_df, label_matches_df = (
        population.match_cells(cells_df, regions_df, mode, aliases)
        for mode in population.MATCH_MODES
    )
    return population.validate_census_runs(
        code_matches_df.unionByName(label_matches_df), regions_df
    )


def cube_population_guards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each decoded JSON-stat or PX-Web response as a source of regional population."""
    responses_df = read_table(spark, data_dir, "stat_cubes", spread=True)
    regions_df = inputs.read_regions(spark, data_dir)
    decoded_df = jsonstat.read_cells(responses_df, "titles").unionByName(
        pxweb.read_cells(responses_df, "titles")
    )
    cells_df = population.census_from_cubes(
        decoded_df, "cube_id", lit(settings.area_dimension)
    ).drop("census_period")
    matched_df = population.match_cells(materialize(cells_df), regions_df, "code")
    return population.validate_census_runs(matched_df, regions_df).select(
        col("run_id").cast("bigint").alias("cube_id"),
        "measures",
        "regions_matched",
        "regions_repeated",
        "regions_without_value",
        "verdict",
    )


def population_from_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land census responses; return regional population, or the rejection reason, for each source's latest response."""
    warehouse = Warehouse.scratch(spark)
    landing.land_statistics(
        warehouse,
        read_table(spark, data_dir, "census_responses", spread=True),
        JobRun.manual(),
    )
    population_version = build_population(
        warehouse, ExternalTable(read_table(spark, data_dir, "geo_codes")), settings
    )
    population_df = population_version.read("population").select(
        "source_name", *population.POPULATION_COLUMNS
    )
    ambiguous_labels = when(
        col("verdict") == population.ACCEPTED, col("ambiguous_labels")
    ).alias("ambiguous_labels")
    report_df = population_version.read("report").join(
        population_df, "source_name", "left"
    )
    return report_df.select(
        "source_name",
        "cube_id",
        "verdict",
        *population.POPULATION_COLUMNS,
        ambiguous_labels,
    )
