"""Validate census responses and extract the population of each official region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    ltrim,
    nvl2,
    sort_array,
    to_json,
    when,
    zip_with,
)

from worksledger.functions.numeric import nearest_integer, nan_to_null
from worksledger.functions.text import strip
from worksledger.operators.regions import Aliases, match_labels, with_region
from worksledger.settings import DEFAULTS

MATCH_MODES = ("code", "label")
USABLE_VERDICTS = ("ok", "incomplete")
PERIOD_PREFIX = "Parameter: "
ACCEPTED = "accepted"
POPULATION_COLUMNS = (
    "region_code",
    "region_name",
    "source_label",
    "population",
    "census_period",
)
POPULATION_SCHEMA = """
    region_code string, region_name string, source_label string, population bigint, census_period string"""


def census_from_cubes(
    cells_df: DataFrame, run_id_col: str, area_dimension: Column, *passthrough_cols: str
) -> DataFrame:
    """Convert decoded cube cells with ``titles`` to census cells, taking ``run_id`` from ``run_id_col``.

    A cell's measure is its coordinates in the non-area dimensions, so a cube that selects multiple
    values of any of them has multiple measures. ``census_period`` is the human-readable form of those
    coordinates. If a cube has no area dimension, its cells have a null ``geo_code``.
    """
    area_index = array_position("dimension_ids", area_dimension).cast("int") - 1

    def drop_area_dimension(dimension_values: Column) -> Column:
        return F.filter(dimension_values, lambda _, index: index != area_index)

    dimension_labels = zip_with(
        "titles", "labels", lambda title, label: concat_ws(": ", title, label)
    )
    return cells_df.select(
        col(run_id_col).cast("string").alias("run_id"),
        get("codes", area_index).alias("geo_code"),
        get("labels", area_index).alias("geo_label"),
        to_json(drop_area_dimension(col("codes"))).alias("measure_name"),
        col("cell_value").alias("figure"),
        array_join(drop_area_dimension(dimension_labels), "; ").alias("census_period"),
        *passthrough_cols,
    )


def match_cells(
    cells_df: DataFrame,
    regions_df: DataFrame,
    mode: str,
    aliases: Aliases = DEFAULTS.region_aliases,
) -> DataFrame:
    """Match census cells to regions by code or label, and add ``source_label`` and ``population``."""
    # Leading dots indicate an area's depth in the hierarchy.
    source_label = strip(ltrim(strip("geo_label"), lit(".")))
    labelled_df = cells_df.withColumns(
        {
            "source_label": source_label,
            "population": nearest_integer("figure"),
            "match_mode": lit(mode),
        }
    )
    if mode == "label":
        return with_region(
            labelled_df,
            "source_label",
            match_labels(labelled_df, "source_label", regions_df, aliases),
        )
    if mode == "code":
        matched_df = labelled_df.join(
            regions_df, col("geo_code") == col("region_code"), "left"
        )
        return matched_df.withColumn(
            "match_status", nvl2("region_code", lit("matched"), lit("unmatched"))
        )
    raise ValueError(f"census cells match by one of {MATCH_MODES}, not by {mode!r}")


def validate_census_runs(matched_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Return region coverage and a validation ``verdict`` for each census run and match mode."""
    run_key = ["run_id", "match_mode"]
    measure_counts_df = matched_df.groupBy(*run_key).agg(
        count_distinct("measure_name").alias("measures"),
        count("geo_code").alias("areas"),
    )
    region_counts_df = matched_df.groupBy(*run_key, "region_code").agg(
        count("*").alias("cells"), count(nan_to_null("figure")).alias("figures")
    )
    has_region = col("region_code").isNotNull()
    # Both collected lists are bounded by the number of official regions, regardless of the cell count.
    coverage_df = region_counts_df.groupBy(*run_key).agg(
        count("region_code").alias("regions_matched"),
        count_if(has_region & (col("cells") > 1)).alias("regions_repeated"),
        count_if(has_region & (col("figures") == 0)).alias("regions_without_value"),
        collect_list("region_code").alias("covered_codes"),
    )
    all_codes = regions_df.agg(collect_list("region_code")).scalar()
    return (
        measure_counts_df.join(coverage_df, run_key)
        .withColumn(
            "uncovered_codes", sort_array(array_except(all_codes, "covered_codes"))
        )
        .withColumn("verdict", _census_verdict())
        .drop("covered_codes", "areas")
    )


def _census_verdict() -> Column:
    return (
        when(col("areas") == 0, "no_area_dimension")
        .when(col("measures") > 1, "several_measures")
        .when(col("regions_repeated") > 0, "repeated_region")
        .when(col("regions_matched") == 0, "no_region")
        .when(
            (array_size("uncovered_codes") > 0) | (col("regions_without_value") > 0),
            "incomplete",
        )
        .otherwise("ok")
    )


def source_report(
    sources_df: DataFrame, matched_df: DataFrame, regions_df: DataFrame
) -> DataFrame:
    """Add each source's coverage gaps and ``verdict``: ``ACCEPTED`` or a rejection reason.

    Cells belong to the source whose name equals their ``run_id``. Uncovered regions, regions without
    a value and ambiguous labels are reported but do not cause rejection.
    """
    is_ambiguous = col("match_status") == "ambiguous"
    gaps_df = matched_df.groupBy("run_id").agg(
        sort_array(collect_set(when(isnull("population"), col("region_code")))).alias(
            "codes_without_value"
        ),
        sort_array(collect_set(when(is_ambiguous, col("source_label")))).alias(
            "ambiguous_labels"
        ),
    )
    validation_df = validate_census_runs(matched_df, regions_df).select(
        "run_id", "verdict", "uncovered_codes"
    )
    results_df = validation_df.join(gaps_df, "run_id").withColumnRenamed(
        "run_id", "source_name"
    )
    verdict = col("verdict")
    return sources_df.join(results_df, "source_name", "left").withColumn(
        "verdict",
        when(verdict.isNull(), "nothing_stored")
        .when(verdict.isin(*USABLE_VERDICTS), ACCEPTED)
        .when(verdict == "several_measures", "several_values")
        .otherwise(verdict),
    )


def region_population(matched_df: DataFrame) -> DataFrame:
    """Return the population of each matched region for a single census run.

    The result is empty if the run has multiple measures or duplicate regions.
    """
    has_single_measure = F.min("measure_name") == F.max("measure_name")
    is_valid_df = matched_df.agg(
        has_single_measure & (count("region_code") == count_distinct("region_code"))
    )
    return matched_df.filter(
        col("region_code").isNotNull() & is_valid_df.scalar()
    ).select(
        "region_code",
        "region_name",
        "source_label",
        "population",
        concat(lit(PERIOD_PREFIX), "measure_name").alias("census_period"),
    )
