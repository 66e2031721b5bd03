"""Queries that stage published releases or run individual staging parsers and rule sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from worksledger import register
from worksledger.functions import parsing
from worksledger.functions.text import clean_text, holds
from worksledger.operators import children, warnings
from worksledger.operators.fields import (
    TEMPORAL_KINDS,
    parsing_outcomes,
    with_parsed_fields,
)
from worksledger.operators.staging import Staging, list_summary
from worksledger.plans import staging
from worksledger.plans.layout import publish_by_release
from worksledger.queries import inputs
from worksledger.settings import JobRun
from worksledger.sources.layers import ExternalTable, Warehouse
from worksledger.sources.tables import read_validated_table, read_table

ROW_KEY_COLUMNS = ("run_id", "contract_id")
DESCRIPTIVE_COLUMNS = "contract_id contract_name description category status region province program_name".split()
STAGED_OVERVIEW_COLUMNS = """
    contract_id contract_name status region implementing_office infra_year budget_php abc_php award_amount_php
    progress_pct start_date expiry_date date_of_award is_verified contractor_count is_joint_venture bidder_count
    warning_codes raw_run_id
    """.split()


def _releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_contracts", spread=True)


def _read_validated_releases(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    return read_validated_table(
        spark, data_dir, "raw_contracts", spread=True, run_id=run_id
    )


def stage_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest release and return the main columns of its valid contracts."""
    run_id = inputs.get_latest_run_id(read_table(spark, data_dir, "raw_contracts"))
    release = ExternalTable(
        _read_validated_releases(spark, data_dir, run_id).filter(
            col("run_id") == run_id
        )
    )
    staged_version = staging.stage(
        Warehouse.scratch(spark), run_id, release, JobRun.manual()
    )
    return staged_version.read("contracts").select(STAGED_OVERVIEW_COLUMNS)


def stage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid rows of every release with their raw values and error codes."""
    rejected_df = staging.quarantine_rows(
        Staging(_read_validated_releases(spark, data_dir)).rejected(), JobRun.manual()
    )
    quarantine_df = publish_by_release(
        Warehouse.scratch(spark), "quarantine", rejected_df
    )
    return quarantine_df.select(
        *ROW_KEY_COLUMNS,
        "error_codes",
        "abc",
        "award_amount",
        "infra_year",
        "start_date",
    )


def stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a staging report with row counts, rule counts and status counts for each release."""
    report_df = Staging(_read_validated_releases(spark, data_dir)).report()
    return publish_by_release(Warehouse.scratch(spark), "staging_report", report_df)


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the descriptive columns and convert blank strings to null."""
    cleaned_columns = (
        clean_text(field.source).alias(field.name)
        for field in register.get_fields_for_sources(*DESCRIPTIVE_COLUMNS)
    )
    return _releases(spark, data_dir).select("run_id", *cleaned_columns)


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts and years published as strings, distinguishing missing from unparseable values."""
    numeric_fields = register.get_fields_for_sources(
        "abc", "award_amount", "infra_year"
    )
    parsed_df = parsing_outcomes(
        _releases(spark, data_dir), numeric_fields, *ROW_KEY_COLUMNS
    )
    return parsed_df.select(
        *ROW_KEY_COLUMNS,
        "column_name",
        "raw_text",
        col("parsed").alias("parsed_value"),
        "is_bad",
    )


def parse_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates and timestamps to UTC, flagging month-first formats and sentinel values that mean "no date"."""
    temporal_fields = [
        field for field in register.FIELDS if field.kind in TEMPORAL_KINDS
    ]
    text, parsed = col("text"), col("parsed")
    return (
        parsing_outcomes(_releases(spark, data_dir), temporal_fields, *ROW_KEY_COLUMNS)
        .filter(text.isNotNull())
        .select(
            *ROW_KEY_COLUMNS,
            "column_name",
            "raw_text",
            parsing.sentinel_date_to_null(parsed).alias("parsed_at"),
            parsing.is_month_first(text, parsed).alias("is_alternate"),
            holds(parsing.is_placeholder(parsed)).alias("is_placeholder"),
            "is_bad",
        )
    )


def parse_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``verified`` column as a boolean and flag unrecognised values."""
    parsed_df = parsing_outcomes(
        read_table(spark, data_dir, "raw_contracts"),
        register.get_fields_for_sources("verified"),
        *ROW_KEY_COLUMNS,
    )
    return parsed_df.select(
        *ROW_KEY_COLUMNS, "raw_text", col("parsed").alias("is_verified"), "is_bad"
    )


def nested_lists_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the bidders, components and coordinates arrays to lossless JSON, with their element counts."""
    releases_df = _releases(spark, data_dir)
    count_columns, json_columns = zip(
        *(
            list_summary(col(name), name, releases_df.schema[name].dataType)
            for name in register.LIST_COUNT_COLUMNS
        )
    )
    return releases_df.select(*ROW_KEY_COLUMNS, *count_columns, *json_columns)


def contractor_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the contractor field into one row per firm, with its number, former name and markers."""
    releases_df = _releases(spark, data_dir).withColumn(
        "contractor_raw", clean_text("contractor")
    )
    return children.member_rows(releases_df, *ROW_KEY_COLUMNS).drop("member_raw")


def bidder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per bid, partitioned by release."""
    bids_df = children.bidder_rows(_releases(spark, data_dir))
    return publish_by_release(Warehouse.scratch(spark), "bidders", bids_df)


def component_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per component with its coordinates, partitioned by release."""
    components_df = children.component_rows(_releases(spark, data_dir))
    return publish_by_release(Warehouse.scratch(spark), "components", components_df)


def value_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unknown statuses, out-of-range progress or coordinates, negative amounts and inverted date ranges."""
    return warnings.warning_rows(
        with_parsed_fields(_releases(spark, data_dir), register.FIELDS),
        warnings.value_rules(),
    )


def contractor_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contractor fields that are missing, incomplete, truncated or inconsistent with the winner names."""
    parsed_df = with_parsed_fields(
        _releases(spark, data_dir),
        register.get_fields_for_sources("contractor", "winner_names", "status"),
    )
    return warnings.warning_rows(
        children.with_members(parsed_df), warnings.contractor_rules()
    )


def winner_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose published winner list differs from the one derived from the contractor field."""
    return children.find_winner_mismatches(_releases(spark, data_dir))


def duplicate_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag redundant columns that differ from their originals, before staging drops them."""
    releases_df = read_table(spark, data_dir, "raw_contracts")
    return warnings.warning_rows(
        with_parsed_fields(releases_df, ()),
        warnings.redundant_column_rules(releases_df),
    )
