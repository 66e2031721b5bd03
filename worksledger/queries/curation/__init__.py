"""Curation queries on staged contracts: regions, derived metrics, record hashes and members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from worksledger.operators import curation
from worksledger.operators.regions import region_keys
from worksledger.plans.curation import curate, write_members
from worksledger.plans.layout import publish_table, quarantined
from worksledger.queries import inputs
from worksledger.settings import DEFAULTS, JobRun, Settings
from worksledger.sources.layers import ExternalTable, Warehouse
from worksledger.sources.scratch import materialize
from worksledger.sources.tables import read_table

CURATED_OVERVIEW_COLUMNS = """
    contract_id status_name region region_code region_name region_matched project_cost physical_accomplishment
    award_savings_php award_to_abc_pct is_delayed warning_codes record_hash
    """.split()


def _read_staged_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_contracts")


def curate_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the curated layer, and return the main columns of its contracts."""
    tables = {
        "contracts": read_table(spark, data_dir, "staged_contracts", spread=True),
        "members": read_table(spark, data_dir, "staged_members"),
        **inputs.read_lookups(spark, data_dir),
    }
    external_tables = {name: ExternalTable(df) for name, df in tables.items()}
    curated = curate(
        Warehouse.scratch(spark),
        inputs.get_staged_run_id(spark, data_dir),
        external_tables,
        JobRun.manual(),
        settings,
    )
    return curated.read("contracts").select(CURATED_OVERVIEW_COLUMNS)


def curate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the members of curated contracts, quarantine the rest, and return each member's disposition."""
    members = ExternalTable(read_table(spark, data_dir, "staged_members"))
    layer = Warehouse.scratch(spark).layer("members")
    published = layer.publish(
        lambda draft: write_members(
            draft, members, _read_staged_contracts(spark, data_dir), JobRun.manual()
        )
    )
    curated = published.read("members").withColumn("disposition", lit("curated"))
    return curated.unionByName(
        published.read("member_quarantine"), allowMissingColumns=True
    ).select(
        "contract_id",
        "member_position",
        "contractor_name",
        "contractor_source_id",
        "disposition",
        "error_codes",
    )


def curate_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the curation report: row counts, region coverage and the number of delayed contracts."""
    staged = _read_staged_contracts(spark, data_dir)
    matches = materialize(
        curation.region_matches(staged, inputs.read_regions(spark, data_dir), settings)
    )
    members = curation.with_parent_status(
        read_table(spark, data_dir, "staged_members"), staged
    )
    report = curation.curation_report(staged, members, matches, settings.as_of)
    return publish_table(Warehouse.scratch(spark), "curation_report", report)


def region_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the official regions with the join keys used to match region labels."""
    return region_keys(inputs.read_regions(spark, data_dir))


def region_label_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each staged region label to an official region, or flag it as ambiguous or unknown."""
    return curation.region_matches(
        _read_staged_contracts(spark, data_dir),
        inputs.read_regions(spark, data_dir),
        settings,
    )


def record_hashes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the hash of each curated contract's business columns, which loads use to skip unchanged rows."""
    return inputs.build_curated_contracts(
        spark, data_dir, settings, spread=True
    ).select("contract_id", "record_hash")


def curate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged contracts with invalid progress values, for their implementing offices to correct."""
    quarantine_df = quarantined(
        curation.rejected(_read_staged_contracts(spark, data_dir)), JobRun.manual()
    )
    published = publish_table(
        Warehouse.scratch(spark), "curation_quarantine", quarantine_df
    )
    return published.select(
        "contract_id", "implementing_office", "status", "progress_pct", "error_codes"
    )
