"""Contractor queries: portfolios, joint venture networks and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worksledger.operators import contractors
from worksledger.queries.inputs import contract_metrics
from worksledger.settings import DEFAULTS, Settings
from worksledger.sources.tables import read_table


def contractor_portfolio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate curated contracts per firm: their value and the total, joint venture and delayed counts."""
    members = read_table(spark, data_dir, "staged_members")
    return contractors.aggregate_portfolios(
        members, contract_metrics(spark, data_dir, settings)
    )


def joint_venture_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of firms linked directly or transitively by shared contracts."""
    return contractors.build_venture_networks(
        read_table(spark, data_dir, "staged_members")
    )


def contractor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the names that refer to the same firm, using former names and registration numbers."""
    return contractors.resolve_firm_identities(
        read_table(spark, data_dir, "staged_members")
    )
