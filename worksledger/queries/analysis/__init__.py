"""Analytical queries on curated contracts: statuses, delays, cost and spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worksledger.operators import delays, profiling, spending
from worksledger.plans.analysis import analyze
from worksledger.plans.curation import Curated
from worksledger.queries.inputs import (
    contract_metrics,
    build_curated_contracts,
    get_latest_population,
    get_staged_run_id,
)
from worksledger.settings import DEFAULTS, Settings
from worksledger.sources.layers import Warehouse
from worksledger.sources.scratch import materialize
from worksledger.sources.tables import read_table


def analyze_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the full delay analysis, including the model, and return its summary metrics."""
    contracts = build_curated_contracts(spark, data_dir, settings)
    population = get_latest_population(spark, data_dir, settings)
    curated = Curated(
        contracts, population, get_staged_run_id(spark, data_dir), settings.as_of
    )
    return analyze(Warehouse.scratch(spark), curated, settings.study).read("summary")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of curated contracts in each status."""
    return delays.status_counts(contract_metrics(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column's type and missing values, flagging the ten with the most missing."""
    return profiling.null_profile(read_table(spark, data_dir, "staged_contracts"))


def delayed_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ongoing contracts that are past their scheduled end as of the snapshot date."""
    return delays.overdue_contracts(contract_metrics(spark, data_dir, settings))


def delay_rate_by_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank region labels by the delay rate of their ongoing contracts, excluding small groups."""
    return delays.ranked_delay_rates(contract_metrics(spark, data_dir, settings))


def delays_per_capita(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total, ongoing and delayed contracts per 100,000 people in each official region."""
    population = get_latest_population(spark, data_dir, settings)
    return delays.per_capita(
        build_curated_contracts(spark, data_dir, settings), population
    )


def delay_insights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the regions with the highest and lowest delay rate, and the most and fewest delays per capita."""
    per_capita = materialize(delays_per_capita(spark, data_dir, settings))
    return delays.regional_findings(
        delays.delay_rates(contract_metrics(spark, data_dir, settings)), per_capita
    )


def cost_log_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a log-scale cost histogram for delayed and on-schedule contracts."""
    return delays.cost_histogram(contract_metrics(spark, data_dir, settings))


def approx_cost_quantiles_by_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate cost quantiles per region label for delayed and on-schedule contracts."""
    return delays.cost_quantiles(contract_metrics(spark, data_dir, settings))


def budget_basis_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per programme year whether published budgets match the approved budget, the award, both or neither."""
    return spending.budget_basis(read_table(spark, data_dir, "staged_contracts"))


def regional_spending_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate spending, award savings and delays by official region and year, with subtotals."""
    return spending.spending_rollup(build_curated_contracts(spark, data_dir, settings))
