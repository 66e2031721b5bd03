"""Test that queries that persist data return the same results on a cluster with no checkpoint directory configured."""

import pytest

from tests import test_mounted_drive as mounted

pytestmark = pytest.mark.usefixtures("as_if_on_bare_cluster")

QUERIES_WITH_SQL = [
    "analyze_delays",
    "backfill_releases",
    "contractor_identity_groups",
    "bidder_rows",
    "curate_members",
    "component_locations",
    "curate_quarantine",
    "curate_report",
    "curate_contracts",
    "daily_refresh_slice",
    "delay_rate_by_region",
    "delay_insights",
    "delays_per_capita",
    "duplicate_contract_ids",
    "joint_venture_networks",
    "land_onto_existing_store",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    mounted.test_query_returns_what_its_sql_states(spark, awkward_dir, name)


def test_benchmark_storage_formats(spark, tmp_path):
    mounted.test_every_format_is_read_back_whole(spark, tmp_path)


def test_cube_population_guards(spark, tmp_path):
    mounted.test_a_cube_gets_its_verdict(spark, tmp_path)


def test_daily_refresh_full(spark, awkward_dir):
    mounted.test_a_refresh_reaches_the_target(spark, awkward_dir)


def test_delay_feature_importance(spark, awkward_dir):
    mounted.test_every_feature_is_ranked(spark, awkward_dir)


def test_delay_forecast(spark, tmp_path):
    mounted.test_overdue_contracts_are_forecast_to_stay_delayed(spark, tmp_path)


def test_delay_model_tuning(spark, awkward_dir):
    mounted.test_tuning_finds_one_winner(spark, awkward_dir)


def test_delay_model_scores(spark, awkward_dir):
    mounted.test_every_ongoing_contract_is_scored(spark, awkward_dir)
