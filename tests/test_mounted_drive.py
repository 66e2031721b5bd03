"""Test queries that write data on a cluster whose shared directory is a local path mounted on every node."""

import pytest

from tests import rows
from tests.awkward import RELEASES
from tests.compare import assert_matches_sql
from tests.test_statistics import dataset
from worksledger.models.features import FEATURES
from worksledger.queries.catalog import discover_queries
from worksledger.settings import Settings, ModelSettings

pytestmark = pytest.mark.usefixtures("as_if_on_cluster")

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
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
    "analyze_delays",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_returns_what_its_sql_states(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


def test_every_format_is_read_back_whole(spark, tmp_path):
    rows.write_table(
        tmp_path,
        "staged_contracts",
        [rows.staged("A", status="On-Going"), rows.staged("B", status=None)],
    )
    summary_df = QUERIES["benchmark_storage_formats"](spark, str(tmp_path))
    assert summary_df.select("rows_read", "rows_filtered").collect() == [(2, 1)] * 4


def test_a_cube_gets_its_verdict(spark, tmp_path):
    rows.write_table(
        tmp_path, "stat_cubes", [rows.response(1, "json-stat2", dataset())]
    )
    rows.write_table(tmp_path, "geo_codes", rows.GEO_CODES)
    assert QUERIES["cube_population_guards"](spark, str(tmp_path)).collect() == [
        (1, 2, 3, 3, 0, "several_measures")
    ]


def test_a_refresh_reaches_the_target(spark, awkward_dir):
    target_df = QUERIES["daily_refresh_full"](spark, awkward_dir)
    assert_matches_sql(target_df.drop("record_hash"), "refreshed_target", awkward_dir)


def test_every_feature_is_ranked(spark, awkward_dir):
    importance_df = QUERIES["delay_feature_importance"](
        spark, awkward_dir, Settings(study=ModelSettings(rounds=2))
    )
    assert sorted(row.feature for row in importance_df.collect()) == sorted(FEATURES)


def test_overdue_contracts_are_forecast_to_stay_delayed(spark, tmp_path):
    expiry_dates = {
        f"C{i}": "2024-01-01" if i % 2 else "2030-01-01" for i in range(200)
    }
    releases = [
        rows.published(
            contract_id,
            run_id=run_id,
            status="On-Going",
            progress=10.0,
            expiry_date=expiry_date,
        )
        for run_id in RELEASES
        for contract_id, expiry_date in expiry_dates.items()
    ]
    rows.write_table(tmp_path, "raw_contracts", releases)
    forecast = QUERIES["delay_forecast"](spark, str(tmp_path)).collect()
    assert {row.contract_id: row.delay_probability > 0.5 for row in forecast} == {
        contract_id: expiry_date == "2024-01-01"
        for contract_id, expiry_date in expiry_dates.items()
    }


def test_tuning_finds_one_winner(spark, awkward_dir):
    tuning_df = QUERIES["delay_model_tuning"](
        spark, awkward_dir, Settings(study=ModelSettings(rounds=2))
    )
    assert sorted(row.is_best for row in tuning_df.collect()) == [
        False,
        False,
        False,
        True,
    ]


def test_every_ongoing_contract_is_scored(spark, awkward_dir):
    scores_df = QUERIES["delay_model_scores"](
        spark, awkward_dir, Settings(study=ModelSettings(rounds=2))
    )
    ongoing_df = QUERIES["delay_features"](spark, awkward_dir)
    assert (
        scores_df.filter("delay_probability BETWEEN 0 AND 1").count()
        == ongoing_df.count()
        > 0
    )
