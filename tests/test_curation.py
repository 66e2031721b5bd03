"""Tests for the curation step and the curated table's invariants, using synthetic contracts."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from tests import rows
from tests.compare import collect_by_key
from worksledger.operators import curation
from worksledger.operators.invariants import check_invariants
from worksledger.operators.regions import match_labels, official_regions
from worksledger.plans.curation import curate
from worksledger.settings import JobRun, Settings
from worksledger.sources.layers import ExternalTable

UNFINISHED = {"status": "On-Going", "progress_pct": Decimal(40)}
CONTRACTS = [
    rows.staged("done"),
    rows.staged(
        "late", **UNFINISHED, expiry_date=date(2026, 1, 21), region="Region IV-B"
    ),
    rows.staged(
        "due today", **UNFINISHED, expiry_date=date(2026, 1, 22), region="Twin Gulf"
    ),
    rows.staged(
        "central", region="Head Office", warning_codes="W_Z|W_A", abc_php=Decimal(0)
    ),
    rows.staged("impossible", progress_pct=Decimal(-100)),
]
MEMBERS = [
    rows.member("done", 1, 1),
    rows.member("impossible", 1, 2),
    rows.member("unknown", 1, 3),
]
CENSUS = [
    rows.make_census_cell("01", "..Capital District", 10.5),
    rows.make_census_cell("99", "....Village", 1.0),
]


@pytest.fixture
def run_curation(spark, warehouse):
    def run(census=CENSUS, job_run_id="first", **options):
        tables = {
            "contracts": rows.create_df(spark, "staged_contracts", CONTRACTS),
            "members": rows.create_df(spark, "staged_members", MEMBERS),
            "geo_codes": rows.create_df(spark, "geo_codes", rows.GEO_CODES),
            "census_cells": rows.create_df(spark, "census_cells", census),
        }
        input_tables = {name: ExternalTable(df) for name, df in tables.items()}
        return curate(
            warehouse, rows.RUN_ID, input_tables, JobRun(job_run_id), **options
        )

    return run


@pytest.fixture
def regions(spark):
    return official_regions(rows.create_df(spark, "geo_codes", rows.GEO_CODES))


def test_curation_publishes_all_tables_and_reconciles_row_counts(run_curation):
    curated = run_curation()
    derived_columns = ("region_code", "is_delayed", "award_to_abc_pct", "warning_codes")
    assert collect_by_key(
        curated.read("contracts"), "contract_id", *derived_columns
    ) == {
        "done": ("04", False, Decimal("96.6"), None),
        "late": ("05", True, Decimal("96.6"), None),
        "due today": (None, False, Decimal("96.6"), "W_REGION_AMBIGUOUS_IN_PSGC"),
        "central": (None, False, None, "W_A|W_REGION_NOT_IN_PSGC|W_Z"),
    }
    assert collect_by_key(curated.read("quarantine"), "contract_id", "error_codes") == {
        "impossible": curation.OUT_OF_RANGE
    }
    assert collect_by_key(curated.read("members"), "contract_id", "job_run_id") == {
        "done": "first"
    }
    assert collect_by_key(
        curated.read("member_quarantine"), "contract_id", "disposition", "error_codes"
    ) == {
        "impossible": ("parent_quarantined", None),
        "unknown": ("orphan", curation.ORPHAN),
    }
    assert collect_by_key(curated.read("population"), "region_code", "population") == {
        "01": 10
    }
    assert curated.report["population"]["uncovered_codes"] == [
        "04",
        "05",
        "09",
        "10",
        "13",
        "14",
    ]
    count_metrics = (
        "rows_in",
        "rows_out",
        "rows_quarantined",
        "contracts_matched",
        "delayed_contracts",
    )
    assert [curated.report[name] for name in count_metrics] == [5, 4, 1, 2, 1]

    assert run_curation(job_run_id="second").reused
    rebuilt = run_curation(job_run_id="third", rebuild=True)
    hashes = [
        collect_by_key(version.read("contracts"), "contract_id", "record_hash")
        for version in (curated, rebuilt)
    ]
    assert rebuilt.number == 2 and hashes[0] == hashes[1]


def test_settings_control_as_of_date_region_aliases_and_population_match(run_curation):
    settings = Settings(
        date(2026, 1, 23),
        region_aliases=(("head office", "capital"),),
        population_match="label",
    )
    curated = run_curation(settings=settings)
    actual = collect_by_key(
        curated.read("contracts"), "contract_id", "region_code", "is_delayed"
    )
    assert (actual["late"], actual["due today"], actual["central"]) == (
        (None, True),
        (None, True),
        ("13", False),
    )
    assert collect_by_key(curated.read("population"), "region_code", "population") == {
        "13": 10
    }


def test_curation_skips_population_when_census_is_rejected(run_curation):
    curated = run_curation(
        census=[
            *CENSUS,
            rows.make_census_cell("01", "North", 3.0, measure="Households"),
        ]
    )
    assert curated.report["population"]["verdict"] == "several_measures"
    assert "population" not in curated.tables and curated.tables["contracts"].rows == 4


@pytest.mark.parametrize(
    ("aliases", "status"),
    [((), "unmatched"), ((("Region I", "Capital"), ("Gulf", "Twin")), "ambiguous")],
)
def test_region_aliases_are_only_a_fallback(spark, regions, aliases, status):
    labels_df = spark.createDataFrame([("Region I",), ("Gulf",)], "label string")
    assert collect_by_key(
        match_labels(labels_df, "label", regions, aliases),
        "region_label",
        "match_status",
        "region_code",
    ) == {
        "Region I": ("matched", "01"),
        "Gulf": (status, None),
    }


def test_each_invariant_detects_its_violation(spark, regions):
    staged_df = rows.create_df(
        spark, "staged_contracts", [rows.staged(f"C{i}") for i in range(10)]
    )
    curated_df = curation.curate(staged_df, curation.region_matches(staged_df, regions))
    invalid_values = {
        "physical_accomplishment": lit(101),
        "award_savings_php": lit(None),
        "award_to_abc_pct": lit(Decimal("96.6002")),
        "is_delayed": lit(True),
        "region_matched": lit(False),
        "contract_id": lit("C9"),
    }
    corrupted_df = curated_df.withColumns(
        {
            name: when(col("contract_id") == f"C{i}", value).otherwise(col(name))
            for i, (name, value) in enumerate(invalid_values.items())
        }
    )
    single_violations = dict.fromkeys(
        ["progress_range", "award_savings", "award_pct", "delay_rule", "region_flag"], 1
    )
    violations = collect_by_key(
        check_invariants(corrupted_df), "check_name", "violations"
    )
    assert violations == {"unique_ids": 2, "record_hash": 6, **single_violations}
