"""Query tests on small synthetic inputs with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from tests import rows
from tests.compare import assert_same_rows
from tests.rows import RUN_ID, listed, member, offered, page, published, staged
from worksledger.queries.catalog import discover_queries

LATE = {
    "status": "On-Going",
    "progress_pct": Decimal(50),
    "expiry_date": date(2026, 1, 21),
}
DUE_TODAY = {**LATE, "expiry_date": date(2026, 1, 22)}
INVALID_PROGRESS = {"progress_pct": Decimal("100.01")}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table_name, records in tables.items():
            rows.write_table(tmp_path, table_name, records)
        return discover_queries()[query_name](spark, str(tmp_path)).collect()

    return run_query


def test_coverage_uses_latest_totals_per_source(run):
    def make_stats_file(source, run_id, counts):
        return rows.make_landed_file(
            "stats.json", f'{{"data": {{"byStatus": {counts}}}}}', source, run_id
        )

    files = [
        make_stats_file("a", "r1", '{"Ongoing": 99}'),
        make_stats_file(
            "a", "r2", '{"Ongoing": 3, "Completed": 1, "Terminated": "7", "Planned": 2}'
        ),
        make_stats_file("b", "r1", '{"ON GOING": 1}'),
        make_stats_file("c", "r1", "torn"),
    ]
    statuses = ["On-Going", "Completed", "Completed", None, "-"]
    release = [published("x", status=status) for status in statuses] + [
        published("old", run_id="1")
    ]
    assert_same_rows(
        run("baseline_coverage", raw_contracts=release, landed_files=files),
        [
            ("ongoing", 4, 1, 3, 25.0),
            ("completed", 1, 2, -1, 200.0),
            ("planned", 2, 0, 2, 0.0),
            ("missing", 0, 2, -2, None),
        ],
    )


def test_release_changes_ignore_formatting_and_exclude_duplicate_ids(run):
    before = [
        published(contract_id, run_id="1", budget=nan)
        for contract_id in ("same", "moved", "gone", "doubled")
    ]
    after = [
        published(" same", budget=None, expiry_date="11/20/2023 01:00:00 PM"),
        published("moved", budget=1.0, status="completed"),
        *map(published, ("doubled", "doubled", "new", None)),
    ]
    assert_same_rows(
        run("release_changes", raw_contracts=before + after),
        [
            (RUN_ID, "moved", "changed", "budget|status", "Completed", "completed"),
            (RUN_ID, "gone", "dropped", None, "Completed", None),
            (RUN_ID, "doubled", "dropped", None, "Completed", None),
            (RUN_ID, "new", "added", None, None, "Completed"),
        ],
    )


def test_completeness_uses_totals_from_first_valid_page(run):
    files = [
        page(
            1,
            {
                "totalPages": 1,
                "totalCount": 1,
                "data": [listed("A"), listed("A"), listed(None)],
            },
            run="whole",
        ),
        page(1, {"totalPages": 9, "data": []}, run="gaps"),
        page(
            2, {"meta": {"lastPage": 4, "total": 3}, "data": [listed("A")]}, run="gaps"
        ),
        page(5, {"totalPages": 5, "data": [listed(" A")]}, run="gaps"),
        page(1, {"totalPages": "1", "total": 1, "data": [listed("A")]}, run="silent"),
        rows.make_landed_file("stats.json", "{}", run="pageless"),
    ]
    assert {
        row.run_id: row[2:] for row in run("listing_completeness", landed_files=files)
    } == {
        "whole": (1, 1, 1, 3, 1, 0, None, True),
        "gaps": (4, 3, 2, 2, 2, 3, 1, False),
        "silent": (None, None, 1, 1, 1, None, None, False),
        "pageless": (None, None, 0, 0, 0, None, None, False),
    }


def test_crosscheck_uses_half_cent_tolerance_and_last_listing_record(run):
    budgets = {
        "near": (1.0, 1.004),
        "far": (1.0, 1.006),
        "unknown": (nan, None),
        "half known": (None, 1.0),
    }
    release = [
        published(contract_id, budget=release_budget)
        for contract_id, (release_budget, _) in budgets.items()
    ]
    release += [
        published(contract_id, budget=2.0)
        for contract_id in ("status", "twice", "twice", "unlisted")
    ]
    records = [
        listed("near", status="Stale"),
        *(
            listed(contract_id, budget=listing_budget)
            for contract_id, (_, listing_budget) in budgets.items()
        ),
    ]
    records += [listed(" status", status="completed"), listed("twice"), listed(" ")]
    actual = run(
        "listing_release_crosscheck",
        raw_contracts=release,
        landed_files=[page(1, records)],
    )
    assert {row.contract_id: row.finding for row in actual} == {
        **dict.fromkeys(["near", "unknown"], "agrees"),
        **dict.fromkeys(["far", "half known"], "budget_differs"),
        "status": "status_differs",
        "twice": "listing_only",
        "unlisted": "release_only",
    }


def test_expectations_skip_missing_values(run):
    release = [
        published(" 22A10013\n"),
        published("22ab0013", amount_paid=None, progress=99.9),
        published("22AB00130", progress=nan),
        published(" ", status="completed", progress=1.0),
    ]
    assert_same_rows(
        run("source_expectations", raw_contracts=release),
        [
            (RUN_ID, "id_pattern", 3, 2, "WARN"),
            (RUN_ID, "amount_paid_zero", 3, 0, "PASS"),
            (RUN_ID, "completed_is_100", 2, 1, "WARN"),
        ],
    )


def test_histogram_bins_include_lower_bound_and_last_bin_includes_both(run):
    costs = [-5, 1, 10, 99, 10_000, None]
    contracts = [
        staged(f"L{i}", **LATE, budget_php=cost and Decimal(cost))
        for i, cost in enumerate(costs)
    ]
    contracts += [staged("due", **DUE_TODAY, budget_php=Decimal(100)), staged("done")]
    bins = {
        row[:2]: row[2:]
        for row in run("cost_log_histogram", staged_contracts=contracts)
    }
    nonzero_counts = {key: count for key, (_, _, count) in bins.items() if count}
    assert len(bins) == 80 and nonzero_counts == {
        (True, 0): 2,
        (True, 10): 1,
        (True, 19): 1,
        (True, 39): 1,
        (False, 20): 1,
    }
    assert (
        bins[True, 0][0],
        bins[True, 39][1],
        bins[False, 0][0],
        bins[False, 39][1],
    ) == (0, 4, 1.5, 2.5)


def test_insights_break_ties_by_name_and_do_not_rank_empty_regions(run):
    counts_by_region = {
        "Region I": (30, 3),
        "CD": (30, 3),
        None: (30, 0),
        "Region IV-A": (29, 29),
    }
    contracts = [
        staged(
            f"{region} {i}", region=region, **(LATE if i < delayed_count else DUE_TODAY)
        )
        for region, (ongoing_count, delayed_count) in counts_by_region.items()
        for i in range(ongoing_count)
    ]
    population_by_code = {
        "01": 300_000.0,
        "13": 300_000.0,
        "04": 100_000.0,
        "14": 5.0,
        "05": 0.0,
    }
    census = [
        rows.make_census_cell(code, "x", population)
        for code, population in population_by_code.items()
    ]
    assert_same_rows(
        run(
            "delay_insights",
            staged_contracts=contracts,
            geo_codes=rows.GEO_CODES,
            census_cells=census,
        ),
        [
            ("highest_delay_rate", "CD", 10.0, 30),
            ("lowest_delay_rate", "Unknown", 0.0, 30),
            ("most_delayed_per_100k", "Region IV-A (KALDERUN)", 29.0, 29),
            ("fewest_delayed_per_100k", "Capital District (CD)", 1.0, 3),
            ("no_contracts", "Empty Quarter", None, 0),
        ],
    )


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    def make_contract(contract_id, budget, approved, awarded, **overrides):
        amounts = [amount and Decimal(amount) for amount in (budget, approved, awarded)]
        return staged(
            contract_id,
            **dict(zip(("budget_php", "abc_php", "award_amount_php"), amounts)),
            **overrides,
        )

    contracts = [
        make_contract("a", 10, 10, 7, **LATE),
        make_contract("b", -4, 5, 6, infra_year=None),
        make_contract("c", None, 5, None, region="Twin Gulf"),
        make_contract("d", 99, 99, 1, **INVALID_PROGRESS),
    ]
    assert set(
        run(
            "regional_spending_rollup",
            staged_contracts=contracts,
            geo_codes=rows.GEO_CODES,
        )
    ) == {
        ("region_year", "04", 2023, 1, 1, 10, 3),
        ("region_year", "04", None, 1, 0, -4, -1),
        ("region_year", None, 2023, 1, 0, 0, 0),
        ("region", "04", None, 2, 1, 6, 2),
        ("region", None, None, 1, 0, 0, 0),
        ("total", None, None, 3, 1, 6, 2),
    }


def test_budget_basis_requires_exact_amount_match(run):
    cases = [
        ("0", "0", "0"),
        ("5", "5", None),
        ("5", "5.01", "5"),
        ("5", None, None),
        (None, None, None),
    ]
    columns = ("budget_php", "abc_php", "award_amount_php")
    contracts = [
        staged(
            f"C{i}",
            **{
                column: amount and Decimal(amount)
                for column, amount in zip(columns, case)
            },
        )
        for i, case in enumerate(cases)
    ]
    actual = run(
        "budget_basis_profile",
        staged_contracts=[
            *contracts,
            staged("undated", infra_year=None, **INVALID_PROGRESS),
        ],
    )
    assert_same_rows(actual, [(2023, 5, 1, 1, 1, 1, 1), (None, 1, 0, 0, 1, 0, 0)])


def test_portfolio_deduplicates_contracts_and_counts_joint_awards_in_full(run):
    contracts = [
        staged("joint", is_joint_venture=True, award_amount_php=Decimal(10), **LATE),
        staged("open", award_amount_php=None, implementing_office=None),
        staged("rejected", **INVALID_PROGRESS),
    ]
    members = [
        member("joint", 1, 1, contractor_name="alpha"),
        member("joint", 2, 1, contractor_name="Alpha"),
        member("rejected", 1, 1, contractor_name="alpha", has_revoked_marker=True),
        member("joint", 3, 2),
        member("open", 1, 2, has_revoked_marker=True),
        member("open", 2, 3),
        member("open", 3, None),
        member("orphan", 1, 4),
    ]
    assert sorted(
        run("contractor_portfolio", staged_contracts=contracts, staged_members=members)
    ) == [
        (1, "Alpha", 1, 1, 1, 1, 10, False),
        (2, "FIRM 2", 2, 1, 1, 1, 10, True),
        (3, "FIRM 3", 1, 0, 0, 0, 0, False),
    ]


def test_identity_groups_link_by_id_and_untruncated_former_name(run):
    members = [
        member("1", 1, 7, contractor_name="B & Co.", former_name="a"),
        member("2", 1, None, contractor_name="b co"),
        member("3", 1, 7, contractor_name="C"),
        member("4", 1, None, contractor_name="D", former_name="A", name_truncated=True),
        member("5", 1, 7, contractor_name="***", former_name="D"),
    ]
    actual = run("contractor_identity_groups", staged_members=members)
    assert sorted(actual) == [
        ("A", "A", 3, 0),
        ("BCO", "A", 3, 2),
        ("C", "A", 3, 1),
        ("D", "D", 1, 1),
    ]


def test_bidder_rows_returns_one_row_per_bid_including_nulls(run):
    bid = {"name": " Alpha\xa0", "registration_id": " ", "is_winner": None}
    release = [
        published(" a ", bidders=[bid, None, bid]),
        published("b", bidders=[]),
        published("c", bidders=None),
    ]
    assert_same_rows(
        run("bidder_rows", raw_contracts=release),
        [
            (RUN_ID, "a", position, 3, name, None, None)
            for position, name in ((1, "Alpha"), (2, None), (3, "Alpha"))
        ],
    )


def test_component_locations_use_first_finite_coordinates(run):
    points = [
        ("x", nan, 1.0),
        ("x", 2.0, 3.0),
        ("x", 4.0, 5.0),
        ("y", inf, 1.0),
        ("y", 1.0, None),
        (None, 1.0, 1.0),
    ]
    contract = published(
        " a",
        components=[
            {"component_id": component_id, "work_type": "road"}
            for component_id in ("x", "y", None)
        ],
        coordinates=[
            dict(zip(("component_id", "latitude", "longitude"), point))
            for point in points
        ],
    )
    assert_same_rows(
        run("component_locations", raw_contracts=[contract, published("b")]),
        [
            (RUN_ID, " a", 1, "x", "road", 2, 2.0, 3.0),
            (RUN_ID, " a", 2, "y", "road", 0, None, None),
            (RUN_ID, " a", 3, None, "road", 0, None, None),
        ],
    )


def test_component_locations_match_coordinates_in_large_arrays(run):
    component_ids = range(20_000)
    contract = published(
        "a",
        components=[
            {"component_id": str(n), "work_type": "road"} for n in component_ids
        ],
        coordinates=[
            {"component_id": str(n // 2), "latitude": float(n), "longitude": 1.0}
            for n in reversed(component_ids)
        ],
    )
    locations = [
        (2, 2.0 * n + 1, 1.0) if 2 * n in component_ids else (0, None, None)
        for n in component_ids
    ]
    expected = [
        (RUN_ID, "a", n + 1, str(n), "road", *locations[n]) for n in component_ids
    ]
    assert_same_rows(run("component_locations", raw_contracts=[contract]), expected)


def test_month_slice_is_reconciled_against_full_target(run):
    batch = [
        offered("moved", start_date=date(2023, 5, 1)),
        offered("changed", "v2", start_date=date(2023, 5, 31)),
        offered("june", start_date=date(2023, 6, 1)),
        offered("twice"),
        offered("twice ", start_date=None),
    ]
    target = [
        rows.loaded(contract_id, start_date=None)
        for contract_id in ("moved", "changed", "twice")
    ]
    assert sorted(
        run("target_reconcile", load_batch=batch, loaded_contracts=target)
    ) == [
        ("2023-5", "changed", "hash_differs", "FAIL"),
        ("full", "changed", "hash_differs", "FAIL"),
        ("full", "june", "missing", "FAIL"),
        ("full", "twice", "extra", "WARN"),
    ]


def test_latest_slice_status_is_ordered_by_load_id_not_timestamp(run):
    next_day = rows.NOON + timedelta(days=1)
    audit_log = [
        {
            **rows.attempt(1, 2023, 5, "success"),
            "finished_at_utc": next_day,
            "records_inserted": 4,
            "records_updated": 1,
        },
        {
            **rows.attempt(2, 2023, 5, "success"),
            "records_inserted": 2,
            "records_quarantined": 3,
        },
        rows.attempt(3, 2023, 5, "failed"),
        rows.attempt(4, 2023, None, "failed"),
    ]
    assert_same_rows(
        run("slice_load_history", partition_loads=audit_log),
        [
            (2023, 5, 3, 1, "failed", next_day, 6, 1, 3),
            (2023, None, 1, 1, "failed", None, 0, 0, 0),
        ],
    )
