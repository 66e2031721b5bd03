"""Test staging and release profiling. All contracts and their data quality issues are synthetic."""

import json
from datetime import date, datetime
from math import isnan

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, lit

from tests import rows
from tests.compare import assert_same_rows, collect_by_key, physical_plan, run_sql
from worksledger import register
from worksledger.errors import RowCountMismatchError, SchemaMismatchError
from worksledger.operators import profiling
from worksledger.operators.fields import Field, FieldKind, FieldParser
from worksledger.operators.rules import sorted_codes
from worksledger.operators.staging import Staging
from worksledger.plans import layout
from worksledger.plans.staging import stage
from worksledger.queries import releases, staging
from worksledger.settings import JobRun
from worksledger.sources.layers import ExternalTable
from worksledger.sources.tables import read_table

JOB = JobRun("test", rows.NOON)
NO_CONTRACTOR = {"contractor": None, "winner_names": None}
WARNING_CASES = {
    "clean": ({}, None),
    "joint": ({"contractor": "B (2) / A (1)", "winner_names": "A, B"}, None),
    "cut": (
        {
            "contractor": "A (FORMERLY: DSB CO ([REVOKED] 9)",
            "winner_names": "A (FORMERLY: DSB CO",
        },
        "W_CONTRACTOR_NAME_TRUNCATED",
    ),
    "tender": ({**NO_CONTRACTOR, "status": "For Procurement"}, None),
    "nobody": (NO_CONTRACTOR, "W_CONTRACTOR_MISSING"),
    "no status": (
        {**NO_CONTRACTOR, "status": " "},
        "W_CONTRACTOR_MISSING|W_STATUS_MISSING",
    ),
    "no winner": ({"winner_names": None}, "W_WINNER_NAMES_MISSING"),
    "no number": ({"contractor": "ALPHA BUILDERS"}, "W_CONTRACTOR_ID_MISSING"),
    "thrice": (
        {"contractor": " / ".join(["ALPHA BUILDERS (108)"] * 3)},
        "W_CONTRACTOR_DUPLICATE_MEMBER",
    ),
    "at sea": (
        {"latitude": 0.0, "longitude": 0.0, "latitude_1": -0.0, "longitude_1": 1.0},
        "W_COORDINATES_OUTSIDE_PH|W_DUPLICATE_COLUMN_MISMATCH:longitude_1",
    ),
    "backwards": (
        {"completion_date": "2023-05-23T23:59"},
        "W_DATE_ORDER:completion_date",
    ),
    "no date": (
        {"start_date": "01/01/1900 12:00:00 AM"},
        "W_DATE_FORMAT_ALT:start_date|W_PLACEHOLDER_DATE:start_date",
    ),
}
QUARANTINE_CASES = [
    (
        rows.published("bad", abc="N/A", start_date="31/02/2022"),
        "Q_BAD_DATE:start_date|Q_BAD_NUMBER:abc",
    ),
    (rows.published(" "), "Q_MISSING_CONTRACT_ID"),
    (rows.published(" "), "Q_MISSING_CONTRACT_ID"),
    (rows.published("twice"), "Q_DUPLICATE_CONTRACT_ID"),
    (
        rows.published("twice\xa0", infra_year="2022.5"),
        "Q_BAD_INTEGER:infra_year|Q_DUPLICATE_CONTRACT_ID",
    ),
]


@pytest.fixture
def release(spark):
    valid_rows = [
        rows.published(name, **overrides)
        for name, (overrides, _) in WARNING_CASES.items()
    ]
    return rows.create_df(
        spark, "raw_contracts", valid_rows + [row for row, _ in QUARANTINE_CASES]
    )


def test_staging_publishes_contracts_members_quarantine_and_report(warehouse, release):
    staged = stage(warehouse, rows.RUN_ID, ExternalTable(release), JOB)

    contracts_df = staged.read("contracts")
    assert collect_by_key(contracts_df, "contract_id", "warning_codes") == {
        name: codes for name, (_, codes) in WARNING_CASES.items()
    }
    columns = (
        "abc_php",
        "amount_paid_php",
        "start_date",
        "date_of_award",
        "staged_at_utc",
    )
    parsed_values = collect_by_key(contracts_df, "contract_id", *columns)
    assert parsed_values["clean"] == (
        4950000.0,
        0.0,
        date(2023, 5, 24),
        datetime(2023, 5, 1, 9, 30),
        rows.NOON,
    )

    members_df = staged.read("members").filter(col("contract_id") == "joint")
    assert collect_by_key(
        members_df, "member_position", "contractor_source_id", "job_run_id"
    ) == {1: (2, "test"), 2: (1, "test")}

    quarantine_df = staged.read("quarantine")
    assert sorted(row.error_codes for row in quarantine_df.collect()) == sorted(
        codes for _, codes in QUARANTINE_CASES
    )
    assert quarantine_df.select(release.columns).exceptAll(release).count() == 0

    assert_same_rows(
        staged.read("report").collect(), Staging(release).report().collect()
    )
    count_keys = ("rows_in", "rows_out", "rows_quarantined", "member_rows")
    assert [staged.report[name] for name in count_keys] == [17, 12, 5, 10]
    assert stage(
        warehouse, rows.RUN_ID, ExternalTable(release.repartition(3)), JOB
    ).reused


def test_row_count_mismatch_prevents_publishing(warehouse, release, monkeypatch):
    original_both = Staging.both
    monkeypatch.setattr(
        Staging,
        "both",
        lambda self, rejected_as: original_both(self, rejected_as).filter(
            isnull(rejected_as)
        ),
    )
    with pytest.raises(RowCountMismatchError):
        stage(warehouse, rows.RUN_ID, ExternalTable(release), JOB)
    assert not warehouse.layer(layout.STAGED, rows.RUN_ID).current().exists


def test_staging_raises_on_schema_mismatch(spark, release, tmp_path):
    release.withColumnRenamed("abc", "ABC_amount").write.parquet(
        str(tmp_path / "raw_contracts.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="'abc'.*'ABC_amount'"):
        staging.stage_release(spark, str(tmp_path))


@pytest.mark.parametrize(
    "drift",
    [
        lambda df: df.drop("abc"),
        lambda df: df.withColumn("abc_new", lit("1")),
        lambda df: df.withColumnRenamed("abc", "ABC"),
    ],
    ids=["missing", "extra", "renamed"],
)
def test_schema_drift_in_one_file_fails_only_affected_release(
    spark, release, tmp_path, drift
):
    folder = tmp_path / "a folder"
    for run_id in ("1", "2"):
        rows.write_table(
            folder, "raw_contracts", [rows.published("old", run_id=run_id)]
        )
    pq.write_table(
        drift(release).toArrow(), folder / "raw_contracts.parquet" / "part-[2].parquet"
    )
    data_dir = str(folder)
    with pytest.raises(SchemaMismatchError, match="abc"):
        staging.stage_release(spark, data_dir)

    rows.write_table(
        folder, "raw_contracts", [rows.published("sound again", run_id="3000")]
    )
    assert [
        row.contract_id for row in staging.stage_release(spark, data_dir).collect()
    ] == ["sound again"]
    with pytest.raises(SchemaMismatchError, match="abc"):
        staging.stage_report(spark, data_dir)


def test_fully_quarantined_release_stages_no_contracts(spark, warehouse):
    release = rows.create_df(
        spark, "raw_contracts", [row for row, _ in QUARANTINE_CASES]
    )
    staged = stage(warehouse, rows.RUN_ID, ExternalTable(release), JOB)
    assert [
        staged.tables[name].verified().count() for name in ("contracts", "quarantine")
    ] == [0, len(QUARANTINE_CASES)]


def test_staging_plan_has_no_shuffle_or_python_udfs(release):
    plan = physical_plan(Staging(release).both("rejected"))
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_field_parser_supports_custom_schema(spark):
    df = spark.createDataFrame(
        [("a", "1,5", 2.0), ("b", "x", 2.5)], "key string, price string, units double"
    )
    fields = [
        Field("key", FieldKind.TEXT),
        Field("price", FieldKind.NUMBER, "cost"),
        Field("units", FieldKind.INTEGER),
    ]
    parser = FieldParser.of(df, fields)
    parsed_df = parser.apply(df).withColumn("errors", sorted_codes(parser.errors))
    assert collect_by_key(parsed_df, "key", "cost", "units", "errors") == {
        "a": (15.0, 2, None),
        "b": (None, None, "Q_BAD_INTEGER:units|Q_BAD_NUMBER:price"),
    }


def test_nested_lists_round_trip_through_json(spark, data_dir):
    def normalize_struct(item):
        fields = sorted(item.asDict().items())
        return [
            (name, None if isinstance(value, float) and isnan(value) else value)
            for name, value in fields
        ]

    def build_expected(items):
        return (
            (None, None)
            if items is None
            else (len(items), [item and normalize_struct(item) for item in items])
        )

    def decode_list_column(row, name):
        json_text = row[f"{name}_json"]
        assert "\\u00" not in (json_text or "")
        return row[register.LIST_COUNT_COLUMNS[name]], json_text and json.loads(
            json_text, object_pairs_hook=list
        )

    raw_rows = (
        read_table(spark, data_dir, "raw_contracts")
        .select("contract_id", *register.LIST_COUNT_COLUMNS)
        .collect()
    )
    encoded_rows = staging.nested_lists_to_json(spark, data_dir).collect()
    assert_same_rows(
        [
            (
                row.contract_id,
                *(
                    decode_list_column(row, name)
                    for name in register.LIST_COUNT_COLUMNS
                ),
            )
            for row in encoded_rows
        ],
        [
            (
                row.contract_id,
                *(build_expected(row[name]) for name in register.LIST_COUNT_COLUMNS),
            )
            for row in raw_rows
        ],
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {row[:2]: row[2:] for row in run_sql("distinct_text_values", data_dir)[1]}
    estimated = {
        row[:2]: row[2:]
        for row in releases.approx_distinct_profile(spark, data_dir).collect()
    }
    assert estimated == {
        key: (populated, pytest.approx(distinct, rel=0.05))
        for key, (populated, distinct) in exact.items()
    }


def test_empty_rate_drift_of_exactly_five_points_is_not_flagged(spark):
    raw_rows = [
        rows.published(f"C{i}", run_id=run_id, region=None if i < null_count else "I")
        for run_id, null_count in {"r1": 7, "r2": 10, "r3": 6}.items()
        for i in range(60)
    ]
    drift_df = profiling.detect_empty_rate_drift(
        rows.create_df(spark, "raw_contracts", raw_rows).select("run_id", "region")
    )
    assert collect_by_key(drift_df, "run_id", "drifted") == {"r2": False, "r3": True}


def test_fingerprints_detect_consecutive_duplicate_releases(spark, tmp_path):
    ids_by_run = {
        "r1": ["A", "B"],
        "r2": ["B", "A"],
        "r3": ["B", "A", "A"],
        "r4": ["A", "B"],
        "r5": ["A", None],
    }
    raw_rows = [
        rows.published(contract_id, run_id=run_id)
        for run_id, ids in ids_by_run.items()
        for contract_id in ids
    ]
    rows.write_table(tmp_path, "raw_contracts", raw_rows)
    fingerprints = collect_by_key(
        releases.release_fingerprints(spark, str(tmp_path)),
        "run_id",
        "checksum",
        "repeats_previous",
    )
    assert {
        run_id for run_id, (_, is_duplicate) in fingerprints.items() if is_duplicate
    } == {"r2"}
    assert (
        fingerprints["r1"] == fingerprints["r4"]
        and len({checksum for checksum, _ in fingerprints.values()}) == 3
    )
