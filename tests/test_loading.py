"""Test upsert loads against a row-by-row, dict-based reference implementation."""

from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import get_json_object, lit

from tests import rows
from tests.compare import assert_same_rows, collect_by_key, run_sql
from worksledger.operators.loading import LOAD_COLUMNS
from worksledger.plans import layout, loading
from worksledger.plans.partitioning import partition
from worksledger.queries.loading import AUDITED_SLICES, load_slices_audited
from worksledger.settings import JobRun
from worksledger.sources.layers import ExternalTable
from worksledger.sources.partitions import Slice
from worksledger.sources.tables import read_table


def load_slices_sequentially(spark, data_dir, slices):
    """Upsert each slice in memory and return the per-slice audit counts and the final target rows."""
    columns, validated_rows = run_sql("batch_values_judged", data_dir)
    batch = [
        dict(zip(columns, row))
        for row in validated_rows
        if row[columns.index("start_date")]
    ]
    target = {
        row[0]: row
        for row in read_table(spark, data_dir, "loaded_contracts")
        .select(*LOAD_COLUMNS)
        .collect()
    }
    audit = []
    for year, month in slices:
        source_rows = [
            row
            for row in batch
            if row["start_date"].year == year
            and month in (None, row["start_date"].month)
        ]
        id_counts = Counter(row["trimmed_id"] for row in source_rows)
        counts = Counter()
        for row in source_rows:
            existing_row = target.get(row["contract_id"])
            if row["id_code"] or row["value_codes"] or id_counts[row["trimmed_id"]] > 1:
                counts["quarantined"] += 1
            elif existing_row is None or existing_row[-1] != row["record_hash"]:
                counts["updated" if existing_row else "inserted"] += 1
                target[row["contract_id"]] = tuple(row[name] for name in LOAD_COLUMNS)
        audit.append(
            (
                year,
                month,
                len(source_rows),
                counts["inserted"],
                counts["updated"],
                counts["quarantined"],
            )
        )
    return audit, target.values()


def test_upsert_writes_data_and_audit_columns_only_for_changed_rows(spark, warehouse):
    manually_edited_row = rows.loaded("same", project_cost=Decimal(7))
    existing_rows = [
        manually_edited_row,
        *map(rows.loaded, ("changed", "absent", "refused")),
    ]
    loading.bootstrap_target(
        warehouse, rows.create_df(spark, "loaded_contracts", existing_rows)
    )
    invalid_row = rows.offered(
        "refused", physical_accomplishment=Decimal(101), record_hash="x"
    )
    batch = [
        rows.offered("same"),
        rows.offered("changed", "v2"),
        rows.offered("new"),
        invalid_row,
    ]

    job = JobRun("today")
    version, actions_df = loading.load(
        warehouse, rows.create_df(spark, "load_batch", batch), job
    )

    assert collect_by_key(actions_df, "contract_id", "action") == {
        "same": "unchanged",
        "changed": "updated",
        "new": "inserted",
    }
    assert collect_by_key(
        loading.read_target(warehouse),
        "contract_id",
        "project_cost",
        "load_run_id",
        "loaded_at_utc",
    ) == {
        "same": (7, "earlier", rows.NOON),
        **dict.fromkeys(["absent", "refused"], (1000, "earlier", rows.NOON)),
        **dict.fromkeys(["changed", "new"], (1000, "today", job.started_at)),
    }
    assert spark.read.parquet(*version.tables["contracts"].paths).count() == 5
    codes = ["Q_LOAD_PROGRESS_OUT_OF_RANGE", "Q_LOAD_BAD_RECORD_HASH"]
    assert collect_by_key(version.read("quarantine"), "contract_id", "error_codes") == {
        "refused": "|".join(codes)
    }
    assert (
        version.report["rejections"] == dict.fromkeys(codes, 1)
        and version.report["target_rows"] == 5
    )


def test_batch_is_cast_to_target_schema(spark, warehouse):
    loading.bootstrap_target(
        warehouse, rows.create_df(spark, "loaded_contracts", [rows.loaded("old")])
    )
    batch_df = rows.create_df(spark, "load_batch", [rows.offered("new")]).withColumn(
        "project_cost", lit(12.5)
    )
    loading.load(warehouse, batch_df, JobRun("today"))
    costs = collect_by_key(
        loading.read_target(warehouse), "contract_id", "project_cost"
    )
    assert costs == {"old": 1000, "new": Decimal("12.5")}


def test_failed_load_is_logged_and_leaves_target_unchanged(
    spark, warehouse, monkeypatch
):
    job = JobRun("today")
    batch_df = rows.create_df(
        spark, "load_batch", [rows.offered("new", start_date=date(2020, 1, 1))]
    )
    loading.bootstrap_target(
        warehouse, rows.create_df(spark, "loaded_contracts", [rows.loaded("old")])
    )
    partition(warehouse, "r1", ExternalTable(batch_df), job)

    def raise_os_error(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch:
        patch.setattr(loading, "_write_quarantine", raise_os_error)
        attempt = loading.load_slice(warehouse, "r1", Slice(2020), job)
    assert (attempt["status"], attempt["error_message"]) == (
        "failed",
        "OSError: made-up outage",
    )
    assert warehouse.layer(layout.TARGET).current().number == 1

    assert loading.retry_failed_slices(warehouse, "r2", batch_df, job).count() == 1
    assert loading.retry_failed_slices(warehouse, "r2", batch_df, job).count() == 0
    audit_log = collect_by_key(
        loading.read_audit_log(warehouse), "load_id", "status", "curated_run_id"
    )
    assert audit_log == {1: ("failed", "r1"), 2: ("success", "r2")}
    assert collect_by_key(
        loading.read_target(warehouse), "contract_id", "load_run_id"
    ) == {"old": "earlier", "new": "today"}


def test_quarantine_accumulates_rejected_rows_across_loads(spark, warehouse):
    june = {"start_date": date(2023, 6, 1)}
    batch = [
        rows.offered("may", status_name=" "),
        rows.offered("june", record_hash="x", **june),
        rows.offered("good"),
    ]
    job = JobRun("today")
    partition(
        warehouse, "r1", ExternalTable(rows.create_df(spark, "load_batch", batch)), job
    )
    for date_slice in (Slice(2023, 5), Slice(1999), Slice(2023, 6), Slice(2023)):
        loading.load_slice(warehouse, "r1", date_slice, job)

    target = warehouse.layer(layout.TARGET)
    quarantine_df = target.current().tables["quarantine"].verified()
    assert_same_rows(
        quarantine_df.select(
            "load_id", "load_scope", get_json_object("offered", "$.contract_id")
        ).collect(),
        [
            (1, "2023-5", "may"),
            (3, "2023-6", "june"),
            (4, "2023", "may"),
            (4, "2023", "june"),
        ],
    )
    assert (
        target.current().tables["contracts"].paths
        == target.version(1).tables["contracts"].paths
    )


def test_audited_slice_loads_reflect_earlier_upserts(spark, data_dir):
    expected, _ = load_slices_sequentially(
        spark,
        data_dir,
        [(date_slice.year, date_slice.month) for date_slice in AUDITED_SLICES],
    )
    audit = load_slices_audited(spark, data_dir).orderBy("attempt").collect()
    assert [row[2:8] for row in audit] == expected
    assert [row.status for row in audit] == ["success", "success", "failed", "success"]
    assert [bool(row.error_message) for row in audit] == [False, False, True, False]
    assert [row.partition_path for row in audit[:2]] == [
        "start_year=2023/start_month=5",
        "start_year=2023",
    ]


def test_single_pass_retry_matches_sequential_loads(spark, warehouse, data_dir):
    previous_log_df = read_table(spark, data_dir, "partition_loads")
    loading.bootstrap_target(warehouse, read_table(spark, data_dir, "loaded_contracts"))
    loading.bootstrap_audit_log(warehouse, previous_log_df)
    previous_attempts = previous_log_df.orderBy("load_id").collect()
    latest_status = {
        (row.load_year, row.load_month): row.status for row in previous_attempts
    }
    failed_slices = [
        date_slice for date_slice, status in latest_status.items() if status == "failed"
    ]
    expected_audit, expected_target = load_slices_sequentially(
        spark, data_dir, sorted(failed_slices, key=lambda s: (s[0], s[1] or 99))
    )

    loading.retry_failed_slices(
        warehouse, "r2", read_table(spark, data_dir, "load_batch"), JobRun("retry")
    )

    audit_log = loading.read_audit_log(warehouse).orderBy("load_id").collect()
    assert audit_log[: len(previous_attempts)] == previous_attempts
    assert [row[4:10] for row in audit_log[len(previous_attempts) :]] == expected_audit
    assert_same_rows(
        loading.read_target(warehouse).select(*LOAD_COLUMNS).collect(), expected_target
    )
