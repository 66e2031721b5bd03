"""Tests that streaming results match batch results regardless of arrival order, batch size and restarts.

All events and pages are synthetic.
"""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.compare import assert_same_rows, collect_by_key, run_sql
from worksledger.queries.streams import stream_schema_evolution
from worksledger.sources.listings import EXPECTED_FIELDS
from worksledger.sources.tables import table_path
from worksledger.streaming import changes, evolution, gaps, health, jobs, listings

STREAM_OUTPUTS = {
    "stream_landed_pages": (jobs.LANDED_PAGES, listings.LISTED_CONTRACTS.read),
    "stream_release_quality": (
        jobs.RELEASE_QUALITY,
        lambda version: version.read("counts"),
    ),
    "stream_change_upsert": (jobs.CHANGE_UPSERT, changes.LIVE_CONTRACTS.read),
    "stream_feed_health": (jobs.FEED_HEALTH, health.HOURLY_HEALTH.read),
    "stream_sequence_gaps": (jobs.SEQUENCE_GAPS, lambda version: version.read("gaps")),
}


def _uncommit_last_batch(warehouse, version):
    """Simulate a crash between the layer commit and Spark's checkpoint commit by deleting the commit marker."""
    batch_id = version.report["batch_id"]
    for marker in Path(warehouse.root).glob(
        f"streams/*/_checkpoint/commits/*{batch_id}*"
    ):
        marker.unlink()


@pytest.mark.parametrize("name", STREAM_OUTPUTS)
def test_batching_restarts_and_replays_do_not_change_result(
    spark, warehouse, awkward_dir, tmp_path, name
):
    job, read_result = STREAM_OUTPUTS[name]
    records, target = (
        pq.read_table(table_path(awkward_dir, table))
        for table in (job.table, "loaded_contracts")
    )
    records = Random(2).sample(records.to_pylist(), len(records))
    rows.write_table(tmp_path, "loaded_contracts", target.to_pylist())

    rows.write_table(tmp_path, job.table, records[::3])
    _uncommit_last_batch(warehouse, job.run(warehouse, str(tmp_path)))
    rows.write_table(tmp_path, job.table, records[1::3])
    rows.write_table(tmp_path, job.table, records[2::3])
    final_version = job.run(warehouse, str(tmp_path), maxFilesPerTrigger=1)

    columns, expected = run_sql(name, awkward_dir)
    assert final_version.report["batch_id"] == 2
    assert_same_rows(read_result(final_version).select(columns).collect(), expected)
    assert job.run(warehouse, str(tmp_path)).number == final_version.number


def test_stream_without_input_files_publishes_empty_tables(warehouse, tmp_path):
    Path(table_path(tmp_path, "contract_changes")).mkdir()
    assert jobs.SEQUENCE_GAPS.run(warehouse, str(tmp_path)).read("gaps").collect() == []


def test_late_event_does_not_overwrite_tombstone_and_invalid_events_are_deduplicated(
    warehouse, tmp_path
):
    invalid_event = rows.event(3, "B", minute=9, record_hash="short")
    rows.write_table(tmp_path, "loaded_contracts", [rows.loaded("A"), rows.loaded("B")])
    for events in (
        [rows.event(2, "A", minute=5, is_deleted=True), invalid_event],
        [rows.event(1, "A"), invalid_event],
    ):
        rows.write_table(tmp_path, "contract_changes", events)
        version = jobs.CHANGE_UPSERT.run(warehouse, str(tmp_path))
    assert collect_by_key(
        changes.LIVE_CONTRACTS.read(version), "contract_id", "is_deleted", "status_name"
    ) == {
        "A": (True, None),
        "B": (False, "On-Going"),
    }
    assert collect_by_key(
        changes.INVALID_EVENTS.read(version), "change_id", "error_codes"
    ) == {3: "Q_LOAD_BAD_RECORD_HASH"}


def test_finds_gaps_across_block_boundaries_at_every_level(spark):
    boundary_offsets = [
        -(2**61),
        -1,
        0,
        2**22 - 1,
        2**22,
        2**23 + 1,
        2**44 - 2,
        2**44,
        2**61,
    ]
    offsets = sorted({*boundary_offsets, *Random(4).sample(range(-300, 300), 400)})
    ranges_df = spark.createDataFrame(
        [(0, offset, offset) for offset in offsets * 2],
        "shard_id long, first long, last long",
    )
    expected = [
        (0, low + 1, high - 1, high - low - 1)
        for low, high in zip(offsets, offsets[1:])
        if high - low > 1
    ]
    assert sorted(gaps.find_gaps(gaps.merge_ranges(ranges_df)).collect()) == expected


def test_new_fields_bump_schema_version_and_conflicts_are_quarantined(
    warehouse, tmp_path
):
    batches = [
        [
            rows.page(1, [rows.listed("plain", later=None), {"contractId": None}]),
            rows.page(
                2,
                [
                    rows.listed("two more", office="North", tags=["a"]),
                    rows.listed("retyped", budget="12"),
                ],
            ),
            rows.page(3, "<html>"),
            rows.page(4, [{"contractId": "renamed", "Progress": 5}]),
        ],
        [
            rows.page(
                1,
                [rows.listed("third", later=True), rows.listed("clash", office=7)],
                run="r0",
            )
        ],
    ]
    for files in batches:
        rows.write_table(tmp_path, "landed_files", files)
        version = jobs.SCHEMA_EVOLUTION.run(warehouse, str(tmp_path))

    columns = (
        "schema_version",
        "field_type",
        "records_accepted",
        "records_in_conflict",
    )
    assert collect_by_key(version.read("fields"), "field_name", *columns) == {
        **dict.fromkeys(["contractId", "status", "region"], (1, "string", 3, 0)),
        "progress": (1, "number", 3, 1),
        "budget": (1, "number", 3, 1),
        "office": (2, "string", 1, 1),
        "tags": (2, "array", 1, 0),
        "later": (3, "boolean", 1, 0),
    }
    assert collect_by_key(
        evolution.read_records_at_schema_version(version),
        "record.contractId",
        "schema_version",
        "record.office",
    ) == {
        None: (1, None),
        "plain": (1, None),
        "two more": (2, "North"),
        "third": (3, None),
    }
    assert (
        len(
            evolution.read_records_at_schema_version(version, 1)
            .select("record.*")
            .columns
        )
        == 5
    )
    assert collect_by_key(version.read("quarantine"), "conflicting_field", "page") == {
        "budget": 2,
        "progress": 4,
        "office": 1,
    }
    assert collect_by_key(version.read("invalid_pages"), "page", "content") == {
        3: "<html>"
    }


def test_schema_registry_contains_all_added_fields(spark, sample_dir):
    field_versions = collect_by_key(
        stream_schema_evolution(spark, sample_dir), "field_name", "schema_version"
    )
    unexpected_fields = {
        row[2]
        for row in run_sql("listing_schema_drift", sample_dir)[1]
        if row[3] == "unexpected"
    }
    renamed_fields = {
        name
        for name in unexpected_fields
        if name.lower() in map(str.lower, EXPECTED_FIELDS)
    }
    assert {
        name for name, version in field_versions.items() if version > 1
    } == unexpected_fields - renamed_fields
