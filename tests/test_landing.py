"""Tests for landing files and pages across reruns. All files and their defects are synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests import rows
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    corrupt_table,
)
from worksledger.errors import ChecksumMismatchError
from worksledger.operators import manifests
from worksledger.plans.landing import land_files, land_pages
from worksledger.queries.landing import (
    land_onto_existing_store,
    run_fingerprints,
    validate_raw_sources,
)
from worksledger.settings import JobRun, Settings
from worksledger.sources import deliveries
from worksledger.sources.listings import read_pages, read_records
from worksledger.sources.tables import read_table

JOB = JobRun("test")


def test_rerun_stores_only_missing_files_without_overwriting(spark, warehouse):
    def land(*files, unlisted=()):
        manifest_df = rows.create_df(
            spark, "landing_manifest", [rows.manifest_line(file) for file in files]
        )
        landed = land_files(
            warehouse,
            rows.create_df(spark, "landed_files", [*files, *unlisted]),
            manifest_df,
            JOB,
        )
        return landed, collect_by_key(
            landed.read("outcomes"), "file_name", "outcome", "stored_run_id"
        )

    first = rows.make_landed_file("a", "one\xf1\n", run="r2")
    second = rows.make_landed_file("c", "two")
    _, outcomes = land(first, unlisted=[second])
    assert outcomes == {"a": ("stored", "r2"), "c": ("no_checksum", None)}

    store, outcomes = land(
        rows.make_landed_file("a", "edited", run="r2"),
        rows.make_landed_file("b", first["content"]),
        second,
    )
    assert outcomes == {
        "a": ("name_taken", None),
        "b": ("unchanged", "r2"),
        "c": ("stored", "r1"),
    }
    assert collect_by_key(store.read("content"), "file_name", "content") == {
        "a": first["content"],
        "c": "two",
    }
    assert collect_by_key(
        store.read("manifest"), "file_name", "size_bytes", "sha256"
    ) == {
        "a": (6, rows.digest(first["content"])),
        "c": (3, rows.digest("two")),
    }


def test_landing_records_provenance_and_raises_on_corrupted_store(spark, warehouse):
    file = rows.make_landed_file("a", "one")
    input_dfs = rows.create_df(spark, "landed_files", [file]), rows.create_df(
        spark, "landing_manifest", [rows.manifest_line(file)]
    )
    store = land_files(
        warehouse, *input_dfs, JOB, Settings(revision="rev-7", licence="CC0")
    )
    assert collect_by_key(
        store.read("manifest"),
        "file_name",
        "url",
        "fetched_at_utc",
        "revision",
        "licence",
    ) == {"a": ("https://portal.example.test/", rows.NOON, "rev-7", "CC0")}
    corrupt_table(store.tables["content"])
    with pytest.raises(ChecksumMismatchError, match="run r1 of portal"):
        land_files(warehouse, *input_dfs, JOB)


def test_delivery_is_validated_against_earliest_run_listing_same_content(
    spark, tmp_path
):
    intact = rows.make_landed_file("a", "kept")
    in_damaged_run = rows.make_landed_file("b", "spoiled", run="r2")
    missing = rows.make_landed_file("c", "gone", run="r2")
    duplicates = [
        rows.make_landed_file(name, text, run="r3")
        for name, text in (("a", "kept"), ("b", "spoiled"))
    ]
    contents = {
        "same": "kept",
        "relies": "spoiled",
        "new": "new",
        "twin": "new",
        "edited": "x",
        "unlisted": "y",
    }
    *listed, edited, unlisted = (
        rows.make_landed_file(name, text, run="r4") for name, text in contents.items()
    )
    earlier_time = rows.NOON - timedelta(hours=1)
    manifest_rows = [
        *map(
            rows.manifest_line, [intact, in_damaged_run, missing, *duplicates, *listed]
        ),
        *(
            rows.manifest_line(intact, url=url, fetched_at_utc=earlier_time)
            for url in ("second", "first")
        ),
        rows.manifest_line(edited, sha256=rows.digest("other")),
    ]
    rows.write_table(
        tmp_path,
        "landed_files",
        [intact, in_damaged_run, *duplicates, *listed, edited, unlisted],
    )
    rows.write_table(tmp_path, "landing_manifest", manifest_rows)
    default_provenance = ("https://portal.example.test/", rows.NOON)
    assert {
        row.file_name: row[3:]
        for row in land_onto_existing_store(spark, str(tmp_path)).collect()
    } == {
        "same": ("unchanged", "r1", "first", earlier_time),
        "relies": ("store_damaged", "r2", *default_provenance),
        **dict.fromkeys(["new", "twin"], ("stored", "r4", *default_provenance)),
        "edited": ("checksum_mismatch", None, None, None),
        "unlisted": ("no_checksum", None, None, None),
    }


def test_validates_only_latest_run_of_each_raw_source(spark, tmp_path):
    valid, superseded, unlisted = (
        rows.make_landed_file("a", "x", source) for source in ("fine", "lost", "bare")
    )
    manifest_rows = map(
        rows.manifest_line,
        [valid, superseded, rows.make_landed_file("a", "x", "lost", "r2")],
    )
    rows.write_table(tmp_path, "landed_files", [valid, superseded, unlisted])
    rows.write_table(tmp_path, "landing_manifest", list(manifest_rows))
    cube = {
        "class": "dataset",
        "id": ["d"],
        "size": [1],
        "dimension": {"d": {"category": {"index": ["x"]}}},
    }
    original, revised = (json.dumps({**cube, "value": [value]}) for value in (1, 2))
    responses = [
        rows.response(
            1,
            "json-stat2",
            original,
            source_name="fine",
            expected_sha256=f" {rows.digest(original).upper()}",
        ),
        rows.response(2, "json-stat2", "{", source_name="torn"),
        rows.response(3, "json-stat2", original, source_name="revised"),
        rows.response(
            4, "json-stat2", revised, source_name="revised", expected_sha256=None
        ),
    ]
    rows.write_table(tmp_path, "stat_cubes", responses)
    assert sorted(validate_raw_sources(spark, str(tmp_path)).collect()) == [
        ("files", "bare", "r1", 0, 0, "no_files"),
        ("files", "fine", "r1", 1, 0, "ok"),
        ("files", "lost", "r2", 0, 1, "damaged"),
        ("statistics", "fine", "1", 1, 0, "ok"),
        ("statistics", "revised", "3", 1, 0, "unexpected_digest"),
        ("statistics", "torn", None, 0, 0, "no_run"),
    ]


def test_parses_pages_with_duplicate_json_keys_in_new_session(spark):
    pages = [
        rows.page(
            1,
            '{"data":[{"contractId":"A"},{"contractId":"old","contractId":"B","note":1,"note":1}]}',
        ),
        rows.page(
            2,
            '{"a":[],"z":[{"contractId":"later"}],"a":{"items":[{"contractId":"C"}]}}',
        ),
    ]
    records_df = read_records(
        read_pages(rows.create_df(spark.newSession(), "landed_files", pages))
    )
    assert collect_by_key(records_df, "contract_id", "page") == {"A": 1, "B": 1, "C": 2}


def test_reads_records_from_first_matching_array_in_document_order(spark):
    expected = [rows.listed("WANTED")]
    ignored = [rows.listed("DECOY")]
    bodies = [
        expected,
        {"z": {"deep": expected}, "a": ignored},
        {
            "text": json.dumps(ignored),
            "lists": [ignored],
            "mixed": [*ignored, {}],
            "empty": [],
            "data": expected,
        },
        {"1": {"2": {"3": {"4": {"5": ignored}, "four": expected}}}},
    ]
    files_df = rows.create_df(
        spark,
        "landed_files",
        [rows.page(number, body) for number, body in enumerate(bodies)],
    )
    assert collect_by_key(
        read_records(read_pages(files_df)), "page", "contract_id"
    ) == dict.fromkeys(range(4), "WANTED")


def test_stopping_and_resuming_lands_the_same_pages(spark, warehouse, awkward_dir):
    files_df = read_table(spark, awkward_dir, "landed_files")
    interrupted = land_pages(
        warehouse, files_df.filter("file_name < 'projects/page_00002'"), JOB
    )
    resumed = land_pages(warehouse, files_df, JOB)
    assert_matches_sql(
        resumed.read("runs").drop("stop_reason"), "land_listing_pages", awkward_dir
    )

    total_pages = sum(row.pages_stored for row in resumed.read("runs").collect())
    assert (
        0
        < interrupted.report["stored"]
        == total_pages - resumed.report["stored"]
        < total_pages
    )
    assert resumed.read("content").exceptAll(files_df).count() == 0

    Path(
        resumed.read("content")
        .select("_metadata.file_path")
        .first()[0]
        .removeprefix("file:")
    ).unlink()
    with pytest.raises(ChecksumMismatchError, match="is missing"):
        land_pages(warehouse, files_df, JOB)


def test_detects_duplicate_runs(spark, data_dir):
    assert_matches_sql(
        run_fingerprints(spark, data_dir).drop("fingerprint"), "repeated_runs", data_dir
    )


def test_run_fingerprint_depends_only_on_file_names_and_contents(spark):
    runs = {"same": "xy", "elsewhere": "xy", "swapped": "yx", "fewer": "x"}
    files = [
        rows.make_landed_file(name, text, run, run)
        for run, texts in runs.items()
        for name, text in zip("ab", texts)
    ]
    fingerprints = collect_by_key(
        manifests.run_fingerprints(rows.create_df(spark, "landed_files", files)),
        "run_id",
        "fingerprint",
    )
    assert (
        fingerprints["same"] == fingerprints["elsewhere"]
        and len(set(fingerprints.values())) == 3
    )


def test_reads_deliveries_from_disk_as_landing_tables(spark, tmp_path):
    files = [
        rows.page(1, [rows.listed("\xd1")], "a portal+"),
        rows.make_landed_file("100% b.txt", "\N{BYTE ORDER MARK}x\r\n"),
    ]
    rows.write_downloads(tmp_path, files)
    delivered_df = deliveries.read_delivered_files(spark, str(tmp_path))
    assert_same_rows(delivered_df.collect(), [tuple(file.values()) for file in files])
    validation_df = manifests.verify_manifest(
        delivered_df, deliveries.read_delivery_manifests(spark, str(tmp_path))
    )
    assert [row.verdict for row in validation_df.collect()] == ["ok", "ok"]
