"""Test the daily refresh pipeline through the CLI: restarts, reruns, data corruption and recovery.

All releases are synthetic test data.
"""

import json
import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.compare import (
    assert_matches_sql,
    collect_by_key,
    corrupt_table,
    read_metrics,
)
from worksledger.cli import main
from worksledger.functions.hashing import SHA256_HEX_PATTERN
from worksledger.plans import layout
from worksledger.plans.loading import read_audit_log, read_target
from worksledger.plans.refresh import Refresh
from worksledger.plans.validation import (
    CALCULATION_CHECKS,
    PIPELINE_LAYERS,
    TARGET_CHECKS,
)
from worksledger.queries.refresh import daily_refresh_full, publish_data_product
from worksledger.sources.layers import Warehouse

EARLIER_RUN_ID = "20251020T000000Z"
RELEASES = [
    rows.published("may"),
    rows.published("june", start_date="2023-06-01", status="On-Going", progress=10.0),
    rows.published("undated", start_date=None, budget=None),
    rows.published("negative", budget=-5.0),
    rows.published("impossible", progress=150.0),
    rows.published(None),
    rows.published("may", run_id=EARLIER_RUN_ID, budget=1.0),
    rows.published("withdrawn", run_id=EARLIER_RUN_ID),
]
CENSUS_DIMENSIONS = {
    "Area": {"category": {"label": {"04": "Kalderun"}}},
    "Year": {"category": {"index": ["2020"]}},
}
CENSUS = rows.response(
    5,
    "json-stat2",
    {
        "class": "dataset",
        "id": ["Area", "Year"],
        "size": [1, 1],
        "dimension": CENSUS_DIMENSIONS,
        "value": [400_000],
    },
    source_name="census_0000000",
    region_dimension="Area",
    url="https://census.example.test/",
    revision="rev-2",
    licence="CC BY 4.0",
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("releases")
    rows.write_table(folder, "raw_contracts", RELEASES)
    rows.write_table(folder, "geo_codes", rows.GEO_CODES)
    rows.write_table(
        folder, "census_cells", [rows.make_census_cell("04", "..Kalderun", 200_000.0)]
    )
    rows.write_table(folder, "census_responses", [CENSUS])
    return str(folder)


@pytest.fixture(scope="module")
def refreshed_root(spark, data, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("refreshed"))
    assert (
        main(
            ["refresh", "--data", data, "--warehouse", root, "--job-run-id", "nightly"],
            spark,
        )
        == 0
    )
    return root


@pytest.fixture
def refreshed(refreshed_root, warehouse) -> Warehouse:
    """Return an isolated copy of the warehouse after one full refresh."""
    shutil.copytree(
        refreshed_root, warehouse.root, ignore=shutil.ignore_patterns("*.crc")
    )
    return warehouse


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_cli(*args, status=0):
        capsys.readouterr()
        assert main([*args, "--warehouse", warehouse.root], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else json.loads(captured.out)

    return run_cli


def _get_current_versions(warehouse):
    release_versions = [
        warehouse.layer(name, rows.RUN_ID).current() for name in PIPELINE_LAYERS
    ]
    return [*release_versions, warehouse.layer(layout.TARGET).current()]


def _get_checks_with_status(warehouse, status):
    statuses = warehouse.layer(layout.VALIDATION).current().report["statuses"]
    return {check for check, check_status in statuses.items() if check_status == status}


def test_full_refresh_loads_valid_rows_with_unique_hashes(spark, awkward_dir):
    target_df = daily_refresh_full(spark, awkward_dir)
    assert_matches_sql(target_df.drop("record_hash"), "refreshed_target", awkward_dir)
    assert (
        target_df.filter(target_df.record_hash.rlike(SHA256_HEX_PATTERN))
        .select("record_hash")
        .distinct()
        .count()
        == target_df.count()
    )


def test_rerun_is_idempotent_and_preserves_job_run_id(refreshed, run, data):
    steps = run("refresh", "--data", data)
    row_counts = [
        (step["step"], step["rows_in"], step["rows_out"], step["rows_quarantined"])
        for step in steps
    ]
    assert row_counts == [
        ("stage", 6, 5, 1),
        ("curate", 5, 4, 1),
        ("partition", 4, 4, 0),
        ("load", 4, 3, 1),
    ]
    assert [
        (version.number, version.report["job_run_id"])
        for version in _get_current_versions(refreshed)
    ] == [(1, "nightly")] * 5


def test_refresh_resumes_after_individually_run_steps(warehouse, run, data):
    assert "no release has been published" in run("stage", status=1)
    assert "does not hold the release" in run(
        "land", "--data", data, "--run-id", "other", status=1
    )
    run("land", "--data", data)
    assert run("stage")["rows_out"] == 5

    run("refresh", "--data", data, "--mode", "slice", "--year", "2023", "--month", "5")
    assert [version.number for version in _get_current_versions(warehouse)] == [1] * 5
    assert collect_by_key(read_target(warehouse), "contract_id", "load_run_id") == {
        "may": f"refresh__{rows.RUN_ID}"
    }
    assert _get_checks_with_status(warehouse, "SKIP") == {"target_extra_rows"}

    assert "curated_to_target" in run("validate", status=1)
    assert "no folder" in run("load-slice", "--year", "1999", status=1)
    assert collect_by_key(read_audit_log(warehouse), "load_year", "status") == {
        2023: "success",
        1999: "failed",
    }


def test_modified_table_fails_checksum_and_rebuild_leaves_target_unchanged(
    refreshed, run
):
    curated = refreshed.layer(layout.CURATED, rows.RUN_ID).current().tables["contracts"]
    for file in Path(*curated.paths).glob("*.parquet"):
        table = pq.ParquetFile(file).read()
        column_index = table.schema.get_field_index("project_cost")
        pq.write_table(
            table.set_column(
                column_index, "project_cost", pc.add(table["project_cost"], 1)
            ),
            file,
        )

    assert "changed after it was written" in run("load", status=1)
    assert refreshed.layer(layout.TARGET).current().number == 1
    run("validate", status=1)
    assert _get_checks_with_status(refreshed, "FAIL") == {"output_checksums"}
    assert _get_checks_with_status(refreshed, "SKIP") >= {
        *CALCULATION_CHECKS,
        *TARGET_CHECKS,
    }

    run("curate", "--rebuild")
    load_report = run("load")
    assert (
        load_report["inserted"],
        load_report["updated"],
        load_report["unchanged"],
    ) == (0, 0, 3)
    assert "failed checks: lineage" in run("validate", "--skip-target", status=1)
    run("partition")
    run("validate")


def test_newer_census_makes_curated_layer_stale(refreshed, run, data, tmp_path):
    newer_dir = shutil.copytree(data, tmp_path / "newer")
    rows.write_table(
        newer_dir,
        "census_cells",
        [rows.make_census_cell("04", "..Kalderun", 300_000.0, run="d1")],
    )
    run("land", "--data", str(newer_dir))
    assert run("stage")["reused"]
    assert "failed checks: lineage" in run("validate", status=1)


def test_newer_release_makes_older_release_stale(refreshed, run, data, tmp_path):
    newer_dir = shutil.copytree(data, tmp_path / "newer")
    rows.write_table(
        newer_dir, "raw_contracts", [rows.published("may", run_id="20270101T000000Z")]
    )
    run("land", "--data", str(newer_dir))
    assert "failed checks: lineage" in run(
        "validate", "--run-id", rows.RUN_ID, status=1
    )


def test_target_last_loaded_from_older_release_is_stale(refreshed, run, data):
    run("land", "--data", data, "--run-id", EARLIER_RUN_ID)
    for step in ("stage", "curate", "load"):
        run(step, "--run-id", EARLIER_RUN_ID)
    assert "lineage" in run("validate", status=1)


def test_corrupt_release_is_rejected_until_rebuilt(refreshed, run, data):
    corrupt_table(
        refreshed.layer(layout.RAW, rows.RUN_ID).current().tables["contracts"]
    )
    assert "changed after it was written" in run("land", "--data", data, status=1)
    assert "changed after it was written" in run("stage", "--rebuild", status=1)
    run("land", "--data", data, "--rebuild")
    run("validate")


@pytest.mark.parametrize(
    "store", [layout.DELIVERIES, layout.LISTINGS, layout.STATISTICS]
)
def test_validation_covers_every_raw_store(refreshed, run, data, tmp_path, store):
    rows.write_downloads(tmp_path / "inbox", [rows.page(1, [rows.listed("A")])])
    landing_commands = {
        layout.DELIVERIES: ("land-files", "--deliveries", str(tmp_path / "inbox")),
        layout.LISTINGS: ("land-pages", "--deliveries", str(tmp_path / "inbox")),
        layout.STATISTICS: (
            "land-statistics",
            "--data",
            data,
            "--table",
            "census_responses",
        ),
    }
    run(*landing_commands[store])
    run("validate")
    corrupt_table(refreshed.layer(store).current().tables["content"])
    assert "failed checks: raw_sources" in run("validate", status=1)


def test_data_product_uses_landed_population_and_records_provenance(spark, data):
    (product,) = publish_data_product(spark, data).collect()
    assert product.curated_checksum.startswith("4:")
    assert product[:1] + product[2:] == (
        *(rows.RUN_ID, rows.NOON.date(), 4, 1, 1, 4),
        *(5, "Year: 2020", "rev-2", "CC BY 4.0", CENSUS["expected_sha256"], 1),
        *("Region IV-A (KALDERUN)", 0.25),
    )


def test_publish_allows_missing_population_but_requires_regions(run, data, tmp_path):
    publish_report = run(
        "publish", "--data", data, "--population-source", "never landed"
    )
    assert (
        publish_report["regions_with_population"],
        publish_report["census_period"],
    ) == (0, None)

    no_regions_dir = shutil.copytree(
        data, tmp_path / "bare", ignore=shutil.ignore_patterns("geo_codes.parquet")
    )
    rows.write_table(no_regions_dir, "geo_codes", rows.GEO_CODES[-2:])
    assert "has no region" in run("publish", "--data", str(no_regions_dir), status=1)


def test_query_applies_as_of_date_or_rejects_it_if_unsupported(
    spark, awkward_dir, tmp_path
):
    def count_delayed(as_of):
        output_dir = str(tmp_path / as_of)
        assert (
            main(
                [
                    "query",
                    "delayed_contracts",
                    "--data",
                    awkward_dir,
                    "--as-of",
                    as_of,
                    "--out",
                    output_dir,
                ],
                spark,
            )
            == 0
        )
        return spark.read.parquet(output_dir).count()

    assert count_delayed("1800-01-01") < count_delayed("2026-01-22")
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "release_profile",
                "--data",
                awkward_dir,
                "--as-of",
                "2019-01-01",
            ],
            spark,
        )


def test_interrupted_backfill_resumes_from_first_incomplete_release(
    warehouse, run, data, monkeypatch
):
    original_load = Refresh.load

    def interrupt_on_latest_release(refresh):
        if refresh.run_id == rows.RUN_ID:
            raise KeyboardInterrupt
        return original_load(refresh)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Refresh, "load", interrupt_on_latest_release)
        run("backfill", "--data", data)
    reports = run("backfill", "--data", data, "--job-run-id", "second try")

    assert [
        (report["run_id"], report["inserted"], report["updated"], report["job_run_id"])
        for report in reports
    ] == [
        (EARLIER_RUN_ID, 2, 0, f"refresh__{EARLIER_RUN_ID}"),
        (rows.RUN_ID, 2, 1, "second try"),
    ]
    assert [version.number for version in _get_current_versions(warehouse)] == [
        1,
        1,
        1,
        0,
        2,
    ]
    costs = collect_by_key(read_target(warehouse), "contract_id", "project_cost")
    assert costs == {
        "may": 4950000.0,
        "june": 4950000.0,
        "undated": None,
        "withdrawn": 4950000.0,
    }


def test_analyze_and_export_read_from_stored_layers(refreshed, run):
    assert "has not been analysed" in run("export-sample", status=1)
    run("analyze")
    export_report = run("export-sample", "--rows", "2")
    folder = Path(refreshed.layer(layout.SAMPLE).path, export_report["folder"])
    metrics = read_metrics(folder)
    (summary,), (model,), (lineage,) = (
        metrics[section] for section in ("summary", "model", "lineage")
    )
    assert (summary["ongoing"], summary["delayed"]) == (1, 1) and "skipped" in model
    assert lineage.items() <= json.loads((folder / "manifest.json").read_text()).items()
    curated = refreshed.layer(layout.CURATED, rows.RUN_ID).current().tables["contracts"]
    assert (lineage["curated_run_id"], lineage["curated_checksum"]) == (
        rows.RUN_ID,
        str(curated.fingerprint),
    )
    assert [region["contracts_per_100k"] for region in metrics["per_capita"]] == [2.0]
    assert "No model was fitted" in (folder / "findings.md").read_text()
    assert export_report["sample_rows"] == 2


def test_adopting_existing_target_is_idempotent(run, awkward_dir):
    first, second = (run("adopt", "--data", awkward_dir) for _ in range(2))
    assert (first["target_rows"], first["reused"], second["reused"]) == (
        70,
        False,
        True,
    )


def test_downloads_are_landed_from_disk(run, tmp_path):
    rows.write_downloads(
        tmp_path / "inbox",
        [rows.page(1, [rows.listed("A")]), rows.page(2, {"records": []})],
    )
    assert run("land-files", "--deliveries", str(tmp_path / "inbox"))["stored"] == 2
    assert run("land-pages", "--deliveries", str(tmp_path / "inbox"))["stored"] == 1


def test_query_writes_result_to_parquet(spark, data, tmp_path):
    assert (
        main(
            [
                "query",
                "release_profile",
                "--data",
                data,
                "--out",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert collect_by_key(
        spark.read.parquet(str(tmp_path / "out")), "run_id", "row_count"
    ) == {EARLIER_RUN_ID: 2, rows.RUN_ID: 6}


def test_missing_input_table_error_includes_path(run, tmp_path):
    assert f"no table at {tmp_path}/raw_contracts.parquet" in run(
        "refresh", "--data", str(tmp_path), status=1
    )


@pytest.mark.parametrize(
    "line",
    [
        "load-slice",
        "validate --month 5",
        "load-slice --month 13",
        "benchmark --runs 0",
        "load --as-of 2020-01-01",
        "analyze --folds 1",
    ],
)
def test_invalid_cli_options_are_rejected(run, line):
    with pytest.raises(SystemExit):
        run(*line.split())
