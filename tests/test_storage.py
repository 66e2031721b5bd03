"""Tests for versioned layers, keyed tables, partitioning, text formats and the sample export."""

import hashlib
import json
import shutil
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests import rows
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    physical_plan,
    run_sql,
)
from worksledger.errors import (
    ChecksumMismatchError,
    CommitConflictError,
    MissingInputError,
    SchemaMismatchError,
)
from worksledger.plans import formats, layout
from worksledger.plans.curation import Curated
from worksledger.plans.export import export_sample
from worksledger.plans.partitioning import partition
from worksledger.queries import analysis, inputs, storage
from worksledger.settings import JobRun
from worksledger.sources.keyed import KeyedTable
from worksledger.sources.layers import (
    Draft,
    ExternalTable,
    checking,
    compute_fingerprint,
)
from worksledger.sources.partitions import Slice, read_slice
from worksledger.sources.tables import read_table
from worksledger.sources.text_formats import CSV, TEXT_FORMATS

JOB = JobRun("test")


def _make_writer(df):
    return lambda draft: {"rows": draft.write("numbers", df).rows}


def test_failed_write_keeps_previous_version_and_cleans_up(spark, warehouse):
    layer = warehouse.layer("things")
    layer.publish(_make_writer(spark.range(3)))
    paths_before = set(Path(layer.path).iterdir())

    def write_then_fail(draft):
        draft.write("numbers", spark.range(9))
        raise RuntimeError("stopped half way")

    with pytest.raises(RuntimeError):
        layer.publish(write_then_fail)
    assert layer.current().tables["numbers"].verified().count() == 3
    assert set(Path(layer.path).iterdir()) == paths_before


def test_concurrent_publish_raises_commit_conflict(warehouse):
    layer = warehouse.layer("things")
    with pytest.raises(CommitConflictError):
        layer.publish(
            lambda _: {"slower": layer.publish(lambda _: {"faster": True}).number}
        )
    assert layer.current().report == {"faster": True}


def test_resolves_latest_version_and_committed_run_id(warehouse):
    layer = warehouse.layer("things", "a/b c")
    for version_number in range(1, 12):
        layer.publish(lambda _: {})
        assert layer.current().number == version_number
    Path(warehouse.layer("things", "unfinished").path).mkdir()
    assert warehouse.latest_run_id("things") == "a/b c"
    with pytest.raises(MissingInputError):
        warehouse.latest_run_id("others")


def test_build_is_skipped_only_when_inputs_are_unchanged(spark, warehouse):
    layer = warehouse.layer("things")
    writer = _make_writer(spark.range(1))
    builds = [layer.build(writer, lambda value=value: {"a": value}) for value in "112"]
    builds.append(layer.build(writer, lambda: {"a": "2"}, rebuild=True))
    assert [(build.number, build.reused) for build in builds] == [
        (1, False),
        (1, True),
        (2, False),
        (3, False),
    ]


@pytest.mark.parametrize(
    "damage",
    [Path.unlink, lambda file: file.write_bytes(b"made-up damage, not Parquet")],
)
def test_detects_missing_and_corrupt_files(spark, warehouse, damage):
    table = (
        warehouse.layer("things")
        .publish(_make_writer(spark.range(10)))
        .tables["numbers"]
    )
    damage(next(Path(*table.paths).glob("*.parquet")))
    with pytest.raises(ChecksumMismatchError):
        table.verified()
    with pytest.raises(ChecksumMismatchError), checking(table) as observe:
        observe(table.read()).collect()
    assert 0 < table.salvage().count() < 10


def test_append_compacts_segments_and_lists_unused_folders(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("worksledger.sources.layers.MAX_SEGMENTS", 4)
    layer = warehouse.layer("things")
    for i in range(8):
        batch_df = spark.range(i, i + 1)
        layer.publish(
            lambda draft, batch_df=batch_df: {
                "rows": draft.append("numbers", batch_df).rows
            }
        )
        table = layer.current().tables["numbers"]
        assert len(table.segments) <= 4
    unused_folders = layer.unused_folders()
    assert unused_folders
    for folder in unused_folders:
        shutil.rmtree(folder)
    assert sorted(row.id for row in table.verified().collect()) == list(range(8))


def test_append_rejects_schema_mismatch(spark, warehouse):
    layer = warehouse.layer("things")
    layer.publish(_make_writer(spark.range(1)))
    with pytest.raises(SchemaMismatchError):
        layer.publish(
            lambda draft: {
                "rows": draft.append("numbers", spark.sql("SELECT 'x' AS id")).rows
            }
        )


def test_fingerprint_depends_on_values_but_not_row_order(spark):
    def fingerprint_records(*records):
        return compute_fingerprint(
            spark.createDataFrame(list(records), "a string, b string")
        )

    assert fingerprint_records(("x", None), ("y", "z")) == fingerprint_records(
        ("y", "z"), ("x", None)
    )
    assert (
        len(
            {
                fingerprint_records(("x", None)),
                fingerprint_records((None, "x")),
                fingerprint_records(("x", "")),
            }
        )
        == 3
    )


def test_keyed_table_upserts_and_lookups_stay_correct_across_rebucketing(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("worksledger.sources.keyed.MAX_BUCKET_ROWS", 30)
    keyed_table, layer, expected, bucket_counts = (
        KeyedTable("rows", ("id",)),
        warehouse.layer("some things", "a/b"),
        {},
        [],
    )
    for step, ids in enumerate(
        [
            range(0),
            range(50),
            range(2, 4),
            range(0),
            range(49, 52),
            range(200),
            range(1),
        ]
    ):
        batch_df = spark.range(ids.start, ids.stop).withColumn(
            "step", lit(step or None).cast("int")
        )
        version = layer.publish(
            lambda draft, batch_df=batch_df: {
                "written": keyed_table.upsert(draft, batch_df)
            }
        )
        expected |= dict.fromkeys(ids, step)
        assert (
            collect_by_key(keyed_table.read(version), "id", "step") == expected
            and version.tables["rows"].is_intact()
        )
        lookup_result = collect_by_key(
            keyed_table.rows_for(version, spark.range(2, 5)), "id", "step"
        )
        assert lookup_result == {
            key: expected[key] for key in range(2, 5) if key in expected
        }
        bucket_counts.append(version.tables["rows"].buckets)
    assert bucket_counts == [1, 2, 2, 2, 2, 16, 16] and spark.catalog.listTables() == []


def test_lookup_and_upsert_do_not_shuffle_bucketed_table(
    as_if_large, spark, warehouse, monkeypatch
):
    monkeypatch.setattr("worksledger.sources.keyed.MAX_BUCKET_ROWS", 30)
    keyed_table = KeyedTable("rows", ("id",))
    layer = warehouse.layer("things")
    written_dfs = []
    initial_df, batch_df = (
        spark.range(0, 200, step).selectExpr("string(id)", f"{step} AS step")
        for step in (1, 50)
    )
    version = layer.publish(
        lambda draft: {"written": keyed_table.upsert(draft, initial_df)}
    )
    original_write = Draft.write
    monkeypatch.setattr(
        Draft,
        "write",
        lambda *args, **kwargs: written_dfs.append(args[2])
        or original_write(*args, **kwargs),
    )
    upserted_table = layer.publish(
        lambda draft: {"written": keyed_table.upsert(draft, batch_df)}
    ).tables["rows"]

    for plan in map(
        physical_plan, [keyed_table.rows_for(version, batch_df), *written_dfs]
    ):
        assert "Bucketed: true" in plan and plan.count("hashpartitioning") == 1
    assert (
        len(list(Path(*upserted_table.paths).glob("*.parquet")))
        == upserted_table.buckets
        == 8
    )


def test_manifest_lists_every_start_month_partition(spark, data_dir):
    manifest_df = storage.partition_by_start_month(spark, data_dir)
    assert_matches_sql(manifest_df.drop("checksum"), "start_month_folders", data_dir)
    assert None not in collect_by_key(manifest_df, "checksum", "partition_path")


def test_partitions_are_sorted_verified_and_fully_replaced(spark, warehouse):
    def publish(contracts):
        return partition(
            warehouse,
            "r1",
            ExternalTable(rows.create_df(spark, "load_batch", contracts)),
            JOB,
        )

    may_contracts = [rows.offered(f"C{i * 37 % 100}") for i in range(100)]
    undated_contract = rows.offered("U", start_date=None)
    first_version = publish(
        [
            *may_contracts,
            rows.offered("J", start_date=date(2023, 6, 1)),
            undated_contract,
        ]
    )
    root = Path(*first_version.tables["contracts"].paths)
    may_tables = [
        pq.ParquetFile(file).read()
        for file in root.glob("start_year=2023/start_month=5/*.parquet")
    ]
    assert len(may_tables) > 1
    for table in may_tables:
        assert "start_year" not in table.column_names
        assert table["contract_id"].to_pylist() == sorted(
            table["contract_id"].to_pylist()
        )

    next(root.glob("start_year=2023/start_month=6/*.parquet")).unlink()
    assert read_slice(first_version, Slice(2023, 5)).count() == 100
    with pytest.raises(ChecksumMismatchError):
        read_slice(first_version, Slice(2023))

    updated_contracts = [*may_contracts[1:], rows.offered("C0", "v2"), undated_contract]
    second_version = publish(updated_contracts)
    before, after = (
        collect_by_key(version.read("manifest"), "start_month", "checksum")
        for version in (first_version, second_version)
    )
    assert (
        after.keys() == {5, None}
        and after[5] != before[5]
        and after[None] == before[None]
    )
    with pytest.raises(MissingInputError):
        read_slice(second_version, Slice(2023, 6))
    assert publish(updated_contracts[::-1]).reused


@pytest.mark.parametrize(
    "file_format", TEXT_FORMATS, ids=lambda file_format: file_format.name
)
def test_text_formats_round_trip_special_characters(spark, tmp_path, file_format):
    special_chars = '",\\\n\r #N\t\0\N{BYTE ORDER MARK}'
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(special_chars, repeat=length)
        ),
    ]
    texts += [
        chr(code_point) for code_point in (*range(0x3100), *range(0x1F600, 0x1F650))
    ]
    pairs = list(zip(texts, reversed(texts)))
    df = spark.createDataFrame(pairs, "first string, last string")
    assert_same_rows(
        formats.export_and_verify(df, file_format, str(tmp_path / "out")).collect(),
        pairs,
    )


def test_benchmark_row_counts_match_across_formats(spark, warehouse, awkward_dir):
    staged_df = read_table(spark, awkward_dir, "staged_contracts")
    predicate = col("status") == "On-Going"
    benchmark = formats.benchmark_formats(warehouse, staged_df, predicate, runs=2)
    summary = benchmark.read("summary").collect()
    assert {row.storage_format for row in summary} == {
        "csv",
        "jsonl",
        "parquet_snappy",
        "parquet_zstd",
    }
    assert {row[1:4] for row in summary} == {
        (2, staged_df.count(), staged_df.filter(predicate).count())
    }
    assert all(metric > 0 for row in summary for metric in row[4:])
    assert benchmark.tables["timings"].rows == 8


def test_exported_sample_is_verifiable_without_spark(spark, warehouse, awkward_dir):
    contracts_df = inputs.build_curated_contracts(spark, awkward_dir)
    population_df = inputs.get_latest_population(spark, awkward_dir)
    version = export_sample(
        warehouse,
        Curated(contracts_df, population_df, "r1", rows.NOON.date()),
        50,
        with_analysis=False,
    )
    export_dir = Path(warehouse.layer(layout.SAMPLE).path, version.report["folder"])

    checksums = dict(
        reversed(line.split("  "))
        for line in (export_dir / "SHA256SUMS").read_text().splitlines()
    )
    assert checksums == {
        name: hashlib.sha256((export_dir / name).read_bytes()).hexdigest()
        for name in checksums
    }
    assert {name.split("/")[0] for name in checksums} == {
        "contracts",
        "contracts_csv",
        "population_csv",
        "manifest.json",
    }
    manifest = json.loads((export_dir / "manifest.json").read_text())
    assert (manifest["sample_rows"], manifest["curated_rows"]) == (
        50,
        contracts_df.count(),
    )
    lineage = [manifest[name] for name in ("curated_run_id", "as_of", "census_period")]
    assert lineage == ["r1", "2026-01-22", "Parameter: Total Population"]

    (parquet_file,) = export_dir.glob("contracts/*.parquet")
    ids = pq.read_table(parquet_file)["contract_id"].to_pylist()
    assert ids == sorted(set(ids))
    csv_rows = CSV.read(
        spark, str(export_dir / "contracts_csv"), contracts_df.schema
    ).collect()
    assert (
        csv_rows
        == contracts_df.filter(col("contract_id").isin(ids))
        .orderBy("contract_id")
        .collect()
    )


def test_sample_approximates_status_and_year_distributions(spark, sample_dir):
    sample = storage.export_review_sample(spark, sample_dir).collect()
    columns, contracts = run_sql("contract_metrics", sample_dir)
    assert len({row.contract_id for row in sample}) == len(sample) == 1000
    for column in ("status_name", "infra_year"):
        sample_values, all_values = [row[column] for row in sample], [
            row[columns.index(column)] for row in contracts
        ]
        assert all(
            abs(
                sample_values.count(value) / 1000
                - all_values.count(value) / len(all_values)
            )
            < 0.07
            for value in set(all_values)
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(analysis.approx_cost_quantiles_by_region(spark, sample_dir))
    assert "EqualTo(status,On-Going)" in plan and "description" not in plan
