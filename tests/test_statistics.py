"""Test the JSON-stat and PxWeb cube readers against known cells in every supported encoding and in malformed payloads.

All responses are synthetic test data.
"""

import json
from datetime import timedelta
from itertools import product
from math import prod
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from tests import rows
from tests.compare import assert_same_rows, collect_by_key, corrupt_table
from worksledger.errors import ChecksumMismatchError
from worksledger.plans.landing import land_statistics
from worksledger.plans.population import build_population
from worksledger.plans.raw_stores import check_raw_stores
from worksledger.queries import statistics
from worksledger.settings import JobRun, Settings
from worksledger.sources import jsonstat, pxweb
from worksledger.sources.layers import ExternalTable

AREA = "Geographic Location"
DIMENSIONS = {
    AREA: {"13": "..Capital", "01": " North ", "04": "\xd1"},
    "Year.x": {"b": "2024", "a": "2020"},
}
BOM = "\N{BYTE ORDER MARK}"


def build_expected_cells(cube_id, dimensions, values):
    codes = product(*dimensions.values())
    labels = product(*(categories.values() for categories in dimensions.values()))
    return [
        (
            cube_id,
            cell_index,
            list(dimensions),
            list(cell_codes),
            list(cell_labels),
            value,
        )
        for cell_index, (cell_codes, cell_labels, value) in enumerate(
            zip(codes, labels, values, strict=True)
        )
    ]


def dataset(dimensions=DIMENSIONS, index=list, **overrides):
    dimension_metadata = {
        name: {
            "category": {"label": labels} | ({"index": index(labels)} if index else {})
        }
        for name, labels in reversed(dimensions.items())
    }
    sizes = [len(labels) for labels in dimensions.values()]
    document = {
        "class": "dataset",
        "id": list(dimensions),
        "size": sizes,
        "dimension": dimension_metadata,
    }
    return {**document, "value": list(range(prod(sizes))), **overrides}


def table(dimensions=DIMENSIONS, texts="123456", **overrides):
    columns = [{"code": name, "type": "dt"[i % 2]} for i, name in enumerate(dimensions)]
    data = [
        {"key": key, "values": [text]}
        for key, text in zip(product(*dimensions.values()), texts)
    ]
    return {
        "columns": [{"code": "Figure", "type": "c"}, *columns],
        "data": data,
        **overrides,
    }


def build_metadata(dimensions=DIMENSIONS):
    return {
        "variables": [
            {"code": name, "values": list(labels), "valueTexts": list(labels.values())}
            for name, labels in dimensions.items()
        ]
    }


def select(code, filter_type, *values):
    return {"code": code, "selection": {"filter": filter_type, "values": values}}


def test_jsonstat_reads_cells_from_every_encoding(spark):
    def build_shuffled_index(labels):
        return dict(
            Random(1).sample(
                [(code, i * 5) for i, code in enumerate(labels)], len(labels)
            )
        )

    unlabelled = dataset({"d": {"x": "X", "y": "y"}})
    del unlabelled["dimension"]["d"]["category"]["label"]["y"]
    bodies = [
        dataset(value=[1, 2.5, "3e1", "..", None, True]),
        dataset(
            index=build_shuffled_index, value={"5": 7, "0": " -1 ", "01": 9, "6": 9}
        ),
        dataset(index=None),
        unlabelled,
    ]
    responses = [
        rows.response(cube_id, "json-stat2", body)
        for cube_id, body in enumerate(bodies)
    ]
    assert_same_rows(
        jsonstat.read_cells(rows.create_df(spark, "stat_cubes", responses)).collect(),
        build_expected_cells(0, DIMENSIONS, [1.0, 2.5, 30.0, None, None, None])
        + build_expected_cells(1, DIMENSIONS, [-1.0, None, None, None, None, 7.0])
        + build_expected_cells(2, DIMENSIONS, map(float, range(6)))
        + build_expected_cells(3, {"d": {"x": "X", "y": "y"}}, [0.0, 1.0]),
    )


def test_jsonstat_returns_no_cells_for_invalid_datasets(spark):
    invalid_bodies = [
        *(dataset(size=size) for size in ([3], [2, 3], ["3", "2"], None)),
        *(dataset(value=value) for value in ([1] * 5, "123456", None)),
        dataset(**{"class": "collection"}),
        dataset(id=[AREA, "Other"]),
        dataset(index=lambda labels: "first"),
        dataset({"d": {}}),
        json.dumps(dataset())[:-1],
        [dataset()],
    ]
    responses = [
        rows.response(cube_id, "json-stat2", body)
        for cube_id, body in enumerate(invalid_bodies)
    ]
    responses.append(rows.response(99, "JSON-STAT2", dataset()))
    assert (
        jsonstat.read_cells(rows.create_df(spark, "stat_cubes", responses)).collect()
        == []
    )


def test_large_cubes_are_fully_read_in_both_formats(spark):
    dimensions = {
        AREA: {f"{code * 7919 % 8009}": f"area {code}" for code in range(8000)},
        "d": dict(zip("xyz", "XYZ")),
    }
    responses = [
        rows.response(1, "json-stat2", dataset(dimensions)),
        rows.response(
            1,
            "json",
            table(dimensions, map(str, range(24_000))),
            build_metadata(dimensions),
        ),
    ]
    expected = build_expected_cells(1, dimensions, map(float, range(24_000)))
    for reader in (jsonstat, pxweb):
        assert (
            reader.read_cells(rows.create_df(spark, "stat_cubes", responses)).collect()
            == expected
        )


def test_pxweb_reads_cell_labels_from_metadata(spark):
    unlabelled_metadata = {
        "variables": [{"code": AREA, "values": list(DIMENSIONS[AREA])}]
    }
    body_with_null_markers = table(texts=[" 1.5 ", "", ".", "..", "...", "-"])
    responses = [
        rows.response(
            1,
            "json",
            BOM + json.dumps(body_with_null_markers),
            BOM + json.dumps(build_metadata()),
        ),
        rows.response(2, "json", table(), unlabelled_metadata),
    ]
    codes_as_labels = {
        name: {code: code for code in labels} for name, labels in DIMENSIONS.items()
    }
    assert_same_rows(
        pxweb.read_cells(rows.create_df(spark, "stat_cubes", responses)).collect(),
        build_expected_cells(1, DIMENSIONS, [1.5, *[None] * 5])
        + build_expected_cells(2, codes_as_labels, map(float, "123456")),
    )


def test_pxweb_rejects_entire_response_on_any_validation_error(spark):
    valid_body = table()
    invalid_items = [
        {"key": ["13"], "values": ["1"]},
        {"key": ["13", "a", "a"], "values": ["1"]},
        {"key": ["99", "a"], "values": ["1"]},
        *(
            {"key": ["13", "a"], "values": values}
            for values in (["1,000"], ["NaN"], ["1", "2"], [], [None])
        ),
        "text",
    ]
    bodies = [table(data=[*valid_body["data"], item]) for item in invalid_items]
    bodies += [
        table(data=[]),
        table(columns=valid_body["columns"][1:]),
        table(columns=valid_body["columns"] + valid_body["columns"][:1]),
    ]
    mismatched_metadata = {
        "variables": [{"code": "Other", "values": ["1", "2"], "valueTexts": ["one"]}]
    }
    cases = [(body, build_metadata()) for body in [*bodies, "{", [valid_body]]]
    cases += [
        (valid_body, metadata)
        for metadata in (None, "[]", {"variables": []}, mismatched_metadata)
    ]
    responses_df = rows.create_df(
        spark,
        "stat_cubes",
        [
            rows.response(cube_id, "json", *case, [])
            for cube_id, case in enumerate(cases)
        ],
    )
    assert pxweb.read_cells(responses_df).collect() == []
    assert [row[1:] for row in pxweb.check_completeness(responses_df).collect()] == [
        ("unreadable", None, None)
    ] * len(cases)


def test_completeness_check_evaluates_query_selections_in_order(spark):
    all_areas = select(AREA, "all", "*")
    cases = [
        ([all_areas, select("Year.x", "item", "a", "b")], ("complete", 6)),
        ([all_areas, select("Year.x", "item", "a", "a")], ("complete", 6)),
        ([all_areas], ("wrong_count", 3)),
        ([], ("wrong_count", 1)),
        ([select(AREA, "top", "3"), select("Other", "all", "*")], ("unchecked", None)),
        ([select(AREA, "all", "0*")], ("unchecked", None)),
        ([select("Other", "top", "3"), select(AREA, "top", "3")], ("bad_query", None)),
        ([select("Year.x", "item", "c")], ("bad_query", None)),
        (all_areas, ("bad_query", None)),
        (None, ("bad_query", None)),
    ]
    responses = [
        rows.response(cube_id, "json", table(), build_metadata(), query)
        for cube_id, (query, _) in enumerate(cases)
    ]
    completeness_df = pxweb.check_completeness(
        rows.create_df(spark, "stat_cubes", responses)
    )
    assert collect_by_key(
        completeness_df, "cube_id", "verdict", "expected_rows", "actual_rows"
    ) == {cube_id: (*expected, 6) for cube_id, (_, expected) in enumerate(cases)}


def test_landing_deduplicates_valid_responses_per_source(spark, warehouse):
    body = dataset()
    earlier = rows.NOON - timedelta(days=1)
    unnormalized_digest = f" {rows.digest(json.dumps(body)).upper()}\n"
    cases = [
        (rows.response(1, "json-stat2", body), ("unchanged", 6, 3)),
        (
            rows.response(
                2, "json-stat2", body, fetched_at_utc=earlier, expected_sha256="x"
            ),
            ("no_checksum", 6, None),
        ),
        (
            rows.response(
                3,
                "json-stat2",
                body,
                fetched_at_utc=earlier,
                expected_sha256=unnormalized_digest,
            ),
            ("stored", 6, 3),
        ),
        (rows.response(4, "json-stat2", body, source_name="other"), ("stored", 6, 4)),
        (
            rows.response(5, "json-stat2", body, expected_sha256="0" * 64),
            ("checksum_mismatch", 6, None),
        ),
        (rows.response(6, "csv", body), ("invalid", None, None)),
        (
            rows.response(7, "json", table(), build_metadata(), []),
            ("invalid", None, None),
        ),
        (
            rows.response(
                8,
                "json",
                BOM + json.dumps(table()),
                build_metadata(),
                [select(AREA, "top")],
            ),
            ("stored", 6, 8),
        ),
    ]
    responses_df = rows.create_df(
        spark, "stat_cubes", [response for response, _ in cases]
    )
    first_run = land_statistics(warehouse, responses_df, JobRun("first"))
    assert collect_by_key(
        first_run.read("outcomes"), "cube_id", "outcome", "cell_count", "stored_cube_id"
    ) == {response["cube_id"]: expected for response, expected in cases}
    second_run = land_statistics(warehouse, responses_df, JobRun("second"))
    assert second_run.report["stored"] == 0 and second_run.tables["manifest"].rows == 3
    stored_df = second_run.read("content").select(responses_df.columns)
    assert_same_rows(
        stored_df.collect(), responses_df.filter(col("cube_id").isin(3, 4, 8)).collect()
    )


def test_cubes_are_validated_as_population_sources(spark, tmp_path):
    one_year = {"Year": {"a": "2020"}}
    regions = dict.fromkeys(["01", "04", "05", "09", "10", "13", "14"], "x")
    responses = [
        rows.response(1, "json-stat2", dataset({**one_year, AREA: regions})),
        rows.response(
            2,
            "json",
            table({AREA: DIMENSIONS[AREA]}, ["1", "..", "3"]),
            build_metadata(),
        ),
        rows.response(3, "json-stat2", dataset()),
        rows.response(4, "json-stat2", dataset({AREA: {"99": "Village"}})),
        rows.response(5, "json-stat2", dataset(one_year)),
    ]
    rows.write_table(tmp_path, "stat_cubes", responses)
    rows.write_table(tmp_path, "geo_codes", rows.GEO_CODES)
    assert sorted(
        statistics.cube_population_guards(spark, str(tmp_path)).collect()
    ) == [
        (1, 1, 7, 0, 0, "ok"),
        (2, 1, 3, 0, 1, "incomplete"),
        (3, 2, 3, 3, 0, "several_measures"),
        (4, 1, 0, 0, 0, "no_region"),
        (5, 1, 0, 0, 0, "no_area_dimension"),
    ]
    by_year_df = statistics.cube_population_guards(
        spark, str(tmp_path), Settings(area_dimension="Year")
    )
    assert collect_by_key(by_year_df, "cube_id", "verdict")[5] == "no_region"


def census(cube_id, source, body, metadata=None, **overrides):
    fields = {
        "source_name": source,
        "region_dimension": AREA,
        "url": "https://census.example.test/",
        **overrides,
    }
    query = metadata and [select(AREA, "top", "9")]
    return rows.response(
        cube_id, "json" if metadata else "json-stat2", body, metadata, query, **fields
    )


def test_each_source_returns_latest_population_or_rejection_reason(spark, tmp_path):
    year = {"Year": {"a": "2020"}}
    match_by_code = {"region_match": "code"}
    areas = {
        AREA: {
            "0": "Country",
            "x": "..kalderun ",
            "y": "..Twin Gulf",
            "13": ".Somewhere",
        }
    }
    labelled_dataset = dataset(
        {**year, **areas, "Sex": {"t": "Both"}}, value=[9, 2.5, 1, None]
    )
    labelled_dataset["dimension"]["Year"]["label"] = "Census year"
    px_metadata = build_metadata(areas | year)
    px_metadata["variables"][1]["text"] = "Period"
    fetched_later = {"fetched_at_utc": rows.NOON + timedelta(days=1)}
    responses = [
        census(2, "labels", dataset(areas)),
        census(1, "labels", labelled_dataset, **fetched_later),
        census(3, "labels", dataset(year), expected_sha256=None, **fetched_later),
        census(
            4,
            "codes",
            table(areas | year, ["1", "2", "3", ".."]),
            px_metadata,
            **match_by_code,
        ),
        census(5, "no other dimension", dataset({AREA: {"04": "K"}}), **match_by_code),
        census(6, "torn", "{"),
        census(7, "renamed", dataset(areas), region_dimension="Area"),
        census(8, "two years", dataset({**areas, "Year": {"a": "2020", "b": "2020"}})),
        census(9, "twice", dataset({AREA: {"1": "Kalderun", "2": "Region IV-A"}})),
        census(10, "other codes", dataset({AREA: {"x": "Kalderun"}}), **match_by_code),
    ]
    rows.write_table(tmp_path, "census_responses", responses)
    rows.write_table(tmp_path, "geo_codes", rows.GEO_CODES)
    kalderun = ("04", "Region IV-A (KALDERUN)")
    null_fields = [None] * 6
    assert_same_rows(
        statistics.population_from_responses(spark, str(tmp_path)).collect(),
        [
            (
                "labels",
                1,
                "accepted",
                *kalderun,
                "kalderun",
                2,
                "Census year: 2020; Sex: Both",
                ["Twin Gulf"],
            ),
            (
                "codes",
                4,
                "accepted",
                "13",
                "Capital District (CD)",
                "Somewhere",
                None,
                "Period: 2020",
                [],
            ),
            ("no other dimension", 5, "accepted", *kalderun, "K", 0, "", []),
            ("torn", None, "nothing_stored", *null_fields),
            ("renamed", 7, "no_area_dimension", *null_fields),
            ("two years", 8, "several_values", *null_fields),
            ("twice", 9, "repeated_region", *null_fields),
            ("other codes", 10, "no_region", *null_fields),
        ],
    )


def test_corrupt_stored_response_fails_checksum_on_landing_and_decoding(
    spark, warehouse
):
    responses_df = rows.create_df(
        spark,
        "census_responses",
        [census(7, "national", dataset({AREA: {"04": "Kalderun"}}))],
    )
    corrupt_table(
        land_statistics(warehouse, responses_df, JobRun("first")).tables["content"]
    )
    with pytest.raises(ChecksumMismatchError, match="response 7 of national"):
        land_statistics(warehouse, responses_df, JobRun("second"))
    with pytest.raises(ChecksumMismatchError, match="response 7 of national"):
        build_population(
            warehouse, ExternalTable(rows.create_df(spark, "geo_codes", rows.GEO_CODES))
        )
    assert_same_rows(
        check_raw_stores(warehouse).collect(),
        [("statistics", "national", "7", 0, 1, "damaged")],
    )


def test_duplicate_json_keys_keep_last_value_in_new_session(spark):
    dimensions = {"d": {"y": "Y", "x": "X"}}
    relabelled = {"d": {"y": "last", "x": "X"}}

    def dump_with_duplicate_key(document, member):
        return json.dumps(document).replace(
            member.split(":")[0], f"{member}, {member.split(':')[0]}", 1
        )

    cube_json = dump_with_duplicate_key(
        dataset(dimensions, index=None), '"dimension": {}'
    ).replace('"X"}', '"X", "y": "last"}')
    responses = [
        rows.response(1, "json-stat2", cube_json),
        rows.response(
            1,
            "json",
            dump_with_duplicate_key(table(dimensions, "01"), '"data": []'),
            build_metadata(relabelled),
        ),
    ]
    for reader in (jsonstat, pxweb):
        actual = reader.read_cells(
            rows.create_df(spark.newSession(), "stat_cubes", responses)
        ).collect()
        assert_same_rows(actual, build_expected_cells(1, relabelled, [0.0, 1.0]))


def test_large_sparse_cube_is_expanded_across_multiple_partitions(spark):
    dimensions = {name: {f"{name}{code}": "x" for code in range(50)} for name in "abc"}
    cube_df = rows.create_df(
        spark,
        "stat_cubes",
        [rows.response(1, "json-stat2", dataset(dimensions, value={"77777": 5}))],
    )
    cells_df = jsonstat.read_cells(cube_df).withColumn("task", spark_partition_id())
    totals_df = cells_df.agg(
        count_distinct("cell_index"),
        F.count("*"),
        F.sum("cell_value"),
        count_distinct("task"),
    )
    distinct_count, cell_count, value_sum, partition_count = totals_df.first()
    assert (distinct_count, cell_count, value_sum) == (
        50**3,
        50**3,
        5,
    ) and partition_count > 1


@pytest.mark.parametrize(
    "read_cells", [statistics.jsonstat_cells, statistics.pxweb_cells]
)
def test_landing_cell_counts_match_reader_output(spark, sample_dir, read_cells):
    reader_counts = collect_by_key(
        read_cells(spark, sample_dir).groupBy("cube_id").count(), "cube_id", "count"
    )
    landing_counts = collect_by_key(
        statistics.land_statistics_responses(spark, sample_dir), "cube_id", "cell_count"
    )
    assert reader_counts and all(
        landing_counts[cube_id] in (count, None)
        for cube_id, count in reader_counts.items()
    )
