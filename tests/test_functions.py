"""Tests for column functions on hand-picked values. Firm names and malformed strings are synthetic."""

import json
import sys
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import inf, nan
from random import Random

import pytest
from pyspark.sql.functions import col, lit, sequence, sort_array, struct, transform

from tests.rows import digest
from worksledger.functions import (
    contractors,
    documents,
    hashing,
    nested,
    numeric,
    parsing,
    regions,
    text,
)


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame(
            list(enumerate(values)), f"position int, value {data_type}"
        )
        results = dict(df.select("position", function(col("value"))).collect())
        return [results[position] for position in range(len(results))]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_outputs(function, expected, data_type="string"):
        assert dict(zip(expected, apply(function, expected, data_type))) == expected

    return assert_outputs


def test_whitespace_constant_matches_unicode_whitespace():
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITESPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_clean_text_trims_only_leading_and_trailing_whitespace(check):
    padded = f"{text.WHITESPACE}a \n b{text.WHITESPACE}"
    check(
        text.clean_text,
        {padded: "a \n b", text.WHITESPACE: None, "": None, None: None, "NULL": "NULL"},
    )


def test_parse_number(check):
    valid = {
        "4,950,000.00": 4950000.0,
        "-5": -5.0,
        "+7.": 7.0,
        ".5": 0.5,
        "1E-2": 0.01,
        "1e-999": 0.0,
    }
    check(
        parsing.parse_number,
        valid
        | dict.fromkeys(
            ["N/A", "12d", "NaN", "inf", "1e999", "-", ",", "71 500", "1\n"]
        ),
    )


def test_parse_integer_is_exact_to_64_bits(check):
    valid = {
        "2022": 2022,
        "2,022.0": 2022,
        "2.022e3": 2022,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "2022.5",
        "0.5",
        str(2**63),
        "1e30",
        "1e999999999",
        "9007199254740993.5",
        "x",
    ]
    check(parsing.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_boolean(check):
    valid = {"TRUE": True, "t": True, "Yes": True, "0": False, "No": False}
    check(parsing.parse_boolean, valid | dict.fromkeys(["Y", "1.0"]))


def test_parse_datetime(check):
    valid = {
        "20220224": datetime(2022, 2, 24),
        "2022-02-24 10:20:30.9999999": datetime(2022, 2, 24, 10, 20, 30, 999999),
        "2022-02-24T01:00+08:00": datetime(2022, 2, 23, 17),
        "2022-02-24T23:45:00-00:30": datetime(2022, 2, 25, 0, 15),
        "2023-03-12T02:30Z": datetime(2023, 3, 12, 2, 30),
        "12/09/2025 12:00:00 AM": datetime(2025, 12, 9),
        "12/09/2025 12:00:01 pm": datetime(2025, 12, 9, 12, 0, 1),
        "12/09/2025 01:12:00 PM": datetime(2025, 12, 9, 13, 12),
    }
    invalid = [
        "2022",
        "2022-02-30",
        "2022-0224",
        "0000-01-01",
        "2022-02-24Z",
        "31/02/2022",
        "02/24/2022 00:00:00 AM",
    ]
    check(parsing.parse_datetime, valid | dict.fromkeys(invalid))


def test_parses_and_deduplicates_contractor_field(apply):
    field = "B CO (FORMERLY: DSB CO ([REVOKED] 16) / A (NORTH) (FOR. OLD) (2) /  / A (NORTH) (FOR. OLD) (2) / a-1"

    def parse_members(value):
        return contractors.distinct_firms(contractors.split_contractors(value))

    def extract_details(firm):
        name = firm["display_name"]
        extractors = (
            contractors.current_name,
            contractors.former_name,
            contractors.is_truncated,
        )
        return struct(
            *(extract(name) for extract in extractors),
            firm["contractor_source_id"],
            firm["has_revoked_marker"],
        )

    assert apply(
        lambda value: transform(parse_members(value), extract_details), [field]
    ) == [
        [
            ("B CO", "DSB CO", True, 16, True),
            ("A (NORTH)", "OLD", False, 2, False),
            ("a-1", None, False, None, False),
        ]
    ]
    assert apply(
        lambda value: contractors.format_winner_names(parse_members(value)), [field]
    ) == ["a-1, A (NORTH) (FOR. OLD), B CO (FORMERLY: DSB CO"]


def test_tally_returns_first_index_and_count_per_key(apply):
    key_lists = [
        [],
        [None],
        ["b", None, "a", "b", "", "b"],
        [str(Random(seed).randrange(50)) for seed in range(500)],
    ]
    expected = [
        [
            (key, (keys.index(key), keys.count(key)))
            for key in sorted(set(keys) - {None})
        ]
        for keys in key_lists
    ]
    assert apply(nested.tally, [*key_lists, None], "array<string>") == [*expected, None]


def test_deduplicating_long_contractor_field_keeps_first_occurrences(apply):
    contractor_ids = Random(1).choices(range(30_000), k=60_000)

    def extract_contractor_ids(value):
        return nested.let(
            contractors.split_contractors(value), contractors.distinct_firms
        )["contractor_source_id"]

    assert apply(
        extract_contractor_ids, [" / ".join(f"FIRM ({n})" for n in contractor_ids)]
    ) == [list(dict.fromkeys(contractor_ids))]


def test_builds_region_join_keys(check):
    expected = {
        "Region\xa0 IV-A ( Kalderun)": ["KALDERUN", "REGION IV-A"],
        "Office of Region II": ["OFFICE OF REGION II", "REGION II"],
        "Region Ivy": ["REGION IVY"],
        "()": [],
    }
    check(
        lambda name: sort_array(regions.build_join_keys(regions.normalise_name(name))),
        expected,
    )


def test_nearest_integer(apply):
    assert apply(numeric.nearest_integer, [0.5, 1.5, -2.5, -(2.0**63)], "double") == [
        0,
        2,
        -2,
        -(2**63),
    ]
    assert (
        apply(numeric.nearest_integer, [2.0**63, nan, -inf, None], "double")
        == [None] * 4
    )


def test_ratios_are_rounded_half_even_from_the_exact_quotient(apply):
    rng = Random(1)
    cents = [
        (rng.randint(-(10**exponent), 10**exponent), rng.randint(1, 10**17))
        for exponent in range(1, 18)
    ]
    cents += [
        (rng.randint(-(10**17), 10**17), rng.randint(-99, 99) or 1) for _ in range(50)
    ]
    # Exact ties, and near-ties whose difference would be lost to the limited precision of decimal division.
    cents += [
        (odd * 10**11 + offset, 2 * 10**17)
        for odd in (-3, -1, 1, 3, 5, 999_999)
        for offset in (-1, 0, 1)
    ]
    cents += [
        (odd * 10**11, 2 * 10**17 + offset) for odd in (1, 3) for offset in (-1, 1)
    ]
    pairs = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cents
    ]

    def compute_percentage(pair):
        return numeric.rounded_ratio(pair["part"], pair["whole"], places=4, per=100)

    data_type = "struct<part: decimal(18,2), whole: decimal(18,2)>"
    assert apply(compute_percentage, pairs, data_type) == [
        round(Fraction(100 * numerator, denominator), 4)
        for numerator, denominator in cents
    ]
    assert apply(
        compute_percentage, [(Decimal(1), Decimal(0)), (None, Decimal(1))], data_type
    ) == [None, None]


def test_record_hash_serializes_each_type_canonically(spark):
    cases = {
        "string": (" a ", " a "),
        "bigint": (None, ""),
        "decimal(7,2)": (Decimal(100), "100.0"),
        "decimal(9,6)": (Decimal("-0.5"), "-0.5"),
        "decimal(9,0)": (Decimal(10), "10.0"),
        "double": (49500000.25, "49500000.25"),
        "boolean": (True, "true"),
        "date": (date(2026, 1, 22), "2026-01-22"),
        "timestamp_ntz": (
            datetime(2023, 3, 12, 2, 30, 0, 500),
            "2023-03-12T02:30:00.000500",
        ),
    }
    schema = ", ".join(
        f"c{position} {data_type}" for position, data_type in enumerate(cases)
    )
    df = spark.createDataFrame([[value for value, _ in cases.values()]], schema)
    columns = tuple((field.name, field.dataType) for field in df.schema)
    actual_hash = df.select(hashing.record_hash(columns)).first()[0]
    assert actual_hash == digest(
        "\x1f".join(serialized for _, serialized in cases.values())
    )


def test_parse_json_document_requires_exactly_one_value(check):
    valid = {' {"a": 1}\n': True, "[]": True, "null": True}
    invalid = dict.fromkeys(
        ['{"a": 1} x', '{"a": 1}{}', "1,2", '{"a": 1}]', '{"a":', "", None], False
    )
    invalid |= dict.fromkeys(
        ['{},"end of text"', "{},0]", '{},"end of text"] x'], False
    )
    check(
        lambda value: documents.parse_json_document(value).isNotNull(), valid | invalid
    )


def test_json_accessors_do_not_coerce_types(check):
    accessors = (
        documents.as_string,
        documents.as_integer,
        documents.as_number,
        documents.json_type,
    )
    expected = {
        '"7"': ("7", None, None, "string"),
        "7": (None, 7, 7.0, "number"),
        "7.0": (None, None, 7.0, "number"),
        "true": (None, None, None, "boolean"),
        json.dumps({"a": [1.5]}): (None, None, None, "object"),
    }
    check(
        lambda value: struct(
            *(accessor(documents.parse_json_document(value)) for accessor in accessors)
        ),
        expected,
    )


def test_binary_search_matches_dict_lookup(apply):
    key_lists = [
        Random(size).choices(range(40), k=size)
        for size in (0, 1, 2, 3, 7, 8, 9, 64, 100)
    ]

    def look_up_all(keys):
        index = nested.build_sorted_index(
            keys, transform(keys, lambda _, position: position)
        )
        return transform(
            sequence(lit(-1), lit(40)), lambda key: nested.look_up(index, key)
        )

    position_maps = [
        {key: position for position, key in enumerate(keys)} for keys in key_lists
    ]
    expected = [
        [position_map.get(key) for key in range(-1, 41)]
        for position_map in position_maps
    ]
    assert apply(look_up_all, key_lists, "array<int>") == expected
