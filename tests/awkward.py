"""Generators for small input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path
from random import Random

from tests import rows

BLANK_STRINGS = [None, "", " ", "\t\n", "\xa0", "\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"]
TEXTS = [
    *BLANK_STRINGS,
    *[
        "NULL",
        "\\N",
        '""',
        '"',
        "a,b",
        'say "so"',
        "back\\slash\\",
        "#hash",
        "\xf1\N{ROCKET}",
    ],
    *[
        "one\ntwo",
        "one\r\ntwo",
        "lone\rreturn",
        " padded\x85",
        "\N{ZERO WIDTH SPACE}",
        "long " * 2000,
    ],
]
NUMBER_STRINGS = [
    *BLANK_STRINGS,
    *[
        "0",
        "-0",
        "-5",
        "+7.",
        ".5",
        "1e3",
        "1E-2",
        " 1,2,3 ",
        "2,022",
        "2022.0",
        "2.022e3",
        "2022.5",
        "1e30",
    ],
    *[
        "1e999",
        "N/A",
        "12d",
        "NaN",
        "Infinity",
        "-",
        ".",
        ",",
        "71 500",
        "0x10",
        "1_0",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ],
]
TIMESTAMP_STRINGS = [
    *BLANK_STRINGS,
    *[
        "20230507",
        "2024-02-29",
        " 2023-05-01T10:20\n",
        "2023-05-01 10:20:30.9999999",
        "20230501T10:20:30.5Z",
    ],
    *[
        "2023-05-01T01:00+08:00",
        "2023-05-31T23:30:00-05:30",
        "2023-03-12T02:30:00",
        "2026-01-22",
        "2026-01-21",
    ],
    *[
        "05/09/2023 12:00:00 AM",
        "05/09/2023 12:59:59 pm",
        "03/12/2023 02:30:00 Am",
        "05/09/2023 11:00:00 PM",
    ],
    *[
        "1900-01-01",
        "1900-01-02T05:00+08:00",
        "1900-01-01T01:00+08:00",
        "01/01/1900 03:00:00 PM",
    ],
    *[
        "2023-02-29",
        "2023-13-01",
        "2023-5-1",
        "2023",
        "2023-0501",
        "2023-05-01T24:00",
        "2023-05-01T10:20:60",
    ],
    *[
        "2023-05-01Z",
        "2023-05-01T10",
        "2023-05-01T10:20.5",
        "31/02/2022",
        "13/01/2023 01:00:00 AM",
    ],
    *["05/09/2023 00:30:00 AM", "05/09/2023 13:00:00 PM", "soon"],
]
DOUBLES = [
    None,
    nan,
    -1.0,
    0.0,
    4.0,
    21.5,
    21.6,
    99.99,
    100.0,
    100.01,
    116.0,
    127.0,
    127.5,
]
STATUSES = [
    None,
    "",
    " On-Going ",
    "on-going",
    "For Procurement",
    "Terminated",
    "Not Yet Started",
    "Missing",
]
REGIONS = [
    *[
        None,
        "",
        "Unknown",
        "region  i",
        "Region\xa0IV-A",
        "Region IV",
        "Region IV-B",
        " region iv-b",
        "Twin Gulf",
    ],
    *[
        "Region X (Twin Gulf)",
        "Region IX",
        "CD",
        "Head Office",
        "North Shore (CD)",
        "Old Region I office",
        "()",
    ],
]
CONTRACTORS = [
    *[
        "ALPHA BUILDERS (108)",
        "ALPHA BUILDERS ([REVOKED] 108)",
        "ALPHA BUILDERS (109)",
        "ALPHA BUILDERS",
        "(7)",
    ],
    *[
        "a.l.p.h.a builders ( 5)",
        "BETA (FORMERLY: GAMMA CO) (12)",
        "BETA( for. DELTA (NORTH)) ([REVOKED]13)",
    ],
    *[
        "BETA (previously:EPSI (14)",
        "(FORMERLY ZETA) (15)",
        "ETA (FORMERLY:) (16)",
        "THETA (FORT) (17) LTD",
        " ",
    ],
    *["DESIGN/BUILD \xd1U (18)"],
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "-5",
            "0.01",
            "0.05",
            "1",
            "100",
            "20000",
            "800000",
            "999999999999999.99",
        ],
    ),
]
PROGRESS_VALUES = [
    None,
    *map(Decimal, ["-0.01", "0", "50.5", "99.99", "100", "100.01"]),
]
START_DATES = [
    None,
    date(2023, 5, 1),
    date(2023, 5, 31),
    date(2023, 6, 1),
    date(2022, 5, 9),
]
RELEASES = ["20250717T000000Z", "20251020T000000Z", rows.RUN_ID]


def _random_overrides(rng: Random, pools: dict[str, list], probability: float) -> dict:
    """Pick random override values, including each column with the given probability."""
    return {
        column: rng.choice(pool)
        for column, pool in pools.items()
        if rng.random() < probability
    }


def releases(rng: Random) -> list[dict]:
    bidder = {"name": " \xd1U\t", "registration_id": "", "is_winner": None}
    components = [
        {"component_id": component_id, "work_type": "Deck", "description": 'a "b"'}
        for component_id in ("A", "B", None, "A")
    ]
    coordinates = [
        {"component_id": component_id, "latitude": latitude, "longitude": 120.5}
        for component_id, latitude in [
            ("A", nan),
            ("A", 10.25),
            (None, 1.0),
            ("A", 11.0),
            ("B", inf),
            ("C", None),
        ]
    ]
    lenient_pools = {
        "status": STATUSES + ["On-Going"] * 8,
        "region": REGIONS,
        "verified": [*BLANK_STRINGS, "YES", " f ", "0", "Y", "1.0"],
        "winner_names": [
            *BLANK_STRINGS,
            "ALPHA BUILDERS, ALPHA BUILDERS",
            "alpha builders",
        ],
        "contractor": [
            *BLANK_STRINGS,
            *(
                " / ".join(rng.choices(CONTRACTORS, k=rng.randint(1, 5)))
                for _ in range(80)
            ),
        ],
        "amount_paid": [None, -1, 5],
        "bidders": [None, [], [None, bidder, bidder]],
        "components": [[], components, [None, *components]],
        "coordinates": [[], coordinates, [None, *coordinates]],
        **dict.fromkeys(("description", "contract_name", "province"), TEXTS),
        **dict.fromkeys(
            ("infra_type", "infra_type_1"),
            [*BLANK_STRINGS, "bridges", " Bridges", "7", "7.0", "0,7", "NaN"],
        ),
        **dict.fromkeys(
            (
                "budget",
                "progress",
                "latitude",
                "latitude_1",
                "longitude",
                "longitude_1",
            ),
            DOUBLES,
        ),
    }
    parsing_pools = {
        **dict.fromkeys(("abc", "award_amount", "infra_year"), NUMBER_STRINGS),
        **dict.fromkeys(
            (
                "start_date",
                "completion_date",
                "contract_effectivity_date",
                "expiry_date",
            ),
            TIMESTAMP_STRINGS,
        ),
        **dict.fromkeys(("advertisement_date", "latest_image_date"), TIMESTAMP_STRINGS),
    }
    ids = [
        *BLANK_STRINGS,
        " 22AB0001",
        "22ab0002",
        *(f"22AB{i:04d}" for i in range(90)),
    ]
    records = [
        rows.published(
            contract_id,
            run_id=run_id,
            **_random_overrides(rng, lenient_pools, 0.6),
            **_random_overrides(rng, parsing_pools, 0.1),
        )
        for run_id in RELEASES
        for contract_id in rng.sample(ids, 85)
    ]
    records += [
        rows.published(f"N{i}", abc=text) for i, text in enumerate(NUMBER_STRINGS)
    ]
    records += [
        rows.published(f"Y{i}", infra_year=text)
        for i, text in enumerate(NUMBER_STRINGS)
    ]
    records += [
        rows.published(f"M{i}", date_of_award=text)
        for i, text in enumerate(TIMESTAMP_STRINGS)
    ]
    return records + rng.sample(records, 10) + [rows.published("22ZZ0000")] * 150


def staged_contracts(rng: Random) -> list[dict]:
    pools = {
        "status": STATUSES + ["On-Going"] * 40,
        "region": REGIONS + ["Region I"] * 12,
        "category": [None, "Unknown", *"abcdefghijkl"],
        "infra_year": [None, 2020, 2023, 2024, 2026],
        "progress_pct": PROGRESS_VALUES,
        "start_date": START_DATES,
        "expiry_date": [None, date(2026, 1, 21), date(2026, 1, 22)],
        "date_of_award": [
            datetime(2023, 3, 12, 2, 30),
            datetime(2023, 11, 5, 1, 30, 0, 500),
            datetime(1999, 1, 1),
        ],
        "latitude": [Decimal(text) for text in ("0", "-0.5", "10.000001", "120")],
        "is_joint_venture": [True, False],
        "bidder_count": [0, 1, 7],
        "warning_codes": ["", "|", "W_B|W_A||W_B", "W_REGION_NOT_IN_PSGC"],
        **dict.fromkeys(
            ("description", "implementing_office", "source_revision"), TEXTS
        ),
        **dict.fromkeys(("budget_php", "abc_php", "award_amount_php"), AMOUNTS),
    }
    ids = ["", " S1", "s1", "#S", *(f"S{i}" for i in range(400))]
    return [
        rows.staged(contract_id, **_random_overrides(rng, pools, 0.8))
        for contract_id in ids
    ]


def staged_members(rng: Random) -> list[dict]:
    names = ["...", "Firm 1", "FIRM-1", *(f"Name {i}" for i in range(200))]
    pools = {
        "contractor_name": names,
        "former_name": [" ", *names],
        "contractor_source_id": [None],
        "name_truncated": [True],
        "has_revoked_marker": [True],
    }
    firms_by_contract = {
        f"S{i}": rng.choices(range(500), k=rng.randint(1, 3)) for i in range(5, 120)
    }
    firms_by_contract |= {
        "S0": range(300, 420),
        "S2": range(400, 440),
        "S3": range(430, 450),
        "S1 ": [1, 1],
    }
    firms_by_contract |= {
        f"chain {edge}": [1000 + edge * 7 % 41, 1000 + (edge + 1) * 7 % 41]
        for edge in range(40)
    }
    return [
        rows.member(contract_id, position, firm, **_random_overrides(rng, pools, 0.2))
        for contract_id, firms in firms_by_contract.items()
        for position, firm in enumerate(firms, start=1)
    ]


def _random_load_overrides(rng: Random) -> dict:
    valid_hash = rows.digest("v1")
    pools = {
        "project_cost": AMOUNTS,
        "physical_accomplishment": PROGRESS_VALUES,
        "status_name": [*BLANK_STRINGS, " Paused"],
        "record_hash": [
            None,
            valid_hash.upper(),
            valid_hash + "\n",
            valid_hash[1:],
            " " + valid_hash,
        ],
    }
    return {
        "start_date": rng.choice(START_DATES),
        **_random_overrides(rng, pools, 0.12),
    }


def load_batch(rng: Random) -> list[dict]:
    ids = [
        *BLANK_STRINGS,
        None,
        " L1",
        "l1",
        "L200\t",
        *(f"L{rng.randrange(120)}" for _ in range(150)),
    ]
    records = [
        rows.offered(
            contract_id, rng.choice(["v1", "v2"]), **_random_load_overrides(rng)
        )
        for contract_id in ids
    ]
    return records + [rows.offered("L999")] * 80


def contract_changes(rng: Random) -> list[dict]:
    ids = [*BLANK_STRINGS, " L1", *(f"L{i}" for i in range(40, 100)), *["L1"] * 30]
    events = []
    for i in range(300):
        # Daylight saving time starts on this date in the session time zone, skipping an hour.
        logged_at = datetime(2026, 3, 8, 1) + timedelta(minutes=20 * rng.randrange(9))
        lag = timedelta(seconds=rng.choice([-5, 0, 3600, 3600.000001, 90000.5]))
        cdc_metadata = {
            "shard_id": i % 3,
            "shard_offset": rng.choice(
                [rng.randrange(-20, 150), rng.randrange(-(2**60), 2**60), 2**22]
            ),
            "logged_at_utc": logged_at,
            "changed_at_utc": logged_at - lag,
            "is_deleted": rng.random() < 0.2,
            "is_delayed": rng.choice([None, *[True, False] * 5]),
        }
        events.append(
            rows.event(
                i - 100, rng.choice(ids), **cdc_metadata, **_random_load_overrides(rng)
            )
        )
    return events + rng.choices(events, k=60) + events[:1] * 100


def _random_page_body(rng: Random) -> object:
    pools = {
        "contractId": [None, 7, " ", " 22AB0001\t", "{}"],
        "status": [None, 3, " Completed ", "[]"],
        "budget": [None, "12", True, 4950000.004, 4950000.01, 4950000, 1e21, [1]],
        "Status": ["Completed"],
        "extra": [None, {"a": 1}],
    }
    records = [
        rows.listed(
            f"22AB{rng.randrange(120):04d}", **_random_overrides(rng, pools, 0.2)
        )
        for _ in range(rng.randint(1, 3))
    ]
    if rng.random() < 0.2:
        del records[0]["region"]
    decoy = [rows.listed("DECOY")]
    total_pages = rng.choice([0, 1, 2, 3, 3, 4])
    total_count = rng.randint(1, 6)
    envelopes = [
        records,
        {
            "z": {"y": records, "lastPage": total_pages, "total": total_count},
            "a": decoy,
        },
        {
            "text": json.dumps(decoy),
            "mixed": [*decoy, 1],
            "lists": [decoy],
            "items": records,
            "totalPages": total_pages,
        },
        {
            "meta": {"totalPages": 9},
            "total_pages": total_pages,
            "totalPages": 2.0,
            "totalCount": "5",
            "data": records,
        },
        {
            "a": {
                "b": {
                    "c": {
                        "deep": {"lastPage": total_pages, "too_deep": decoy},
                        "d": records,
                    }
                }
            },
            "total_count": total_count,
        },
        {"data": [], "more": records, "totalPages": True, "total": total_count},
    ]
    payload = json.dumps(records)
    edge_case_bodies = [
        *[
            {"a": {"b": {"c": {"d": {"items": []}}}}},
            {"a": {"b": {"c": {"d": {"e": {"items": []}}}}}},
        ],
        *[
            {"records": []},
            {"other": [], "totalPages": 1},
            [],
            "",
            "null",
            "<html>busy</html>",
        ],
        *[payload[:-3], f"{payload} x", f"{payload},1", f"\n {payload}\n"],
    ]
    return rng.choice(envelopes if rng.random() < 0.75 else edge_case_bodies)


def landed_files(rng: Random) -> list[dict]:
    stats_responses = [
        {
            "data": {
                "byStatus": {
                    "Ongoing": 5,
                    "on going": 2,
                    "123": 1,
                    "Half": 1.5,
                    "Text": "3",
                    "Zero": 0,
                }
            }
        },
        {"data": {"byStatus": [4]}},
        {"data": {"byStatus": {"Completed": 40}}},
    ]
    files = []
    for source in ["Portal", "portal ", *(f"portal {i}" for i in range(25))]:
        for run_id in rng.sample(["r1", "r10", "r2", "R3"], rng.randint(1, 3)):
            page_numbers = [i for i in range(5) if rng.random() < 0.85]
            files += [
                rows.page(i, _random_page_body(rng), source, run_id)
                for i in page_numbers
            ]
            files.append(
                rows.make_landed_file(
                    "stats.json",
                    rng.choice([*map(json.dumps, stats_responses), "{torn"]),
                    source,
                    run_id,
                )
            )
    for run_id, contents in {
        "r1": "a\xf1",
        "r2": "\xf1a",
        "r3": "a\xf1",
        "r4": "aa",
    }.items():
        names = ["projects/page_1.json", "projects/page_00001.json\n"]
        files += [
            rows.make_landed_file(name, content, "copies", run_id)
            for name, content in zip(names, contents)
        ]
    return files


def landing_manifest(rng: Random, files: list[dict]) -> list[dict]:
    entries = [
        rows.manifest_line(rows.make_landed_file("gone.json", "gone", "Portal", "r0"))
    ]
    for file in files:
        valid_hash = rows.digest(file["content"])
        checksums = rng.choice(
            [
                [],
                [valid_hash, valid_hash],
                [valid_hash, "0" * 64],
                [f" {valid_hash.upper()}"],
                *[[valid_hash]] * 12,
            ]
        )
        entries += [rows.manifest_line(file, sha256=checksum) for checksum in checksums]
    return entries


def census_cells() -> list[dict]:
    return [
        rows.make_census_cell("01", " ..Region I (North Shore)", 2.5),
        rows.make_census_cell("04", ".. kalderun\xa0", 6400000.5),
        rows.make_census_cell("05", "Region IV-B", nan),
        rows.make_census_cell("09", "....Twin Gulf", 0.4),
        rows.make_census_cell("13", "..CD", 1e19),
        rows.make_census_cell("14", "...", 1000.0),
        rows.make_census_cell("99", "Village", 5.0, run="c1"),
        rows.make_census_cell("01", "Region I", 5.0, run="c2"),
        rows.make_census_cell("01", "Region I", None, run="c2", measure="Households"),
        rows.make_census_cell("01", "Region I", None, run="c3"),
        rows.make_census_cell("99", "North Shore", None, run="c3"),
    ]


def write_all(output_dir: Path, seed: int = 7) -> None:
    """Write every table except the statistics responses, each as a directory of two files in random row order."""
    rng = Random(seed)
    files = landed_files(rng)
    partitions = [
        (2023, 5),
        (2023, 6),
        (2023, None),
        (2022, 5),
        (2022, None),
        (1999, 1),
        (2023, 13),
    ]
    statuses = ["success"] * 7 + ["failed"] * 4 + ["FAILED", "failed", "failed"]
    tables = {
        "raw_contracts": releases(rng),
        "staged_contracts": staged_contracts(rng),
        "staged_members": staged_members(rng),
        "load_batch": load_batch(rng),
        "loaded_contracts": [
            rows.loaded(f"L{i}", project_cost=Decimal(i)) for i in range(70)
        ],
        "partition_loads": [
            rows.attempt(index, *partitions[index % 7], status)
            for index, status in enumerate(statuses)
        ],
        "contract_changes": contract_changes(rng),
        "landed_files": files,
        "landing_manifest": landing_manifest(rng, files),
        "geo_codes": list(rows.GEO_CODES),
        "census_cells": census_cells(),
    }
    for name, records in tables.items():
        rng.shuffle(records)
        rows.write_table(output_dir, name, records[::2])
        rows.write_table(output_dir, name, records[1::2])
