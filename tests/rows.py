"""Factories for test input rows. All contracts, firms and places are fictional."""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from worksledger.sources.tables import schema_of

RUN_ID = "20260122T020400Z"
NOON = datetime(2026, 1, 22, 12)

GEO_CODES = [
    {"geo_code": code, "area_name": name, "geo_level": level}
    for code, name, level in [
        ("01", " Region I (North Shore) ", "Reg"),
        ("04", "Region IV-A (KALDERUN)", "Reg "),
        ("05", "SOLVETRA Region", "\xa0Reg"),
        ("09", "Region IX (Twin Gulf)", "Reg"),
        ("10", "Region X (Twin Gulf)", "Reg"),
        ("13", "Capital District (CD)", "Reg"),
        ("14", "Empty Quarter", "Reg"),
        ("99", "Region I", "Vil"),
        ("98", "Head Office", None),
    ]
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(schema_of(table_name))
    unknown_columns = {key for row in rows for key in row} - set(schema.names)
    assert not unknown_columns, unknown_columns
    return pa.Table.from_pylist(rows, schema)


def create_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), schema_of(table_name)
    )


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_downloads(root: Path, files: list[dict]) -> None:
    """Write files in the downloader's directory layout and record each in its run's manifest."""
    for file in files:
        run_dir = root / f"source={file['source_name']}" / f"run_id={file['run_id']}"
        (run_dir / file["file_name"]).parent.mkdir(parents=True, exist_ok=True)
        (run_dir / file["file_name"]).write_bytes(file["content"].encode())
        entry = {
            "file": file["file_name"],
            "sha256": digest(file["content"]),
            "fetched_at_utc": "2026-01-22T12:00:00Z",
        }
        with open(run_dir / "manifest.jsonl", "a") as manifest:
            print(json.dumps(entry), file=manifest)


def published(contract_id, **changes) -> dict:
    """Build a published contract row that triggers no data quality codes."""
    return {
        "contract_id": contract_id,
        "contract_name": "Bridge repair",
        "status": "Completed",
        "budget": 4950000.0,
        "amount_paid": 0,
        "progress": 100.0,
        "region": "Region IV-A",
        "province": "First District Office",
        "infra_type": "Bridges",
        "infra_type_1": "Bridges",
        "verified": "true",
        "contractor": "ALPHA BUILDERS (108)",
        "winner_names": "ALPHA BUILDERS",
        "start_date": "2023-05-24",
        "expiry_date": "2023-11-20",
        "date_of_award": "2023-05-01T09:30:00.0000000",
        "infra_year": "2023",
        "abc": "4,950,000.00",
        "award_amount": "4781700",
        "bidders": [
            {"name": "ALPHA BUILDERS", "registration_id": "108", "is_winner": True}
        ],
        "run_id": RUN_ID,
        **changes,
    }


def staged(contract_id, **changes) -> dict:
    return {
        "contract_id": contract_id,
        "contract_name": "Bridge repair",
        "category": "Bridges",
        "status": "Completed",
        "region": "Region IV-A",
        "implementing_office": "First District Office",
        "infra_year": 2023,
        "budget_php": Decimal("4950000.00"),
        "abc_php": Decimal("4950000.00"),
        "award_amount_php": Decimal("4781700.00"),
        "progress_pct": Decimal(100),
        "start_date": date(2023, 5, 24),
        "expiry_date": date(2023, 11, 20),
        "contractor_count": 1,
        "is_joint_venture": False,
        "source_name": "returns",
        "source_revision": "rev-1",
        "raw_run_id": RUN_ID,
        **changes,
    }


def member(contract_id, position, firm_id, **changes) -> dict:
    return {
        "contract_id": contract_id,
        "member_position": position,
        "contractor_name": f"FIRM {firm_id}",
        "contractor_source_id": firm_id,
        "has_revoked_marker": False,
        "name_truncated": False,
        **changes,
    }


def offered(contract_id, version="v1", **changes) -> dict:
    """Build an incoming batch row whose record hash is derived from the given contract version."""
    return {
        "contract_id": contract_id,
        "project_cost": Decimal(1000),
        "physical_accomplishment": Decimal(50),
        "start_date": date(2023, 5, 24),
        "infra_year": 2023,
        "is_delayed": False,
        "status_name": "On-Going",
        "record_hash": digest(version),
        **changes,
    }


def loaded(contract_id, version="v1", **changes) -> dict:
    return {
        **offered(contract_id, version),
        "load_run_id": "earlier",
        "loaded_at_utc": NOON,
        **changes,
    }


def attempt(load_id, year, month, status) -> dict:
    return {
        "load_id": load_id,
        "load_run_id": "earlier",
        "curated_run_id": RUN_ID,
        "partition_path": f"start_year={year}"
        + (f"/start_month={month}" if month else ""),
        "load_year": year,
        "load_month": month,
        **dict.fromkeys(
            ("rows_read", "records_inserted", "records_updated", "records_quarantined"),
            0,
        ),
        "status": status,
        "started_at_utc": NOON,
        "finished_at_utc": NOON,
    }


def event(change_id, contract_id, minute=0, **changes) -> dict:
    event_time = NOON + timedelta(minutes=minute)
    return {
        **offered(contract_id, f"change {change_id}"),
        "change_id": change_id,
        "shard_id": 0,
        "shard_offset": change_id,
        "changed_at_utc": event_time,
        "logged_at_utc": event_time,
        "is_deleted": False,
        **changes,
    }


def make_landed_file(file_name, content, source="portal", run="r1") -> dict:
    return {
        "source_name": source,
        "run_id": run,
        "file_name": file_name,
        "content": content,
    }


def page(page_number, body, source="portal", run="r1") -> dict:
    """Build a landed file for a listing page. A non-string body is serialized as JSON."""
    return make_landed_file(
        f"projects/page_{page_number:05d}.json",
        body if isinstance(body, str) else json.dumps(body),
        source,
        run,
    )


def listed(contract_id, **changes) -> dict:
    return {
        "contractId": contract_id,
        "status": "Completed",
        "budget": 1.5,
        "progress": 100,
        "region": "I",
        **changes,
    }


def manifest_line(file: dict, **changes) -> dict:
    return {
        **{name: file[name] for name in ("source_name", "run_id", "file_name")},
        "url": "https://portal.example.test/",
        "size_bytes": len(file["content"].encode()),
        "sha256": digest(file["content"]),
        "fetched_at_utc": NOON,
        **changes,
    }


def make_census_cell(
    geo_code, geo_label, figure, run="c9", measure="Total Population"
) -> dict:
    return {
        "run_id": run,
        "geo_code": geo_code,
        "geo_label": geo_label,
        "measure_name": measure,
        "figure": figure,
    }


def response(
    cube_id, response_format, body, metadata=None, query=None, **changes
) -> dict:
    """Build a statistics API response row. Payloads other than strings and None are serialized as JSON."""
    payloads = [
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
        for payload in (body, metadata, query)
    ]
    return {
        "cube_id": cube_id,
        "source_name": "census",
        "fetched_at_utc": NOON,
        "response_format": response_format,
        **dict(zip(("response_body", "table_metadata", "request_query"), payloads)),
        "expected_sha256": digest(payloads[0]),
        **changes,
    }
