"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import json
import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb

from worksledger.queries.sql import build_duckdb_sql
from worksledger.sources.tables import SCHEMAS, table_path


def run_sql(
    query_name: str, data_dir: str, *sql_dirs: Path
) -> tuple[list[str], list[tuple]]:
    """Run the named SQL file in DuckDB against the tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        result = connection.sql(build_duckdb_sql(query_name, *sql_dirs))
        return result.columns, result.fetchall()


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_float_key = repr(
            [None if isinstance(value, float) else value for value in row]
        )
        return non_float_key, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other


def assert_same_rows(actual, expected) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, query_name: str, data_dir: str, *sql_dirs: Path) -> None:
    columns, expected = run_sql(query_name, data_dir, *sql_dirs)
    assert (
        result.columns == columns
    ), f"got columns {result.columns}, expected {columns}"
    assert_same_rows(result.collect(), expected)


def collect_by_key(result, key_col: str, *value_cols: str) -> dict:
    """Collect a DataFrame into a dict mapping a unique key to one value, or to a tuple for multiple columns."""
    rows = result.select(key_col, *value_cols).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key_col} repeats"
    return {row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows}


def physical_plan(result) -> str:
    with redirect_stdout(StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def read_metrics(output_dir: Path) -> dict[str, list[dict]]:
    """Read the published JSONL metrics records, grouped by section."""
    sections = {}
    for file in output_dir.glob("metrics.jsonl/part-*"):
        for record in map(json.loads, file.read_bytes().splitlines()):
            sections.setdefault(record.pop("section"), []).append(record)
    return sections


def corrupt_table(table) -> None:
    """Overwrite a stored table's Parquet files with invalid bytes."""
    for directory in table.paths:
        for file in Path(directory).glob("*.parquet"):
            file.write_bytes(b"made-up damage, not Parquet")
