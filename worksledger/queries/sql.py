"""Build the DuckDB reference SQL, stored alongside the queries, that defines their results independently of Spark.

A file whose first line is ``-- uses: a, b`` can select from ``a.sql`` and ``b.sql``, which are included
as CTEs. The ``$white_space`` placeholder expands to a string literal of all whitespace characters.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

from worksledger.functions.text import WHITESPACE

QUERIES_FOLDER = Path(__file__).parent


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Return the path of every SQL file, keyed by query name (the file stem)."""
    return {
        path.stem: path
        for folder in (QUERIES_FOLDER, *extra_folders)
        for path in folder.rglob("*.sql")
    }


def build_duckdb_sql(name: str, *extra_folders: Path) -> str:
    """Build one statement with its dependencies as CTEs. Input tables must be registered as views of the same name."""
    sql_files = find_sql_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.+)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(
            cte_name, Template(sql).safe_substitute(white_space=f"'{WHITESPACE}'")
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
