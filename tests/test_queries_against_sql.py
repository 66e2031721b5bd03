"""Test that every query with reference SQL matches the DuckDB result on sample and edge-case tables."""

import pytest

from tests.compare import assert_matches_sql
from worksledger.queries.catalog import discover_queries
from worksledger.queries.sql import find_sql_files

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in find_sql_files()])
def test_query_returns_what_its_sql_states(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)
