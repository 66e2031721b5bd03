"""Check that jobs that write data handle empty input tables."""

import pytest

from tests import rows
from worksledger.queries.catalog import discover_queries
from worksledger.sources.tables import SCHEMAS

WRITE_QUERIES = """
    land_onto_existing_store land_listing_pages validate_raw_sources population_from_responses publish_data_product
    curate_contracts load_full_upsert retry_failed_slices daily_refresh_full backfill_releases stream_change_upsert
    stream_feed_health
    """.split()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        rows.write_table(directory, name, rows.GEO_CODES if name == "geo_codes" else [])
    return str(directory)


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_empty_input_produces_empty_output(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []
