"""Ingest listing pages as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from worksledger.functions.documents import (
    allow_duplicate_json_keys,
    parse_json_document,
)
from worksledger.operators.listings import merge_latest_records, get_latest_records
from worksledger.session import run_in_parallel
from worksledger.sources.keyed import KeyedTable
from worksledger.sources.layers import Draft, Report
from worksledger.sources.listings import filter_page_files, read_pages, read_records
from worksledger.sources.scratch import materialize

LISTED_CONTRACTS = KeyedTable("contracts", ("contract_id",))


def invalid_pages(files: DataFrame) -> DataFrame:
    """Return the pages whose content is not valid JSON."""
    allow_duplicate_json_keys(files.sparkSession)
    return filter_page_files(files).filter(parse_json_document(col("content")).isNull())


def ingest_pages(draft: Draft, files: DataFrame) -> Report:
    """Upsert each contract's latest record into 'contracts' and append malformed pages to 'invalid_pages'.

    Records are ordered by run and listing position rather than arrival time, so a late record from
    an older run only increments the contract's occurrence count.
    """

    def upsert_contracts() -> int:
        incoming_df = materialize(get_latest_records(read_records(read_pages(files))))
        merged_df = merge_latest_records(
            incoming_df.unionByName(LISTED_CONTRACTS.rows_for(draft.base, incoming_df))
        )
        return LISTED_CONTRACTS.upsert(draft, merged_df, incoming_df.count())

    contract_count, quarantined = run_in_parallel(
        files.sparkSession,
        upsert_contracts,
        lambda: draft.append("invalid_pages", invalid_pages(files)),
    )
    return {"contracts_seen": contract_count, "invalid_pages": quarantined.rows}
