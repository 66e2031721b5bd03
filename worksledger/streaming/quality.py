"""Incremental quarantine counts for releases whose rows are still arriving.

A duplicate contract ID also quarantines the first occurrence, which an earlier batch may have
counted as usable. Counts are therefore stored per ID, and each batch updates its release's totals
by adding the affected IDs' new contributions and subtracting their previous ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from worksledger import register
from worksledger.operators.fields import FieldParser, raw
from worksledger.operators.rules import codes_in_order
from worksledger.session import run_in_parallel
from worksledger.sources.keyed import KeyedTable
from worksledger.sources.layers import Draft, Report
from worksledger.sources.scratch import materialize

ID_COUNTS = KeyedTable("id_tallies", ("run_id", "contract_id"))
# Cleaned IDs are never empty, so the empty string is a safe sentinel key for rows without an ID.
MISSING_ID = ""


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def _count_by_contract(rows: DataFrame) -> DataFrame:
    parser = FieldParser.of(rows, register.FIELDS)
    return (
        parser.apply(rows)
        .groupBy(
            raw("run_id").alias("run_id"),
            coalesce("contract_id", lit(MISSING_ID)).alias("contract_id"),
        )
        .agg(
            count("*").alias("copies"),
            count(codes_in_order(parser.errors)).alias("unparseable"),
        )
    )


def _compute_metric_deltas(id_counts_df: DataFrame, sign: int) -> DataFrame:
    copies = col("copies")
    unparseable = col("unparseable")
    has_id = col("contract_id") != MISSING_ID
    quarantined = when(has_id & (copies == 1), unparseable).otherwise(copies)
    metrics = {
        "rows_in": copies,
        "missing_id_rows": when(has_id, 0).otherwise(copies),
        "duplicate_id_rows": when(has_id & (copies > 1), copies).otherwise(0),
        "unparseable_rows": unparseable,
        "rows_quarantined": quarantined,
        "rows_usable": copies - quarantined,
    }
    return id_counts_df.select(
        "run_id", *((metric * sign).alias(name) for name, metric in metrics.items())
    )


def count_release_rows(draft: Draft, rows: DataFrame) -> Report:
    """Update the 'counts' table (one row per release) from newly published rows."""
    batch_counts_df = materialize(_count_by_contract(rows))
    previous_counts_df = materialize(ID_COUNTS.rows_for(draft.base, batch_counts_df))
    updated_counts_df = _sum_by_keys(
        batch_counts_df.unionByName(previous_counts_df), *ID_COUNTS.keys
    )
    deltas_df = _compute_metric_deltas(updated_counts_df, 1).union(
        _compute_metric_deltas(previous_counts_df, -1)
    )
    totals_df = _sum_by_keys(
        draft.base.read_or_empty("counts", like=deltas_df).unionByName(deltas_df),
        "run_id",
    )
    upserted_count, _ = run_in_parallel(
        rows.sparkSession,
        lambda: ID_COUNTS.upsert(draft, updated_counts_df, batch_counts_df.count()),
        lambda: draft.write("counts", totals_df),
    )
    return {"ids_seen": upserted_count}
