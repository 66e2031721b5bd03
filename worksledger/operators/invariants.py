"""Validate the internal consistency of a curated table by recomputing its derived columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from worksledger.functions.contracts import is_progress_out_of_range
from worksledger.functions.numeric import differs
from worksledger.operators.curation import business_hash, derived_metrics
from worksledger.operators.joins import combine_summaries


def _hash_is_stale(curated_df: DataFrame) -> Column:
    return ~col("record_hash").eqNullSafe(business_hash(curated_df))


def find_hash_mismatches(curated_df: DataFrame) -> DataFrame:
    """Return rows whose business values no longer match their record hash."""
    return curated_df.filter(_hash_is_stale(curated_df))


def violation_counts(
    curated_df: DataFrame, observe: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return one row with ``rows_checked`` and the violation count for each invariant.

    ``observe`` is applied to the single full-width scan of the table.
    """
    expected = derived_metrics(curated_df.schema["abc_php"].dataType)
    savings_mismatch = differs(col("award_savings_php"), expected["award_savings_php"])
    pct_mismatch = differs(col("award_to_abc_pct"), col("expected_pct"))
    violations = {
        "progress_range": is_progress_out_of_range(col("physical_accomplishment")),
        "record_hash": _hash_is_stale(curated_df),
        "award_savings": savings_mismatch,
        "award_pct": pct_mismatch,
        "award_metrics": savings_mismatch | pct_mismatch,
        "delay_rule": ~col("is_delayed").eqNullSafe(expected["is_delayed"]),
        "region_flag": ~col("region_matched").eqNullSafe(
            col("region_code").isNotNull()
        ),
    }
    recomputed_df = observe(curated_df).withColumn(
        "expected_pct", expected["award_to_abc_pct"]
    )
    flags_df = recomputed_df.select(
        *(condition.alias(name) for name, condition in violations.items())
    )
    counts_df = flags_df.agg(
        count("*").alias("rows_checked"),
        *(count_if(name).alias(name) for name in violations),
    )
    invalid_ids_df = (
        curated_df.groupBy("contract_id")
        .count()
        .filter(col("contract_id").isNull() | (col("count") > 1))
    )
    return combine_summaries(
        invalid_ids_df.agg(zeroifnull(F.sum("count")).alias("unique_ids")), counts_df
    )


def check_invariants(curated_df: DataFrame) -> DataFrame:
    """Return one row per invariant with the rows checked, the violation count and a 'PASS' or 'FAIL' status."""
    counts_df = violation_counts(curated_df).drop("award_metrics")
    status = when(col("violations") == 0, "PASS").otherwise("FAIL")
    return counts_df.unpivot("rows_checked", None, "check_name", "violations").select(
        "check_name", "rows_checked", "violations", status.alias("status")
    )
