"""Transform staged contracts into the curated table used by analysts and downstream loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType

from worksledger.functions import contracts as business
from worksledger.functions.hashing import record_hash
from worksledger.functions.parsing import date_literal
from worksledger.functions.reuse import built_once
from worksledger.operators.joins import join_lookup, combine_summaries
from worksledger.operators.regions import match_labels, with_region
from worksledger.operators.rules import Rule, codes_in_order, merge_codes
from worksledger.settings import DEFAULTS, Settings

OUT_OF_RANGE = "Q_PROGRESS_OUT_OF_RANGE"
ORPHAN = "Q_ORPHAN_CONTRACT_ID"

# Mapping from staged to curated column names.
COLUMN_RENAMES = {
    "status": "status_name",
    "budget_php": "project_cost",
    "progress_pct": "physical_accomplishment",
}

# Columns included in the record hash, in hash order. Warnings and run IDs are excluded so that
# rebuilding a release does not cause a load to rewrite its rows.
BUSINESS_COLUMNS = tuple("""
    contract_id contract_name description category infra_type status_name procurement_status_code
    region region_code region_name region_matched implementing_office infra_year program_name
    source_of_funds funding_instrument project_cost abc_php award_amount_php award_savings_php
    award_to_abc_pct physical_accomplishment start_date completion_date contract_effectivity_date
    expiry_date date_of_award latitude longitude contractor_count is_joint_venture bidder_count
    is_delayed delay_as_of_date source_name source_revision
    """.split())
# Lineage columns passed through when present in the staged table.
LINEAGE_COLUMNS = ("raw_run_id", "ingested_at_utc", "staged_at_utc")


def _is_out_of_range() -> Column:
    return business.is_progress_out_of_range(col("progress_pct"))


def accepted(staged: DataFrame) -> DataFrame:
    """Return staged contracts whose progress is null or within 0..100. The filter supports predicate pushdown."""
    progress = col("progress_pct")
    return staged.filter(
        progress.isNull()
        | progress.between(business.NO_PROGRESS, business.FULL_PROGRESS)
    )


def rejected(staged: DataFrame) -> DataFrame:
    """Return staged contracts with out-of-range progress, unchanged except for added ``error_codes``."""
    is_out_of_range = ~col("progress_pct").between(
        business.NO_PROGRESS, business.FULL_PROGRESS
    )
    return staged.filter(is_out_of_range).select(
        lit(OUT_OF_RANGE).alias("error_codes"), "*"
    )


@built_once
def derived_metrics(amount_type: DataType) -> dict[str, Column]:
    """Return the award metric and delay flag expressions over curated columns, keyed by output name."""
    approved = col("abc_php")
    awarded = col("award_amount_php")
    delay_inputs = map(
        col,
        ("status_name", "expiry_date", "physical_accomplishment", "delay_as_of_date"),
    )
    return {
        "award_savings_php": business.award_savings(approved, awarded),
        "award_to_abc_pct": business.award_percentage(approved, awarded, amount_type),
        "is_delayed": business.is_delayed(*delay_inputs),
    }


def with_metrics(staged: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Return accepted contracts with curated column names and the derived columns that need no join."""
    return _with_metrics(accepted(staged), as_of)


def _with_metrics(staged: DataFrame, as_of: date) -> DataFrame:
    renamed = staged.withColumnsRenamed(COLUMN_RENAMES).withColumn(
        "delay_as_of_date", date_literal(as_of)
    )
    return renamed.withColumns(derived_metrics(staged.schema["abc_php"].dataType))


def region_matches(
    staged: DataFrame, regions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each staged region label to its official region and count the contracts per label."""
    return match_labels(
        staged, "region", regions, settings.region_aliases
    ).withColumnRenamed("rows", "contracts")


def business_hash(contracts: DataFrame) -> Column:
    """Build the record hash expression for a DataFrame that has all ``BUSINESS_COLUMNS``."""
    schema = contracts.schema
    return record_hash(
        tuple((name, schema[name].dataType) for name in BUSINESS_COLUMNS)
    )


def curate(
    staged: DataFrame, matches: DataFrame, as_of: date = DEFAULTS.as_of
) -> DataFrame:
    """Build the curated table: business columns, merged warnings, lineage and the record hash."""
    return _curate(accepted(staged), matches, as_of)


def curate_or_reject(
    staged: DataFrame, matches: DataFrame, as_of: date, reject_col: str
) -> DataFrame:
    """Curate all staged rows. Invalid rows also carry their ``rejected`` record as a struct in ``reject_col``."""
    reject_struct = struct(lit(OUT_OF_RANGE).alias("error_codes"), *staged.columns)
    return _curate(
        staged.withColumn(reject_col, when(_is_out_of_range(), reject_struct)),
        matches,
        as_of,
        reject_col,
    )


def _curate(
    staged: DataFrame, matches: DataFrame, as_of: date, *passthrough_cols: str
) -> DataFrame:
    match_status = col("match_status")
    region_warnings = codes_in_order(
        [
            Rule("W_REGION_NOT_IN_PSGC", match_status == "unmatched"),
            Rule("W_REGION_AMBIGUOUS_IN_PSGC", match_status == "ambiguous"),
        ]
    )
    enriched = with_region(_with_metrics(staged, as_of), "region", matches).withColumn(
        "region_matched", col("region_code").isNotNull()
    )
    return enriched.select(
        *BUSINESS_COLUMNS,
        merge_codes(col("warning_codes"), region_warnings).alias("warning_codes"),
        *(name for name in LINEAGE_COLUMNS if name in staged.columns),
        business_hash(enriched).alias("record_hash"),
        *passthrough_cols,
    )


def with_parent_status(members: DataFrame, staged: DataFrame) -> DataFrame:
    """Add each member's ``disposition``: 'curated', 'parent_quarantined' or 'orphan'.

    Only distinct IDs are joined to the contracts, and only the exceptions are joined back, which
    avoids skew from contracts with many members.
    """
    parents = staged.select("contract_id", _is_out_of_range().alias("is_quarantined"))
    is_quarantined = col("is_quarantined")
    disposition = when(is_quarantined.isNull(), "orphan").when(
        is_quarantined, "parent_quarantined"
    )
    exceptions = (
        members.select("contract_id")
        .distinct()
        .join(parents, "contract_id", "left")
        .select("contract_id", disposition.alias("disposition"))
        .filter(col("disposition").isNotNull())
    )
    return join_lookup(members, exceptions, ["contract_id"]).withColumns(
        {
            "disposition": coalesce("disposition", lit("curated")),
            "error_codes": when(col("disposition") == "orphan", ORPHAN),
        }
    )


def curation_report(
    staged: DataFrame,
    members: DataFrame,
    matches: DataFrame,
    as_of: date = DEFAULTS.as_of,
) -> DataFrame:
    """Summarize row counts, region coverage and delays in one row. ``members`` must have a ``disposition`` column."""
    curated = with_region(with_metrics(staged, as_of), "region", matches)
    disposition = col("disposition")
    summaries = [
        staged.agg(
            count("*").alias("rows_in"),
            count_if(~_is_out_of_range()).alias("rows_curated"),
            count_if(_is_out_of_range()).alias("rows_quarantined"),
        ),
        members.agg(
            count_if(disposition == "curated").alias("member_rows_curated"),
            count_if(disposition == "orphan").alias("member_rows_quarantined"),
        ),
        curated.agg(
            count("region_code").alias("contracts_matched"),
            count_if(col("region_code").isNull()).alias("contracts_not_matched"),
            count_if("is_delayed").alias("delayed_contracts"),
        ),
        matches.filter(col("match_status") != "matched").agg(
            sort_array(collect_list("region_label")).alias("unmatched_labels")
        ),
    ]
    return combine_summaries(*summaries)
