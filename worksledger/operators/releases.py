"""Compare a register release with the previous release and reconcile it with the portal's listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    when,
)

from worksledger import register
from worksledger.functions import documents
from worksledger.functions.nested import record
from worksledger.functions.numeric import percent, nan_to_null
from worksledger.functions.text import clean_text, null_if_empty
from worksledger.operators.fields import raw, with_parsed_fields
from worksledger.operators.joins import join_lookup
from worksledger.operators.ordering import with_rank
from worksledger.operators.rules import Rule, codes_in_order

TRACKED_COLUMNS = ("budget", "contractor", "expiry_date", "progress", "status")
PORTAL_TOTALS_FILE = "stats.json"
BUDGET_TOLERANCE = 0.005


def with_previous_release(df: DataFrame) -> DataFrame:
    """Given one row per run_id, add the prior release's row as a ``previous`` struct (null for the first)."""
    ranked_df = with_rank(df, ["run_id"], "position")
    previous_df = ranked_df.select(col("position") + 1, struct(*df.columns)).toDF(
        "position", "previous"
    )
    return ranked_df.join(previous_df, "position", "left").drop("position")


def _contracts_with_unique_ids(releases: DataFrame, *source_columns: str) -> DataFrame:
    """Return parsed values under their source column names for rows whose ID is unique in its release."""
    fields = register.get_fields_for_sources(*source_columns)
    parsed_df = with_parsed_fields(
        releases, register.get_fields_for_sources("contract_id") + fields
    )
    # Only single-row groups are kept, so max() simply returns that row's value.
    aggregated_df = parsed_df.groupBy(raw("run_id").alias("run_id"), "contract_id").agg(
        count("contract_id").alias("copies"),
        *(F.max(field.name).alias(field.source) for field in fields),
    )
    return aggregated_df.filter(col("copies") == 1).drop("copies")


def release_changes(releases: DataFrame) -> DataFrame:
    """Return the contracts added, dropped or changed in each release relative to the previous one."""
    contracts = _contracts_with_unique_ids(releases, *TRACKED_COLUMNS)
    run_pairs = with_previous_release(releases.select("run_id").distinct()).filter(
        col("previous").isNotNull()
    )
    # A release is the new side of its own comparison and the old side of the next one.
    run_lookup = (
        run_pairs.select(
            col("run_id").alias("step"),
            explode(array("run_id", "previous.run_id")).alias("run_id"),
        )
        .groupBy("run_id")
        .agg(F.min("step").alias("first_step"), F.max("step").alias("last_step"))
    )
    joined_df = join_lookup(contracts, run_lookup, ["run_id"], "inner")
    values = struct(*TRACKED_COLUMNS)
    new_df = joined_df.filter(col("first_step") == col("run_id")).select(
        "run_id", "contract_id", values.alias("new")
    )
    old_df = joined_df.filter(col("last_step") > col("run_id")).select(
        col("last_step").alias("run_id"), "contract_id", values.alias("old")
    )
    changed_columns = codes_in_order(
        Rule(name, ~col(f"old.{name}").eqNullSafe(col(f"new.{name}")))
        for name in TRACKED_COLUMNS
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "dropped")
        .otherwise("changed")
    )
    return (
        old_df.join(new_df, ["run_id", "contract_id"], "full")
        .select(
            "run_id",
            "contract_id",
            change_kind.alias("change_kind"),
            when(change_kind == "changed", changed_columns).alias("changed_columns"),
            col("old.status").alias("old_status"),
            col("new.status").alias("new_status"),
        )
        .filter((col("change_kind") != "changed") | col("changed_columns").isNotNull())
    )


def reconcile_with_listings(
    release: DataFrame, latest_listings: DataFrame
) -> DataFrame:
    """Compare each contract's status and budget in one release with its latest listing record."""
    release_df = _contracts_with_unique_ids(release, "status", "budget").select(
        "contract_id", struct("status", "budget").alias("release")
    )
    listings_df = latest_listings.select(
        "contract_id",
        record(status=clean_text("status"), budget=nan_to_null("budget")).alias(
            "listing"
        ),
    )
    release_record = col("release")
    listing_record = col("listing")
    budgets_match = release_record["budget"].eqNullSafe(listing_record["budget"]) | (
        F.abs(release_record["budget"] - listing_record["budget"]) <= BUDGET_TOLERANCE
    )
    finding = (
        when(release_record.isNull(), "listing_only")
        .when(listing_record.isNull(), "release_only")
        .when(
            ~release_record["status"].eqNullSafe(listing_record["status"]),
            "status_differs",
        )
        .when(budgets_match, "agrees")
        .otherwise("budget_differs")
    )
    return release_df.join(listings_df, "contract_id", "full").select(
        "contract_id",
        finding.alias("finding"),
        release_record["status"].alias("release_status"),
        listing_record["status"].alias("listing_status"),
        release_record["budget"].alias("release_budget"),
        listing_record["budget"].alias("listing_budget"),
    )


def _status_key(status_col: str) -> Column:
    """Normalise a status to lowercase ASCII letters so that 'On-Going' and 'Ongoing' match."""
    normalised_status = lower(regexp_replace(status_col, "[^A-Za-z]+", ""))
    return coalesce(null_if_empty(normalised_status), lit("missing"))


def baseline_coverage(release: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Compare one release's row counts by status with the portal's latest reported totals."""
    documents.allow_duplicate_json_keys(landed_files.sparkSession)
    latest_totals = (
        landed_files.filter(col("file_name") == PORTAL_TOTALS_FILE)
        .groupBy("source_name")
        .agg(max_by("content", "run_id").alias("content"))
    )
    by_status = documents.as_object(
        documents.at(documents.parse_json_document(col("content")), "data.byStatus")
    )
    portal_counts = (
        latest_totals.select(explode(by_status).alias("status", "reported"))
        .select(
            "status",
            documents.as_integer(col("reported")).alias("portal"),
            lit(0).alias("release"),
        )
        .filter(col("portal").isNotNull())
    )
    release_counts = release.groupBy("status").agg(
        lit(0).alias("portal"), count("*").alias("release")
    )
    portal_projects = F.sum("portal")
    release_rows = F.sum("release")
    return (
        portal_counts.unionByName(release_counts)
        .groupBy(_status_key("status").alias("status_key"))
        .agg(
            portal_projects.alias("portal_projects"),
            release_rows.alias("release_rows"),
            (portal_projects - release_rows).alias("shortfall"),
            percent(release_rows, portal_projects).alias("coverage_pct"),
        )
    )
