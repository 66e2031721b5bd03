"""Completeness checks, schema drift detection, deduplication and resume points for landed listings.

Page numbers have five digits, so a window over the pages of one run contains at most 100,000 narrow
rows. Full records are never partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    greatest,
    lit,
    map_keys,
    struct,
    transform,
    when,
    zeroifnull,
)

from worksledger.functions import documents
from worksledger.functions.text import clean_text, holds
from worksledger.sources.listings import (
    EXPECTED_FIELDS,
    ID_FIELD,
    RUN_KEY_COLUMNS,
    read_pages,
    explode_records,
)
from worksledger.sources.scratch import materialize

RECENCY_COLUMNS = ("run_id", "source_name", "page", "record_position")


def _page_order_window() -> Window:
    return Window.partitionBy(*RUN_KEY_COLUMNS).orderBy("page")


def listing_completeness(files_df: DataFrame) -> DataFrame:
    """Reconcile each run's stored page and record counts with the totals reported by the portal."""
    ids = transform("records", lambda fields: documents.as_string(fields[ID_FIELD]))
    decoded_df = materialize(
        read_pages(files_df).select(
            *RUN_KEY_COLUMNS, "page", "total_pages", "total_count", ids.alias("ids")
        )
    )
    usable_df = decoded_df.filter(col("ids").isNotNull())
    contract_counts_df = (
        usable_df.select(*RUN_KEY_COLUMNS, explode("ids").alias("id"))
        .groupBy(*RUN_KEY_COLUMNS)
        .agg(count_distinct("id").alias("distinct_contracts"))
    )

    page = col("page")
    total_pages = col("total_pages")
    reported_totals = when(
        total_pages.isNotNull(), struct("page", "total_pages", "total_count")
    )
    page_stats_df = (
        usable_df.select(
            *RUN_KEY_COLUMNS,
            "page",
            reported_totals.alias("reported"),
            array_size("ids").alias("records"),
        )
        .withColumn(
            "reported", F.min("reported").over(Window.partitionBy(*RUN_KEY_COLUMNS))
        )
        .withColumn("pages_so_far", count_if(page > 0).over(_page_order_window()))
        .groupBy(*RUN_KEY_COLUMNS, "reported.total_pages", "reported.total_count")
        .agg(
            count("*").alias("usable_pages"),
            F.sum("records").alias("records"),
            count_if(page.between(1, col("reported.total_pages"))).alias(
                "expected_pages"
            ),
            count_if((page > 0) & (page == col("pages_so_far"))).alias(
                "unbroken_pages"
            ),
        )
    )

    missing_pages = when(
        total_pages.isNotNull(), greatest(total_pages, lit(0)) - col("expected_pages")
    )
    return (
        files_df.select(*RUN_KEY_COLUMNS)
        .distinct()
        .join(
            page_stats_df.join(contract_counts_df, list(RUN_KEY_COLUMNS)),
            list(RUN_KEY_COLUMNS),
            "left",
        )
        .select(
            *RUN_KEY_COLUMNS,
            "total_pages",
            "total_count",
            *(
                zeroifnull(name).alias(name)
                for name in ("usable_pages", "records", "distinct_contracts")
            ),
            missing_pages.alias("missing_pages"),
            when(missing_pages > 0, col("unbroken_pages") + 1).alias(
                "first_missing_page"
            ),
            holds(
                (missing_pages == 0) & (col("distinct_contracts") == col("total_count"))
            ).alias("is_complete"),
        )
    )


def detect_schema_drift(pages_df: DataFrame) -> DataFrame:
    """Report the missing and unexpected record fields in each run."""
    expected = lit(list(EXPECTED_FIELDS))
    actual = map_keys("fields")
    drifted_fields = concat(
        array_except(expected, actual), array_except(actual, expected)
    )
    drift_type = when(col("field_name").isin(*EXPECTED_FIELDS), "missing").otherwise(
        "unexpected"
    )
    return (
        explode_records(pages_df)
        .select(*RUN_KEY_COLUMNS, "page", explode(drifted_fields).alias("field_name"))
        .groupBy(*RUN_KEY_COLUMNS, "field_name", drift_type.alias("problem"))
        .agg(count("*").alias("records"), F.min("page").alias("first_page"))
    )


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest record and a ``times_seen`` count for each trimmed, non-blank contract id."""
    cleaned_df = records_df.withColumns(
        {"contract_id": clean_text("contract_id"), "times_seen": lit(1)}
    )
    return merge_latest_records(cleaned_df).filter(col("contract_id").isNotNull())


def merge_latest_records(records_df: DataFrame) -> DataFrame:
    """Merge results of ``get_latest_records``. The merge is commutative and associative."""
    latest = F.max(struct(*RECENCY_COLUMNS, "status", "budget", "progress"))
    merged_df = records_df.groupBy("contract_id").agg(
        latest.alias("newest"), F.sum("times_seen").alias("times_seen")
    )
    return merged_df.select("contract_id", "newest.*", "times_seen")


def replay_pagination(pages_df: DataFrame) -> DataFrame:
    """Replay each run's pagination from page 1 and return the pages that would be fetched.

    ``pages_df`` has ``record_count`` (null without records), ``is_empty`` and ``total_pages``.
    Pagination stops before a missing page, at a page without records, or on reaching the first
    reported page total. ``known_total`` is that total as of each page.
    """
    page = col("page")
    has_records = col("record_count").isNotNull()
    known_total = first(when(has_records, col("total_pages")), ignorenulls=True).over(
        _page_order_window()
    )
    has_next_page = has_records & ~holds(page >= col("known_total"))
    preceding_window = _page_order_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        pages_df.filter(page > 0)
        .withColumn("known_total", known_total)
        .withColumn("pages_passed", count_if(has_next_page).over(preceding_window))
        .filter(col("pages_passed") == page - 1)
        .drop("pages_passed")
    )


def run_outcomes(runs_df: DataFrame, replayed_pages_df: DataFrame) -> DataFrame:
    """Return the pagination status, stop reason and resume page for each run."""
    run_stats_df = replayed_pages_df.groupBy(*RUN_KEY_COLUMNS).agg(
        count("record_count").alias("pages_stored"),
        F.sum("record_count").alias("records_stored"),
        F.max("known_total").alias("total_pages"),
        bool_or("is_empty").alias("met_empty_page"),
        bool_or(col("record_count").isNull()).alias("met_page_without_records"),
    )
    pages_stored = zeroifnull("pages_stored")
    reason = col("stop_reason")
    stop_reason = (
        when(col("met_empty_page"), "empty_page")
        .when(col("met_page_without_records"), "unreadable_page")
        .when(pages_stored >= col("total_pages"), "last_page")
        .otherwise("absent_page")
    )
    status = (
        when(reason == "absent_page", "interrupted")
        .when(reason == "unreadable_page", "stopped")
        .otherwise("complete")
    )
    return (
        runs_df.join(run_stats_df, list(RUN_KEY_COLUMNS), "left")
        .withColumn("stop_reason", stop_reason)
        .select(
            *RUN_KEY_COLUMNS,
            status.alias("status"),
            pages_stored.alias("pages_stored"),
            zeroifnull("records_stored").alias("records_stored"),
            "total_pages",
            when(status != "complete", pages_stored + 1)
            .cast("int")
            .alias("resume_page"),
            "stop_reason",
        )
    )
