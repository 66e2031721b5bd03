"""Throughput, duplicate and lag metrics for the change feed, per shard and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    hour,
    make_dt_interval,
    shiftright,
    to_date,
    when,
)

from worksledger.sources.keyed import KeyedTable
from worksledger.sources.layers import Draft, Report
from worksledger.sources.scratch import materialize

HOURLY_KEY_COLUMNS = ("shard_id", "window_start")
HOURLY_HEALTH = KeyedTable("hours", HOURLY_KEY_COLUMNS)
LATE_AFTER_SECONDS = 3600
# Metrics that count each event once, ignoring duplicate deliveries.
DISTINCT_COUNT_COLUMNS = ("events", "tombstones", "late_events")


def event_blocks(changes: DataFrame) -> DataFrame:
    """Build bitmaps of the events delivered per shard and hour: one bit per event, 64 per block.

    Setting a bit is idempotent, so no separate deduplication step is needed. Unlike
    ``dropDuplicates``, this combines rows before the shuffle and stores far less data.
    """
    logged_at = col("logged_at_utc")
    lag_seconds = (
        (logged_at - col("changed_at_utc")).cast("decimal(18,6)").cast("double")
    )
    bitmask = expr("shiftleft(1L, int(change_id & 63))")
    # Avoid date_trunc: it uses the session time zone, whose hour boundaries may differ from UTC's.
    window_start = logged_at.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(logged_at)
    )
    return changes.groupBy(
        "shard_id",
        window_start.alias("window_start"),
        shiftright("change_id", 6).alias("block"),
    ).agg(
        count("*").alias("deliveries"),
        bit_or(bitmask).alias("events"),
        bit_or(when(col("is_deleted"), bitmask).otherwise(0)).alias("tombstones"),
        bit_or(when(lag_seconds > LATE_AFTER_SECONDS, bitmask).otherwise(0)).alias(
            "late_events"
        ),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )


def aggregate_hourly_health(blocks_df: DataFrame) -> DataFrame:
    """Aggregate the bitmap blocks from all batches into metrics per shard and hour."""
    common_aggs = F.sum("deliveries").alias("deliveries"), F.max(
        "max_lag_seconds"
    ).alias("max_lag_seconds")
    return (
        blocks_df.groupBy(*HOURLY_KEY_COLUMNS, "block")
        .agg(
            *common_aggs, *(bit_or(name).alias(name) for name in DISTINCT_COUNT_COLUMNS)
        )
        .groupBy(*HOURLY_KEY_COLUMNS)
        .agg(
            *common_aggs,
            *(F.sum(bit_count(name)).alias(name) for name in DISTINCT_COUNT_COLUMNS),
        )
        .select(
            *HOURLY_KEY_COLUMNS,
            "deliveries",
            *DISTINCT_COUNT_COLUMNS,
            "max_lag_seconds",
        )
    )


def update_health(draft: Draft, changes: DataFrame) -> Report:
    """Append a batch's 'event_blocks' and recompute 'hours' for the affected days.

    Blocks are sorted by day so the scan can skip other days using Parquet statistics.
    Events are counted no matter how late they arrive.
    """
    blocks_df = (
        event_blocks(changes)
        .withColumn("day", to_date("window_start"))
        .sortWithinPartitions("day")
    )
    affected_days = [
        row.day
        for row in draft.append("event_blocks", blocks_df)
        .read()
        .select("day")
        .distinct()
        .collect()
    ]
    affected_blocks_df = (
        draft.tables["event_blocks"].read().filter(col("day").isin(affected_days))
    )
    return {
        "hours_updated": HOURLY_HEALTH.upsert(
            draft, materialize(aggregate_hourly_health(affected_blocks_df))
        )
    }
