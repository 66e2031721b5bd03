"""Apply a change feed to a keyed table, handling duplicates, late events and tombstones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from worksledger.operators.loading import (
    KEY,
    LOAD_COLUMNS,
    VALUE_COLUMNS,
    constraint_rules,
    missing_id_rule,
)
from worksledger.operators.rules import Rule, codes_in_order
from worksledger.session import run_in_parallel
from worksledger.sources.keyed import KeyedTable
from worksledger.sources.layers import Draft, Layer, Report, Version
from worksledger.sources.scratch import materialize

LIVE_CONTRACTS = KeyedTable("contracts", (KEY,))
INVALID_EVENTS = KeyedTable("quarantine", ("change_id",))


def seed_contracts(layer: Layer, contracts: DataFrame) -> Version:
    """Seed the table from a snapshot if it does not exist yet. Any event supersedes a seeded row."""
    snapshot_df = contracts.select(
        *LOAD_COLUMNS,
        lit(False).alias("is_deleted"),
        lit(None).cast("bigint").alias("last_change_id"),
        lit(None).cast("timestamp_ntz").alias("changed_at_utc"),
    )
    return layer.create(
        lambda draft: {"contracts_changed": LIVE_CONTRACTS.upsert(draft, snapshot_df)}
    )


def with_event_errors(events: DataFrame) -> DataFrame:
    """Add ``error_codes``. Tombstones need only an id; other events must meet the target's constraints."""
    value_rules = [
        *constraint_rules(),
        Rule("Q_LOAD_MISSING_DELAY_FLAG", col("is_delayed").isNull()),
    ]
    rules = [
        missing_id_rule(),
        *(Rule(rule.code, ~col("is_deleted") & rule.fires) for rule in value_rules),
    ]
    return events.withColumn("error_codes", codes_in_order(rules))


def _event_order_key(change_id_column: str) -> Column:
    return struct("changed_at_utc", col(change_id_column).alias("change_id"))


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each contract's latest event as a target row, with null value columns for tombstones."""
    latest_df = (
        events.groupBy(KEY)
        .agg(max_by(struct("*"), _event_order_key("change_id")).alias("event"))
        .select("event.*")
    )
    value_columns = (
        when(~col("is_deleted"), col(name)).alias(name) for name in VALUE_COLUMNS
    )
    return latest_df.select(
        KEY,
        *value_columns,
        "is_deleted",
        col("change_id").alias("last_change_id"),
        "changed_at_utc",
    )


def apply_changes(draft: Draft, events: DataFrame) -> Report:
    """Upsert the events that are newer than the stored row, and quarantine the invalid ones.

    Tombstones are retained so that an older, late-arriving event cannot restore a deleted contract.
    """
    validated_df = with_event_errors(events)
    is_valid = col("error_codes").isNull()
    order_key = _event_order_key("last_change_id")
    latest_df = materialize(get_latest_events(validated_df.filter(is_valid)))
    existing_df = LIVE_CONTRACTS.read_or_empty(
        draft.base, latest_df, latest_df.count()
    ).select(KEY, order_key.alias("stored"))
    updates_df = latest_df.join(existing_df, KEY, "left").filter(
        col("stored").isNull() | (order_key > col("stored"))
    )
    changed_count, invalid_count = run_in_parallel(
        events.sparkSession,
        lambda: LIVE_CONTRACTS.upsert(draft, materialize(updates_df.drop("stored"))),
        lambda: INVALID_EVENTS.upsert(
            draft, materialize(validated_df.filter(~is_valid).distinct())
        ),
    )
    return {"contracts_changed": changed_count, "invalid_events": invalid_count}
