"""Queries that run each streaming job until it has processed its entire input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worksledger.sources.layers import Warehouse
from worksledger.streaming import jobs
from worksledger.streaming.changes import LIVE_CONTRACTS
from worksledger.streaming.health import HOURLY_HEALTH
from worksledger.streaming.listings import LISTED_CONTRACTS


def stream_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listing pages as they land, keeping the latest record for each contract."""
    listings_df = LISTED_CONTRACTS.read(
        jobs.LANDED_PAGES.run(Warehouse.scratch(spark), data_dir)
    )
    return listings_df.select(
        "contract_id",
        "source_name",
        "run_id",
        "page",
        "status",
        "budget",
        "progress",
        "times_seen",
    )


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listing records with an evolving schema and return the registry of schema versions."""
    return jobs.SCHEMA_EVOLUTION.run(Warehouse.scratch(spark), data_dir).read("fields")


def stream_release_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each release's quarantine counts as its rows arrive."""
    return jobs.RELEASE_QUALITY.run(Warehouse.scratch(spark), data_dir).read("counts")


def stream_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a copy of the target table by key and return the final table."""
    return LIVE_CONTRACTS.read(
        jobs.CHANGE_UPSERT.run(Warehouse.scratch(spark), data_dir)
    ).drop("changed_at_utc")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed's delivery count, distinct event count and lag per shard and hour."""
    return HOURLY_HEALTH.read(jobs.FEED_HEALTH.run(Warehouse.scratch(spark), data_dir))


def stream_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log offset ranges missing from the change feed."""
    return jobs.SEQUENCE_GAPS.run(Warehouse.scratch(spark), data_dir).read("gaps")
