"""Streaming job definitions, each pairing a source table with a micro-batch writer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from worksledger.sources.layers import Layer, Version, Warehouse
from worksledger.sources.tables import read_table, stream_table
from worksledger.streaming import changes, evolution, gaps, health, listings, quality
from worksledger.streaming.commits import BatchWriter, run_stream

# Approximate input size per batch when processing a backlog. Each batch is a recovery point.
MAX_BATCH_BYTES = 256 * 1024**3


@dataclass(frozen=True)
class StreamJob:
    """A streaming source table and its micro-batch writer.

    ``seed`` populates a new layer. ``parses`` marks jobs whose per-row work is expensive enough to
    justify repartitioning a small input.
    """

    name: str
    table: str
    write_batch: BatchWriter
    seed: Callable[[Layer, str], Version] | None = None
    parses: bool = False

    def run(
        self,
        warehouse: Warehouse,
        data_dir: str,
        trigger_interval: str | None = None,
        **source_options: Any,
    ) -> Version:
        """Resume from the job's checkpoint. Without a ``trigger_interval``, process the available data and stop."""
        layer = warehouse.layer(f"streams/{self.name}")
        if self.seed:
            self.seed(layer, data_dir)
        options = source_options or {"maxBytesPerTrigger": MAX_BATCH_BYTES}
        stream_df = stream_table(
            warehouse.spark,
            data_dir,
            self.table,
            spread=self.parses and not trigger_interval,
            **options,
        )
        return run_stream(stream_df, layer, self.write_batch, trigger_interval)


def _seed_from_target(layer: Layer, data_dir: str) -> Version:
    return changes.seed_contracts(
        layer, read_table(layer.spark, data_dir, "loaded_contracts")
    )


LANDED_PAGES = StreamJob(
    "landed-pages", "landed_files", listings.ingest_pages, parses=True
)
SCHEMA_EVOLUTION = StreamJob(
    "schema-evolution", "landed_files", evolution.ingest_evolving, parses=True
)
RELEASE_QUALITY = StreamJob(
    "release-quality", "raw_contracts", quality.count_release_rows, parses=True
)
CHANGE_UPSERT = StreamJob(
    "change-upsert", "contract_changes", changes.apply_changes, seed=_seed_from_target
)
FEED_HEALTH = StreamJob("feed-health", "contract_changes", health.update_health)
SEQUENCE_GAPS = StreamJob("sequence-gaps", "contract_changes", gaps.track_gaps)

STREAMS = {
    job.name: job
    for job in (
        LANDED_PAGES,
        SCHEMA_EVOLUTION,
        RELEASE_QUALITY,
        CHANGE_UPSERT,
        FEED_HEALTH,
        SEQUENCE_GAPS,
    )
}
