"""Write a stream to a layer with exactly-once semantics per micro-batch.

Spark replays an unfinished batch with the same batch id. Each layer commit records the last batch id
applied, so replays of already committed batches are detected and skipped.

These jobs must process arbitrarily late events, so their state cannot be expired by a watermark.
They store it in the layer's own tables, where it can be queried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from worksledger.sources.layers import Draft, Layer, Report, Version

BatchWriter = Callable[[Draft, DataFrame], Report]


def run_stream(
    stream_df: DataFrame,
    layer: Layer,
    write_batch: BatchWriter,
    trigger_interval: str | None = None,
) -> Version:
    """Commit one version per micro-batch. Without a ``trigger_interval``, process the available data and stop."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > layer.current().report.get("batch_id", -1):
            layer.publish(
                lambda draft: {**write_batch(draft, batch_df), "batch_id": batch_id}
            )

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{layer.path}/_checkpoint"
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.foreachBatch(commit_batch).trigger(**trigger).start().awaitTermination()
    # Create empty tables if the stream has not received any data yet.
    return layer.create(
        lambda draft: write_batch(
            draft, layer.spark.createDataFrame([], stream_df.schema)
        )
    )
