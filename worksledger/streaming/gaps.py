"""Detect gaps in the change feed's log offsets.

Delivered offsets are stored as ranges, so state grows with the number of gaps rather than events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, shiftright, try_subtract

from worksledger.sources.layers import Draft, Report

# Limit each window partition to 2^22 offsets, or blocks of offsets, regardless of shard skew.
BLOCK_BITS = 22
OFFSET_BITS = 64


def merge_ranges(ranges_df: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Merge overlapping and adjacent (shard_id, first, last) ranges. Each must lie within one block."""
    block_window = Window.partitionBy("shard_id", "block").orderBy("first", "last")
    previous_max_end = F.max("last").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.distinct()
        .withColumn("block", shiftright("first", block_bits))
        .withColumn("follows_gap", try_subtract("first", lit(1)) > previous_max_end)
        .withColumn("stretch", count_if("follows_gap").over(block_window))
        .groupBy("shard_id", "block", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("shard_id", "first", "last")
    )


def find_gaps(ranges_df: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return the maximal gaps between each shard's disjoint ranges.

    Find the gaps within each block of offsets, collapse each block to the range it spans, and repeat
    with larger blocks until one block covers the whole shard.
    """
    gap_dfs = []
    for bits in range(block_bits, OFFSET_BITS + block_bits, block_bits):
        blocks_df = ranges_df.withColumn(
            "block", shiftright("first", bits) if bits < OFFSET_BITS else lit(0)
        )
        previous_end = lag("last").over(
            Window.partitionBy("shard_id", "block").orderBy("first")
        )
        gap_dfs.append(
            blocks_df.select(
                "shard_id", previous_end + 1, try_subtract("first", lit(1))
            )
        )
        ranges_df = blocks_df.groupBy("shard_id", "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    candidate_gaps_df = reduce(DataFrame.union, gap_dfs).toDF(
        "shard_id", "gap_start", "gap_end"
    )
    start, end = col("gap_start"), col("gap_end")
    return candidate_gaps_df.filter(start <= end).withColumn(
        "missing_events", end - start + 1
    )


def track_gaps(draft: Draft, events: DataFrame) -> Report:
    """Merge the events' offsets into the 'delivered' ranges and write the remaining 'gaps'."""
    incoming_df = events.select(
        "shard_id",
        col("shard_offset").alias("first"),
        col("shard_offset").alias("last"),
    )
    existing_df = draft.base.read_or_empty("delivered", like=incoming_df)
    delivered = draft.write("delivered", merge_ranges(incoming_df.union(existing_df)))
    return {"open_gaps": draft.write("gaps", find_gaps(delivered.read())).rows}
