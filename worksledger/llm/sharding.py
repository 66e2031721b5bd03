"""Partition documents into byte-balanced shards, one per leaf of a k-d tree over their metadata.

Each node is split at the byte-weighted median of its widest dimension. This clusters similar documents,
so readers filtering on language or length can skip most shards. All nodes at a level are split in the
same passes over a narrow table of coordinates. No single task processes an entire node or shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import NumericType

from worksledger.functions.text import quoted
from worksledger.llm.cuts import KEY_BITS, find_weighted_cutoffs
from worksledger.llm.documents import materialise, pack_rows
from worksledger.operators.joins import join_by_size

# Rows are ordered by a coordinate, then by a hash of their text, then by a hash of their id.
COORDINATE_BITS = 16
ID_BITS = 16
TIE_BITS = KEY_BITS - COORDINATE_BITS

# As fractions of the shard size: the median's error tolerance, and how far a split may move to co-locate duplicates.
QUANTILE_RELATIVE_ERROR = 0.001
MAX_UNSPLIT_GROUP_FRACTION = 0.05

SPLIT_BYTES = 64
# Slots are numbered in ranges of about one file each, with at least MIN_SLOT_RANGES ranges across all shards.
SLOT_RANGE_BYTES = 128 << 20
MIN_SLOT_RANGES = 2048


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, given either a target shard size or a shard count.

    ``size`` is the text's UTF-8 byte length plus one, so null text has size one. Numeric dimensions are
    min-max scaled, with null and non-finite values lowest; other dimensions are categorical, including null.
    Slots are contiguous from 0 within each shard, in a pseudorandom order derived from the id.

    Rows with identical text and dimensions share a shard unless together they exceed
    ``MAX_UNSPLIT_GROUP_FRACTION`` of the shard size. Rows that also have the same id are never separated.
    Shards may be empty if there are too few documents.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError(
            "give either a positive target_bytes or a positive number of shards"
        )
    if not dimensions:
        raise ValueError("the tree needs at least one dimension")
    point_columns = _dimension_columns(docs, dimensions)
    axes = range(len(dimensions))
    stats = Observation()
    points = docs.select(*point_columns).observe(
        stats,
        F.sum("size").alias("bytes"),
        *(F.min(f"value_{axis}").alias(f"min_{axis}") for axis in axes),
        *(F.max(f"value_{axis}").alias(f"max_{axis}") for axis in axes),
    )
    points = materialise(points, "points")
    total_bytes = stats.get["bytes"] or 1
    shards = shards or ceil(total_bytes / target_bytes)
    ranges_per_shard = ceil(
        max(MIN_SLOT_RANGES, total_bytes / SLOT_RANGE_BYTES) / shards
    )
    root_columns = {
        "coordinates": array(
            *(
                _scale_coordinate(
                    axis, stats.get[f"min_{axis}"], stats.get[f"max_{axis}"]
                )
                for axis in axes
            )
        ),
        "slot_range": pmod(xxhash64("id", "tie"), lit(ranges_per_shard)),
        "shard": lit(0),
        "leaves": lit(shards),
    }

    points, rows = points.withColumns(root_columns), pack_rows(
        docs, *point_columns
    ).withColumns(root_columns)
    for level in range((shards - 1).bit_length()):
        splits = materialise(
            _compute_splits(points, len(dimensions), total_bytes / shards), "splits"
        )
        points, rows = (
            _assign_child_nodes(df, splits, 1 << level) for df in (points, rows)
        )
    output_columns = ("size", "shard", "slot")
    passthrough_columns = (
        f"row.{quoted(name)}"
        for name in docs.columns
        if name.lower() not in output_columns
    )
    return _with_slots(rows, points).select(*passthrough_columns, *output_columns)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _dimension_columns(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> list[Column]:
    text_hash_bits = shiftleft(
        shiftrightunsigned(xxhash64("text"), 64 - TIE_BITS + ID_BITS), ID_BITS
    )
    point_columns = [
        col("doc_id").alias("id"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        (text_hash_bits + shiftrightunsigned(xxhash64("doc_id"), 64 - ID_BITS)).alias(
            "tie"
        ),
    ]
    for axis, (dimension, field) in enumerate(
        zip(dimensions, docs.select(*dimensions).schema)
    ):
        column = col(dimension) if isinstance(dimension, str) else dimension
        value = (
            column if isinstance(field.dataType, NumericType) else xxhash64(column)
        ).cast("double")
        point_columns.append(
            when(F.abs(value) < float("inf"), value).alias(f"value_{axis}")
        )
    return point_columns


def _scale_coordinate(
    axis: int, min_value: float | None, max_value: float | None
) -> Column:
    if min_value == max_value:
        return lit(0).cast("long")
    normalised = (col(f"value_{axis}") - min_value) / (max_value - min_value)
    return coalesce(floor(normalised * ((1 << COORDINATE_BITS) - 1)), lit(0))


def _split_key() -> Column:
    return shiftleft(get("coordinates", "axis"), TIE_BITS) + col("tie")


def _compute_splits(points: DataFrame, n_axes: int, shard_bytes: float) -> DataFrame:
    """Compute the split ``axis`` and ``cut`` for each non-leaf node. A node is identified by its first ``shard``."""
    coordinates = [col("coordinates")[axis] for axis in range(n_axes)]
    nodes = (
        points.filter(col("leaves") > 1)
        .groupBy("shard", "leaves")
        .agg(
            F.sum("size").alias("weight"),
            array(*map(F.min, coordinates)).alias("least"),
            array(*map(F.max, coordinates)).alias("greatest"),
        )
    )
    widths = zip_with(
        "greatest", "least", lambda max_value, min_value: max_value - min_value
    )
    search_ranges = nodes.withColumn(
        "axis", array_position(widths, array_max(widths)).cast("int") - 1
    ).select(
        "shard",
        "axis",
        (col("weight") / col("leaves") * shiftright("leaves", 1)).alias("goal"),
        shiftleft(col("least")[col("axis")], TIE_BITS).alias("low"),
        (shiftleft(col("greatest")[col("axis")] + 1, TIE_BITS) - 1).alias("high"),
        "weight",
    )
    has_single_text_hash = shiftright("low", ID_BITS) == shiftright("high", ID_BITS)
    within_tolerance = (
        col("weight")
        <= when(has_single_text_hash, MAX_UNSPLIT_GROUP_FRACTION).otherwise(
            QUANTILE_RELATIVE_ERROR
        )
        * shard_bytes
    )
    return find_weighted_cutoffs(
        points, search_ranges, "shard", _split_key(), col("size"), within_tolerance
    )


def _assign_child_nodes(df: DataFrame, splits: DataFrame, max_nodes: int) -> DataFrame:
    """Assign each row to its node's left or right child by comparing its split key with the cutoff."""
    is_right_child = _split_key() >= col("cut")
    left_leaves = shiftright("leaves", 1)
    child_columns = {
        "shard": col("shard") + when(is_right_child, left_leaves).otherwise(0),
        "leaves": when(is_right_child, col("leaves") - left_leaves).otherwise(
            greatest(left_leaves, lit(1))
        ),
    }
    return (
        join_by_size(df, splits, ["shard"], max_nodes * SPLIT_BYTES)
        .withColumns(child_columns)
        .drop("axis", "cut")
    )


def _with_slots(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``slot`` by numbering rows within each slot range, using offsets from the narrow ``points`` table."""
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slot_range")
    )
    offsets = (
        points.groupBy("shard", "slot_range")
        .count()
        .withColumn("start", running_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slot_range").orderBy(xxhash64("id"), "id", "tie")
    )
    return rows.join(offsets, ["shard", "slot_range"]).withColumn(
        "slot", col("start") + row_number - 1
    )
