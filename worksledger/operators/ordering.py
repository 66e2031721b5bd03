"""Running totals, ranks and exact medians without shuffling a whole group to one task.

Rows are range-partitioned by the sort order. Each range is summed independently, and the small set
of range totals gives each range's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from worksledger.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum ``amount`` per group over preceding rows (``total_before``) and all rows (``group_total``).

    ``order_by`` must be unique within each group, and the group columns must not be null.
    """
    # Range bounds are estimated, so the checkpoint pins each row to its range across task retries.
    ranged_df = df.repartitionByRange(*group_cols, *order_by)
    ranged_df = ranged_df.withColumns(
        {"_range": spark_partition_id(), "_amount": amount}
    )
    observation = Observation()
    ranged_df = materialize(
        ranged_df.observe(observation, F.max("_range").alias("last"))
    )
    if observation.get["last"]:
        return _running_total_by_range(ranged_df, order_by, list(group_cols))
    # All rows fit in a single range partition, so the offset is zero.
    group_total = F.sum("_amount").over(Window.partitionBy(*group_cols, "_range"))
    return _running_total_from_offsets(
        ranged_df.withColumns({"_start": lit(0), "group_total": group_total}),
        order_by,
        group_cols,
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    group_cols: Sequence[str] = (),
    ranges: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group.

    Pass ``ranges`` if you have an expression that distributes the rows and is non-decreasing in sort
    order, such as the leading bits of a hash. This avoids computing and materializing range partitions.
    """
    if ranges is None:
        counted_df = with_running_total(df, order_by, lit(1), group_cols)
    else:
        ranged_df = df.withColumns({"_range": ranges, "_amount": lit(1)})
        counted_df = _running_total_by_range(ranged_df, order_by, list(group_cols))
    return counted_df.withColumn(rank_col, col("total_before") + 1).drop(
        "total_before", "group_total"
    )


def _running_total_by_range(
    ranged_df: DataFrame, order_by: Sequence[Column | str], group_cols: list[str]
) -> DataFrame:
    # This window contains one row per range, regardless of range size.
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        ranged_df.groupBy(*group_cols, "_range")
        .agg(F.sum("_amount").alias("in_range"))
        .select(
            *group_cols,
            "_range",
            (
                F.sum("in_range").over(group_window.orderBy("_range")) - col("in_range")
            ).alias("_start"),
            F.sum("in_range").over(group_window).alias("group_total"),
        )
    )
    return _running_total_from_offsets(
        ranged_df.join(offsets_df, [*group_cols, "_range"]), order_by, group_cols
    )


def _running_total_from_offsets(
    ranged_df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_before = col("_start") + F.sum("_amount").over(window) - col("_amount")
    return ranged_df.withColumn("total_before", total_before).drop(
        "_range", "_amount", "_start"
    )


def exact_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``median`` of each group's non-null values, averaging the middle two for even counts.

    Avoids Spark's built-in ``median``, which holds all distinct values of a group in one task's memory.
    """
    histogram_df = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    cumulative_df = with_running_total(
        histogram_df, [value_col], col("count"), group_cols
    )
    count_before = col("total_before")
    total = col("group_total")
    middle_df = cumulative_df.filter(
        (count_before * 2 <= total) & ((count_before + col("count")) * 2 >= total)
    )
    return middle_df.groupBy(*group_cols).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )
