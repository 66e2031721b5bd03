"""Weighted quantiles for many groups at once, using iterative histogram refinement instead of a sort.

Each pass sums the weights per bucket, with partial aggregation before the shuffle, and finds the bucket
where the cumulative weight reaches the target. The next pass searches only that bucket. Every group
reduces to one histogram regardless of its size, so skewed groups do not slow the search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from worksledger.operators.joins import join_by_size, total_bytes
from worksledger.sources.scratch import materialize

BUCKETS = 4096
KEY_BITS = 62
SEARCH_COLUMNS = ("goal", "low", "high", "weight")


def find_weighted_cutoffs(
    rows: DataFrame,
    searches: DataFrame,
    on: str,
    key: Column,
    weight: Column,
    stop_condition: Column | None = None,
) -> DataFrame:
    """Return, for each search, the ``cut`` for which the total weight of smaller keys is closest to the target.

    Each row of ``searches`` has the join key ``on``, which selects its rows; inclusive key bounds ``low``
    and ``high``; the rows' total ``weight``; and a target weight ``goal`` below that total. All columns
    outside ``SEARCH_COLUMNS`` identify the search and are returned. Keys have ``KEY_BITS`` bits, and rows
    with equal keys are never split. A search stops early once its narrowed columns satisfy ``stop_condition``.
    """
    labels = [name for name in searches.columns if name not in SEARCH_COLUMNS]
    is_done = col("low") == col("high")
    if stop_condition is not None:
        is_done |= stop_condition
    nearest_bound = when(col("goal") * 2 > col("weight"), col("high") + 1).otherwise(
        col("low")
    )
    cutoff_dfs = []
    while True:
        observation = Observation()
        metrics = count_if(~is_done).alias("open"), total_bytes(searches.schema).alias(
            "bytes"
        )
        searches = materialize(searches.observe(observation, *metrics))
        cutoff_dfs.append(
            searches.filter(is_done).select(*labels, nearest_bound.alias("cut"))
        )
        if not observation.get["open"]:
            return reduce(DataFrame.union, cutoff_dfs)
        joined_df = join_by_size(
            rows, searches.filter(~is_done), [on], observation.get["bytes"], "inner"
        )
        searches = _narrow_search_ranges(
            joined_df.withColumns({"key": key, "weight": weight}), labels
        )


def _narrow_search_ranges(joined_df: DataFrame, labels: list[str]) -> DataFrame:
    bucket = expr(f"(key - low) div ((high - low) div {BUCKETS} + 1)")
    histogram = (
        joined_df.filter(col("key").between(col("low"), col("high")))
        .groupBy(*labels, "goal", bucket.alias("bucket"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("weight").alias("weight"),
        )
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy(*labels).orderBy("bucket")
    ) - col("weight")
    adjusted_df = histogram.withColumn("goal", col("goal") - preceding_weight)
    return adjusted_df.filter((col("goal") >= 0) & (col("goal") < col("weight"))).drop(
        "bucket"
    )
