"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, first, lit, when, xxhash64
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from worksledger.functions.text import quoted
from worksledger.session import get_conf_bytes
from worksledger.sources.scratch import materialize

# A key is hot if it has at least MIN_HOT_ROWS rows and at least 1 / MAX_HOT_KEYS of all rows.
MIN_HOT_ROWS = 1000
MAX_HOT_KEYS = 1000


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a lookup table that has one row per key and is usually, but not always, small.

    The lookup is materialized once and measured. If it fits ``spark.sql.autoBroadcastJoinThreshold``,
    it is broadcast to avoid shuffling the fact table. Otherwise this falls back to ``join_skewed``.
    """
    observation = Observation()
    lookup_df = materialize(
        lookup_df.observe(observation, total_bytes(lookup_df.schema).alias("bytes"))
    )
    return join_by_size(fact_df, lookup_df, keys, observation.get["bytes"], how)


def join_by_size(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int,
    how: str = "left",
) -> DataFrame:
    """Join like ``join_lookup``, using ``max_bytes`` as a known upper bound on the lookup size."""
    if _fits_broadcast(fact_df.sparkSession, max_bytes):
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    return join_skewed(fact_df, lookup_df, keys, how)


def join_skewed(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a skewed fact table to a lookup table of any size that has one row per key.

    Hot keys, at most ``MAX_HOT_KEYS`` of them, use a broadcast join, so only the remaining fact rows
    are shuffled. Supports inner, left, semi and anti joins.
    """
    keys = list(keys)
    hot_hashes = _hot_key_hashes(fact_df, keys)
    if not hot_hashes:
        return fact_df.join(lookup_df, keys, how)
    is_hot = _key_hash(fact_df, keys).isin(hot_hashes)
    hot_df = fact_df.filter(is_hot).join(broadcast(lookup_df.filter(is_hot)), keys, how)
    return fact_df.filter(~is_hot).join(lookup_df, keys, how).unionByName(hot_df)


def is_broadcastable(df: DataFrame) -> bool:
    """Measure a DataFrame and return whether it fits within the broadcast threshold."""
    return _fits_broadcast(df.sparkSession, df.agg(total_bytes(df.schema)).first()[0])


def with_duplicate_flag(
    df: DataFrame, keys: Sequence[str], flag_col: str = "is_repeated"
) -> DataFrame:
    """Flag every row with a duplicate non-null key, including the first occurrence.

    A window over the key would shuffle whole rows and send all duplicates of a key to one task.
    Counting shuffles only the keys, and only the duplicate keys are joined back.
    """
    counts_df = df.select(*keys).groupBy(*keys).count()
    duplicates_df = counts_df.filter(col("count") > 1).select(
        *keys, lit(True).alias(flag_col)
    )
    return join_lookup(df, duplicates_df, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summary_dfs
    )
    return union_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in union_df.columns)
    )


def _fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _key_hash(fact_df: DataFrame, keys: list[str]) -> Column:
    # Equal keys of different integer widths must produce the same hash on both sides of the join.
    return xxhash64(*(col(key).try_cast(fact_df.schema[key].dataType) for key in keys))


def _hot_key_hashes(fact_df: DataFrame, keys: list[str]) -> list[int]:
    counts_df = fact_df.groupBy(_key_hash(fact_df, keys).alias("key_hash")).count()
    # Group rare keys under null so that one small result contains both the grand total and the candidates.
    candidate = when(col("count") >= MIN_HOT_ROWS, col("key_hash")).alias("key_hash")
    totals_df = (
        counts_df.select(candidate, "count")
        .rollup("key_hash")
        .agg(F.sum("count").alias("rows"))
    )
    largest = totals_df.orderBy(desc("rows")).take(MAX_HOT_KEYS + 2)
    return [
        row.key_hash
        for row in largest
        if row.key_hash is not None and row.rows * MAX_HOT_KEYS >= largest[0].rows
    ]


def total_bytes(schema: StructType) -> Column:
    """Build an aggregate that estimates in-memory size as a fixed slot per field plus variable-length data."""
    size_exprs = [str(16 * len(schema))]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            size_exprs.append(
                f"coalesce(bigint(octet_length(string({quoted(field.name)}))), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
