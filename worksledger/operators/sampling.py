"""Deterministic exact-size sampling, independent of row order, file layout and task retries.

Each row's key is hashed with the seed, and the rows with the lowest hashes are selected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from worksledger.functions.nested import record
from worksledger.functions.text import holds
from worksledger.operators.joins import join_lookup

HASH_BUCKET_BITS = 14


def sampling_hash(key: Column | str, seed: Column | int) -> Column:
    """Return a uniformly distributed bigint hash that depends only on the key and the seed."""
    return xxhash64(lit(seed), key)


def sampling_bucket(hash_value: Column) -> Column:
    """Map a hash to its leading bits, giving evenly distributed buckets that preserve hash order."""
    return shiftright(hash_value, 64 - HASH_BUCKET_BITS)


def with_sample_flag(
    df: DataFrame,
    key_col: str,
    seed: int,
    sample_size_fn: Callable[[Column], Column],
    strata: Sequence[str] = (),
) -> DataFrame:
    """Set ``is_drawn`` on exactly ``sample_size_fn(row_count)`` rows per stratum. The key must be unique.

    A histogram of the hashes identifies the bucket in which the sample size is reached. Only that
    bucket is sorted to find the cutoff, so the full table is neither sorted nor shuffled.
    """
    hash_value = sampling_hash(key_col, seed)
    # Wrap the strata columns in a struct to make the join null-safe.
    stratum = {"_stratum": struct(*strata)} if strata else {}
    hashed_df = df.withColumns(
        {**stratum, "_ticket": record(lot=hash_value, key=col(key_col))}
    )
    bucketed_df = hashed_df.select(
        *stratum, "_ticket", sampling_bucket(hash_value).alias("range")
    )

    # This window runs over the histogram, which has at most 2^HASH_BUCKET_BITS rows per stratum.
    stratum_window = Window.partitionBy(*stratum)
    preceding_count = F.sum("count").over(stratum_window.orderBy("range")) - col(
        "count"
    )
    cutoff_buckets = (
        bucketed_df.groupBy(*stratum, "range")
        .count()
        .withColumn(
            "places_left",
            sample_size_fn(F.sum("count").over(stratum_window)) - preceding_count,
        )
        .filter(col("places_left").between(1, col("count")))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*stratum, "range").orderBy("_ticket")
    )
    cutoffs = (
        join_lookup(bucketed_df, cutoff_buckets, [*stratum, "range"], "inner")
        .withColumn("place", rank_in_bucket)
        .filter(col("place") == col("places_left"))
        .select(*stratum, col("_ticket").alias("_last_winner"))
    )
    if strata:
        with_cutoff_df = join_lookup(hashed_df, cutoffs, list(stratum))
    else:
        with_cutoff_df = hashed_df.withColumn("_last_winner", cutoffs.scalar())
    is_sampled = holds(col("_ticket") <= col("_last_winner"))
    return with_cutoff_df.select(*df.columns, is_sampled.alias("is_drawn"))


def seeded_sample(df: DataFrame, key_col: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    flagged_df = with_sample_flag(
        df.select(key_col), key_col, seed, lambda row_count: least(row_count, lit(size))
    )
    return join_lookup(
        df, flagged_df.filter("is_drawn").select(key_col), [key_col], "left_semi"
    )


def stratified_split(
    df: DataFrame, key_col: str, label_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add ``split_name``: 'test' for ``test_fraction`` of each class, rounded to the nearest row, else 'train'."""
    flagged_df = with_sample_flag(
        df,
        key_col,
        seed,
        lambda row_count: F.round(row_count * test_fraction),
        [label_col],
    )
    return flagged_df.withColumn(
        "split_name", when(col("is_drawn"), "test").otherwise("train")
    ).drop("is_drawn")
