"""Match free-text region labels to the official geographic classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    when,
)

from worksledger.functions.regions import build_join_keys, normalise_name
from worksledger.functions.text import strip
from worksledger.operators.joins import join_lookup
from worksledger.settings import DEFAULTS

REGION_LEVEL = "Reg"
# Regular join keys are uppercase, so this lowercase prefix cannot collide with them.
ALIAS_PREFIX = "alias:"

Aliases = Sequence[tuple[str, str]]


def official_regions(geo_codes: DataFrame) -> DataFrame:
    """Return the top level of the classification as ``region_code`` and ``region_name``."""
    return geo_codes.filter(strip("geo_level") == REGION_LEVEL).select(
        col("geo_code").alias("region_code"), strip("area_name").alias("region_name")
    )


def region_keys(regions: DataFrame) -> DataFrame:
    """Return one row per region and ``match_key``. Regions may share a key."""
    join_keys = explode(build_join_keys(normalise_name("region_name")))
    return regions.select("region_code", join_keys.alias("match_key"), "region_name")


def _alias_key(normalised_name: Column) -> Column:
    return concat(lit(ALIAS_PREFIX), normalised_name)


def _regions_by_key(regions: DataFrame, aliases: Aliases) -> DataFrame:
    """Return the min and max region per join key, which is enough to detect ambiguous keys.

    Each alias adds a join key to the regions whose name contains its target, so matching needs
    only a single equi-join.
    """
    normalised_name = col("normalised")
    alias_keys = (
        when(
            normalised_name.contains(normalise_name(lit(target))),
            _alias_key(normalise_name(lit(label))),
        )
        for label, target in aliases
    )
    join_keys = array_compact(
        concat(build_join_keys(normalised_name), array(*alias_keys))
    )
    return (
        regions.withColumn("normalised", normalise_name("region_name"))
        .select(
            explode(join_keys).alias("match_key"),
            struct("region_code", "region_name").alias("region"),
        )
        .groupBy("match_key")
        .agg(F.min("region").alias("first"), F.max("region").alias("last"))
    )


def match_labels(
    df: DataFrame,
    label_col: str,
    regions: DataFrame,
    aliases: Aliases = DEFAULTS.region_aliases,
) -> DataFrame:
    """Return the region match and row count (``rows``) for each distinct non-null label.

    A label is 'matched' if exactly one region shares a join key with it, 'ambiguous' if several do
    and 'unmatched' if none does. Normalisation runs on the distinct labels, not on every input row.
    """
    label_counts = (
        df.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .toDF("region_label", "rows")
    )
    name = col("normalised")
    label_keys = label_counts.withColumn(
        "normalised", normalise_name("region_label")
    ).select(
        "region_label",
        "rows",
        explode(array_append(build_join_keys(name), _alias_key(name))).alias(
            "match_key"
        ),
    )
    is_direct_match = ~col("match_key").startswith(ALIAS_PREFIX)
    candidates = (
        label_keys.join(_regions_by_key(regions, aliases), "match_key", "left")
        .groupBy("region_label", "rows")
        .agg(
            coalesce(F.min(when(is_direct_match, col("first"))), F.min("first")).alias(
                "first"
            ),
            coalesce(F.max(when(is_direct_match, col("last"))), F.max("last")).alias(
                "last"
            ),
        )
    )
    is_unique = col("first.region_code") == col("last.region_code")
    return candidates.select(
        "region_label",
        when(is_unique, "matched")
        .when(~is_unique, "ambiguous")
        .otherwise("unmatched")
        .alias("match_status"),
        when(is_unique, col("first.region_code")).alias("region_code"),
        when(is_unique, col("first.region_name")).alias("region_name"),
        "rows",
    )


def with_region(df: DataFrame, label_col: str, matches: DataFrame) -> DataFrame:
    """Add the region match for each row's label without dropping or duplicating rows."""
    lookup = matches.select(
        col("region_label").alias(label_col),
        "match_status",
        "region_code",
        "region_name",
    )
    return join_lookup(df, lookup, [label_col])
