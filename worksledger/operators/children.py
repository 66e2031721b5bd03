"""Explode multi-valued contract columns into child tables, without shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    transform,
)

from worksledger.functions import contractors
from worksledger.functions.nested import let, look_up, record, tally
from worksledger.functions.numeric import is_finite
from worksledger.functions.reuse import built_once
from worksledger.functions.text import clean_text
from worksledger.operators.rules import filter_without_pushdown


def with_members(df: DataFrame) -> DataFrame:
    """Parse ``contractor_raw`` into its distinct ``members`` and the number of firms ``listed``."""
    return df.withColumn("firms", _parse_firms()).select("*", "firms.*").drop("firms")


@built_once
def _parse_firms() -> Column:
    return let(
        contractors.split_contractors(col("contractor_raw")),
        lambda firms: record(
            members=contractors.distinct_firms(firms), listed=array_size(firms)
        ),
    )


def member_rows(df: DataFrame, *parent_columns: str) -> DataFrame:
    """Return one row per member of ``contractor_raw``, with the contract's ``parent_columns`` first."""
    exploded = with_members(df).select(
        *parent_columns, posexplode_outer("members").alias("index", "member")
    )
    display_name = col("member.display_name")
    # With a plain posexplode, Spark would infer a size filter that parses every field again.
    return exploded.filter(col("index").isNotNull()).select(
        *parent_columns,
        (col("index") + 1).alias("member_position"),
        "member.member_raw",
        display_name,
        contractors.current_name(display_name).alias("contractor_name"),
        contractors.former_name(display_name).alias("former_name"),
        "member.contractor_source_id",
        "member.has_revoked_marker",
        contractors.is_truncated(display_name).alias("name_truncated"),
    )


def find_winner_mismatches(releases: DataFrame) -> DataFrame:
    """Return source rows whose winner names differ from those rebuilt from the contractor field."""
    parsed = with_members(
        releases.withColumn("contractor_raw", clean_text("contractor"))
    )
    comparison = parsed.select(
        "run_id",
        "contract_id",
        clean_text("winner_names").alias("winner_names"),
        contractors.format_winner_names(col("members")).alias("rebuilt_names"),
    )
    return filter_without_pushdown(
        comparison, col("winner_names") != col("rebuilt_names")
    )


def bidder_rows(releases: DataFrame) -> DataFrame:
    """Return one row per bid, in array order. A null element yields a row with null bidder details."""
    bids = releases.select(
        "run_id",
        clean_text("contract_id").alias("contract_id"),
        array_size("bidders").alias("bidder_count"),
        "bidders",
    ).select(
        "run_id",
        "contract_id",
        "bidder_count",
        posexplode("bidders").alias("index", "bid"),
    )
    return bids.select(
        "run_id",
        "contract_id",
        (col("index") + 1).alias("bidder_position"),
        "bidder_count",
        clean_text("bid.name").alias("bidder_name"),
        clean_text("bid.registration_id").alias("registration_id"),
        "bid.is_winner",
    )


def component_rows(releases: DataFrame) -> DataFrame:
    """Return one row per component, with its count of valid points and the coordinates of the first."""
    valid_points = F.filter(
        "coordinates",
        lambda point: is_finite(point["latitude"]) & is_finite(point["longitude"]),
    )

    def enrich_component(
        component: Column, points: Column, point_index: Column
    ) -> Column:
        return let(
            look_up(point_index, component["component_id"]),
            lambda entry: record(
                component_id=component["component_id"],
                work_type=component["work_type"],
                points=coalesce(entry["count"], lit(0)).cast("bigint"),
                latitude=get(points, entry["first"])["latitude"],
                longitude=get(points, entry["first"])["longitude"],
            ),
        )

    def enrich_components(points: Column) -> Column:
        return let(
            tally(points["component_id"]),
            lambda point_index: transform(
                "components",
                lambda component: enrich_component(component, points, point_index),
            ),
        )

    enriched = let(valid_points, enrich_components)
    return releases.select(
        "run_id", "contract_id", posexplode(enriched).alias("index", "component")
    ).select(
        "run_id",
        "contract_id",
        (col("index") + 1).alias("component_position"),
        "component.*",
    )
