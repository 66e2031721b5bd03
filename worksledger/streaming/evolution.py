"""Ingest the portal's listing records with schema evolution.

Schema version 1 contains the expected fields. A new field is a compatible addition: it is registered
with the JSON type of its first value, and fields that first appear on the same page share one new
version. Registered fields are never changed or removed, though records may omit them.

A record is incompatible, and is quarantined unchanged, if a field's type or the case of its name
differs from the registry. A case change is a rename that readers of the old name would miss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    lower,
    map_entries,
    map_filter,
    sort_array,
    struct,
    transform_values,
    when,
    zeroifnull,
)

from worksledger.functions.documents import json_type
from worksledger.operators.joins import join_lookup
from worksledger.operators.listings import RECENCY_COLUMNS
from worksledger.operators.ordering import with_rank
from worksledger.session import run_in_parallel
from worksledger.sources.layers import Draft, Report, Version
from worksledger.sources.listings import EXPECTED_FIELDS, read_pages, explode_records
from worksledger.sources.scratch import materialize
from worksledger.sources.tables import create_summary_table
from worksledger.streaming.listings import invalid_pages

FIRST_SEEN_COLUMNS = ("first_run_id", "first_source_name", "first_page")
REGISTRY_SCHEMA = """
    schema_version int, field_name string, field_type string, first_run_id string, first_source_name string,
    first_page int, records_accepted bigint, records_in_conflict bigint"""
COLUMN_TYPES = {
    "string": "string",
    "number": "double",
    "boolean": "boolean",
    "array": "variant",
    "object": "variant",
}


def _create_initial_registry(spark: SparkSession) -> DataFrame:
    defaults = {"schema_version": 1, "records_accepted": 0, "records_in_conflict": 0}
    fields = [
        {"field_name": name, "field_type": field_type, **defaults}
        for name, (_, field_type) in EXPECTED_FIELDS.items()
    ]
    return create_summary_table(spark, fields, REGISTRY_SCHEMA)


def _with_field_key(df: DataFrame, name_column: str = "field_name") -> DataFrame:
    return df.withColumn("field_key", lower(name_column))


def _schema_signature(fields: Column) -> Column:
    """Return the sorted names and types of a record's non-null fields. Signatures have low cardinality."""
    field_types = transform_values(fields, lambda _, value: json_type(value))
    return sort_array(
        map_entries(map_filter(field_types, lambda _, type_name: type_name != "null"))
    )


def _register_new_fields(registry_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Add new fields to the registry, assigning schema versions in order of first appearance."""
    first_seen = F.min(struct("first_record.*", "found_name", "found_type")).alias(
        "first"
    )
    new_fields_df = (
        usage_df.groupBy("field_key")
        .agg(first_seen)
        .join(_with_field_key(registry_df), "field_key", "left_anti")
    )
    new_fields_df = new_fields_df.select(
        col("first.found_name").alias("field_name"),
        col("first.found_type").alias("field_type"),
        *(
            col("first")[name.removeprefix("first_")].alias(name)
            for name in FIRST_SEEN_COLUMNS
        ),
    )
    version_offsets_df = with_rank(
        new_fields_df.select(*FIRST_SEEN_COLUMNS).distinct(), FIRST_SEEN_COLUMNS, "step"
    )
    schema_version = (
        registry_df.agg(F.max("schema_version")).scalar() + col("step")
    ).cast("int")
    additions_df = new_fields_df.join(
        version_offsets_df, list(FIRST_SEEN_COLUMNS)
    ).withColumns(
        {
            "schema_version": schema_version,
            "records_accepted": lit(0),
            "records_in_conflict": lit(0),
        }
    )
    return registry_df.union(additions_df.select(registry_df.columns))


def _with_usage_counts(
    registry_df: DataFrame, validated_usage_df: DataFrame
) -> DataFrame:
    """Increment each field's counts of accepted records that populate it and records that conflict with it."""
    record_count = col("records")
    counts_df = validated_usage_df.groupBy("field_key").agg(
        F.sum(when(col("conflicting_field").isNull(), record_count)).alias("accepted"),
        F.sum(when(col("is_conflict"), record_count)).alias("conflicts"),
    )
    totals = {
        "records_accepted": col("records_accepted") + zeroifnull("accepted"),
        "records_in_conflict": col("records_in_conflict") + zeroifnull("conflicts"),
    }
    return (
        _with_field_key(registry_df)
        .join(counts_df, "field_key", "left")
        .withColumns(totals)
        .select(registry_df.columns)
    )


def ingest_evolving(draft: Draft, files: DataFrame) -> Report:
    """Update the 'fields' registry and append to 'records', 'quarantine' and 'invalid_pages'.

    Each accepted record gets the lowest ``schema_version`` that covers its fields. Compatibility is
    checked per schema signature, so the records themselves are never shuffled.
    """
    spark = files.sparkSession
    records_df = materialize(
        explode_records(read_pages(files)).withColumn(
            "shape", _schema_signature(col("fields"))
        )
    )
    signatures_df = records_df.groupBy("shape").agg(
        count("*").alias("records"),
        F.min(struct(*RECENCY_COLUMNS)).alias("first_record"),
    )
    usage_df = materialize(
        _with_field_key(
            signatures_df.select(
                "*", inline("shape").alias("found_name", "found_type")
            ),
            "found_name",
        )
    )
    base_registry_df = (
        draft.base.read("fields")
        if draft.base.exists
        else _create_initial_registry(spark)
    )
    registry_df = materialize(_register_new_fields(base_registry_df, usage_df))

    is_conflict = (col("found_name") != col("field_name")) | (
        col("found_type") != col("field_type")
    )
    usage_df = join_lookup(
        usage_df, _with_field_key(registry_df), ["field_key"]
    ).withColumn("is_conflict", is_conflict)
    compatibility_df = usage_df.groupBy("shape").agg(
        F.max("schema_version").alias("schema_version"),
        F.min(when(col("is_conflict"), col("field_name"))).alias("conflicting_field"),
    )
    validated_df = (
        join_lookup(records_df, compatibility_df, ["shape"])
        .fillna({"schema_version": 1})
        .drop("shape")
    )
    is_compatible = col("conflicting_field").isNull()
    fields, accepted, quarantined, _ = run_in_parallel(
        spark,
        lambda: draft.write(
            "fields",
            _with_usage_counts(
                registry_df,
                usage_df.join(compatibility_df.drop("schema_version"), "shape"),
            ),
        ),
        lambda: draft.append(
            "records", validated_df.filter(is_compatible).drop("conflicting_field")
        ),
        lambda: draft.append(
            "quarantine", validated_df.filter(~is_compatible).drop("schema_version")
        ),
        lambda: draft.append("invalid_pages", invalid_pages(files)),
    )
    return {
        "fields": fields.rows,
        "records_accepted": accepted.rows,
        "records_quarantined": quarantined.rows,
    }


def read_records_at_schema_version(
    layer_version: Version,
    schema_version: int | None = None,
    field_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read all accepted records with a typed ``record`` struct at ``schema_version`` (default: latest).

    Fields added in later versions are omitted, so readers written for an older version keep working.
    Pass ``field_names`` to select a subset of a wide schema.
    """
    registry_df = layer_version.read("fields")
    if schema_version is not None:
        registry_df = registry_df.filter(col("schema_version") <= schema_version)
    if field_names is not None:
        registry_df = registry_df.filter(col("field_name").isin(list(field_names)))
    fields = (
        registry_df.orderBy("schema_version", "field_name")
        .select("field_name", "field_type")
        .collect()
    )
    typed_columns = (
        col("fields")[name].try_cast(COLUMN_TYPES[field_type]).alias(name)
        for name, field_type in fields
    )
    return layer_version.read("records").select(
        *RECENCY_COLUMNS, "schema_version", struct(*typed_columns).alias("record")
    )
