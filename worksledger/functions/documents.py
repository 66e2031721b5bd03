"""Strictly typed accessors for JSON documents with an unknown schema, using Spark's VARIANT type.

Casts from VARIANT coerce between types (``"7"`` and ``true`` both become numbers). These accessors
return null on a JSON type mismatch instead.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    concat,
    element_at,
    expr,
    from_json,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    substr,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from worksledger.functions.nested import let

BYTE_ORDER_MARK = "\ufeff"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session's JSON parser to accept duplicate keys, as JSON allows, keeping the last value.

    Spark only exposes this as a session setting, so every document reader sets it before building its plan.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(text: Column) -> Column:
    """Parse exactly one JSON value into a VARIANT, or return null. See ``allow_duplicate_json_keys``."""
    # parse_json ignores anything after the first value. To detect trailing content, wrap the text in an
    # array that ends with a sentinel. The sentinel is the text's own hash, so the input cannot spoof it.
    sentinel = xxhash64(text)
    wrapped = as_array(
        try_parse_json(
            concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
        )
    )

    def unwrap(items: Column) -> Column:
        return when(
            (array_size(items) == 2) & (get(items, 1).try_cast("bigint") == sentinel),
            items[0],
        )

    return let(wrapped, unwrap)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte order mark, if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def at(document: Column | str, path: str, data_type: str = "variant") -> Column:
    """Extract the value at a dotted path as ``data_type``; null if it is missing or the cast fails."""
    return try_variant_get(document, f"$.{path}", data_type)


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of VARIANTs."""
    return value.try_cast("array<variant>")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map from key to VARIANT."""
    return value.try_cast("map<string,variant>")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a JSON number to bigint if it has no decimal point or exponent and fits in 64 bits."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast any JSON number to double."""
    return when(
        _get_variant_type(value).isin("BIGINT", "DECIMAL", "DOUBLE"),
        value.try_cast("double"),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_names = expr(
        "map('VOID', 'null', 'BOOLEAN', 'boolean', 'BIGINT', 'number', 'DECIMAL', 'number',"
        " 'DOUBLE', 'number', 'STRING', 'string', 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return type_names[substring_index(_get_variant_type(value), "<", 1)]


def _get_variant_type(value: Column) -> Column:
    return substring_index(schema_of_variant(value), "(", 1)


def extract_ordered_members(object_text: Column) -> Column:
    """Parse a JSON object into a string map in source key order, which VARIANT does not preserve.

    A duplicate key keeps the position of its first occurrence and the value of its last.
    """

    def deduplicate_keys(members: Column) -> Column:
        def get_last_value(key: Column) -> Column:
            return element_at(
                map_values(
                    map_filter(members, lambda member_key, _: member_key == key)
                ),
                -1,
            )

        keys = array_distinct(map_keys(members))
        has_duplicates = array_size(keys) < size(members)
        return when(
            has_duplicates, map_from_arrays(keys, transform(keys, get_last_value))
        ).otherwise(members)

    return let(from_json(object_text, "map<string,string>"), deduplicate_keys)
