"""Helpers for arrays and structs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    get,
    isnotnull,
    lit,
    log2,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_multiply,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from worksledger.functions.numeric import nan_to_null


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark does not apply subexpression elimination inside the lambdas of array functions, so an
    expensive expression would otherwise be recomputed for every reference and every element.
    """
    return transform(array(value), body)[0]


def first_element(items: Column | str) -> Column:
    """Return the first element of an array, or null if it is empty."""
    return get(items, 0)


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def array_product(factors: Column) -> Column:
    """Return the product of an integer array: 1 if it is empty, null on 64-bit overflow."""
    return aggregate(factors, lit(1).cast("bigint"), try_multiply)


def build_sorted_index(keys: Column, values: Column) -> Column:
    """Build a ``look_up`` index from parallel arrays, avoiding the linear scan of a Spark map lookup."""
    pairs = zip_with(keys, values, lambda key, value: record(key=key, value=value))
    return sort_array(
        transform(
            pairs, lambda pair, i: record(key=pair["key"], at=i, value=pair["value"])
        )
    )


def tally(keys: Column) -> Column:
    """Build a ``look_up`` index that maps each distinct key to its ``first`` position and ``count``.

    Null keys are excluded. Sorting the array once avoids rescanning it for each key.
    """
    indexed_keys = transform(keys, lambda key, i: record(key=key, at=i))

    def encode_runs(entries: Column) -> Column:
        def get_run_start(entry: Column, i: Column) -> Column:
            return when(~entry["key"].eqNullSafe(get(entries, i - 1)["key"]), i)

        def summarise_run(start: Column, next_start: Column) -> Column:
            count = coalesce(next_start, array_size(entries)) - start
            return record(
                key=entries[start]["key"],
                value=record(first=entries[start]["at"], count=count),
            )

        return let(
            F.filter(transform(entries, get_run_start), isnotnull),
            lambda starts: transform(
                starts, lambda start, i: summarise_run(start, get(starts, i + 1))
            ),
        )

    return let(sort_array(indexed_keys), encode_runs)


def look_up(index: Column, key: Column) -> Column:
    """Binary search a ``build_sorted_index`` result for a key's value, taking the last for duplicate keys."""

    def advance(position: Column, bit: Column) -> Column:
        candidate = position + call_function("shiftleft", lit(1), bit)
        return when(get(index, candidate)["key"] <= key, candidate).otherwise(position)

    def get_matching_value(position: Column) -> Column:
        entry = get(index, position)
        return when(entry["key"] == key, entry["value"])

    bits = sequence(log2(array_size(index)).cast("int"), lit(0))
    return aggregate(bits, lit(0), advance, get_matching_value)


def to_canonical_json(value: Column, data_type: DataType) -> Column:
    """Serialise nested data to canonical JSON, so that equal values produce identical strings.

    Keys are sorted, null fields are kept and NaN is written as null. An infinite field is written as
    ``1e999``, which is valid JSON and parses back to infinity.
    """
    text = to_json(_sort_struct_fields(value, data_type), {"ignoreNullFields": "false"})
    double_fields = "|".join(map(re.escape, _find_double_fields(data_type)))
    if not double_fields:
        return text
    return regexp_replace(
        text,
        f'(?<key>"(?:{double_fields})":)"(?<sign>-?)Infinity"',
        "${key}${sign}1e999",
    )


def _sort_struct_fields(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _sort_struct_fields(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        names = sorted(data_type.names)
        fields = {
            name: _sort_struct_fields(value[name], data_type[name].dataType)
            for name in names
        }
        return when(value.isNotNull(), record(**fields))
    if isinstance(data_type, DoubleType):
        # Adding zero turns -0.0 into 0.0.
        return nan_to_null(value) + 0.0
    return value


def _find_double_fields(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _find_double_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            if isinstance(field.dataType, DoubleType):
                yield field.name
            yield from _find_double_fields(field.dataType)
