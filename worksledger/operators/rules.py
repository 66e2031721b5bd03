"""Row-level rules, evaluated in one pass into a delimited string of codes such as ``Q_A|Q_B``."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    explode,
    expr,
    sort_array,
    split,
    when,
)

from worksledger.functions.text import null_if_empty

CODE_SEPARATOR = "|"


class Rule(NamedTuple):
    """A code and the condition that assigns it to a row. A null condition is treated as false."""

    code: str
    fires: Column


def codes_in_order(rules: Iterable[Rule]) -> Column:
    """Concatenate the codes of matching rules in the given order, or return null if none match."""
    return null_if_empty(
        concat_ws(CODE_SEPARATOR, *(when(rule.fires, rule.code) for rule in rules))
    )


def sorted_codes(rules: Iterable[Rule]) -> Column:
    """Concatenate the codes of matching rules in ascending order. Pre-sorting the rules avoids a per-row sort."""
    return codes_in_order(sorted(rules, key=lambda rule: rule.code))


def split_codes(codes: Column | str) -> Column:
    """Split a delimited string of codes into an array."""
    return split(codes, f"\\{CODE_SEPARATOR}")


def merge_codes(*code_lists: Column) -> Column:
    """Merge code lists into a sorted, deduplicated list of non-empty codes, or null if there are none."""
    codes = array_remove(split_codes(concat_ws(CODE_SEPARATOR, *code_lists)), "")
    return null_if_empty(array_join(sort_array(array_distinct(codes)), CODE_SEPARATOR))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown to avoid recomputing expensive columns.

    Spark pushes a regular filter below projections by inlining their expressions once per reference.
    A generator that emits zero or one row selects the same rows but is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, expr("array(true)")))).drop(
        "_kept"
    )
