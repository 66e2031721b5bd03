"""Join keys for matching free-text labels to official region names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    upper,
)

from worksledger.functions.text import normalise_whitespace

# Patterns for a numbered region such as "REGION IV-A" and for a parenthesised part of a name.
NUMBERED_REGION_PATTERN = r"(?U)\bREGION [IVX]+(?:-[AB])?\b"
PARENTHESISED_PATTERN = r"\(([^)]*+)\)"


def normalise_name(name: Column | str) -> Column:
    """Convert a name to uppercase and normalise its whitespace."""
    return normalise_whitespace(upper(name))


def build_join_keys(name: Column) -> Column:
    """Build distinct join keys from a normalised name's region number, base name and parenthesised parts.

    For example, ``REGION IV-A (KALDERUN)`` produces ``REGION IV-A`` and ``KALDERUN``.
    """
    region_number = regexp_extract(name, NUMBERED_REGION_PATTERN, 0)
    base_name = normalise_whitespace(regexp_replace(name, PARENTHESISED_PATTERN, " "))
    aliases = transform(
        regexp_extract_all(name, lit(PARENTHESISED_PATTERN), 1), lambda part: trim(part)
    )
    return array_remove(array_union(array(region_number, base_name), aliases), "")
