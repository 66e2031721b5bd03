"""Parsing for the register's contractor field.

The field lists a contract's firms, e.g. ``ALPHA CO (108) / BETA (FORMERLY: GAMMA) ([REVOKED] 7)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    concat_ws,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    when,
)

from worksledger.functions.nested import let, record, tally
from worksledger.functions.text import clean_text, name_key, strip

# The publisher's notation for multiple firms, registration numbers and former names.
CONTRACTOR_SEPARATOR = " / "
REGISTRATION_PATTERN = r"(?U)\((?:\[REVOKED\])?\s*+([0-9]++)\)\z"
REVOKED_REGISTRATION_PATTERN = r"(?U)\(\[REVOKED\]\s*+[0-9]++\)\z"
FORMER_NAME_PREFIX_PATTERN = r"(?iU)\(\s*+(?:FORMERLY|FOR\.|PREVIOUS\w*)\s*+:?"
WINNER_SEPARATOR = ", "


def split_contractors(contractor: Column) -> Column:
    """Split the cleaned contractor field into an array of firm structs, keeping duplicates."""
    parts = F.filter(
        transform(split(contractor, CONTRACTOR_SEPARATOR), strip),
        lambda part: part != "",
    )
    return transform(
        parts,
        lambda part: record(
            member_raw=part,
            display_name=strip(regexp_replace(part, REGISTRATION_PATTERN, "")),
            contractor_source_id=regexp_extract(part, REGISTRATION_PATTERN, 1).try_cast(
                "bigint"
            ),
            has_revoked_marker=part.rlike(REVOKED_REGISTRATION_PATTERN),
        ),
    )


def distinct_firms(firms: Column) -> Column:
    """Deduplicate a contract's firms by name and registration number, keeping the first occurrence."""

    def build_dedup_key(firm: Column) -> Column:
        return concat_ws(
            ":", coalesce(firm["contractor_source_id"], lit(-1)), firm["display_name"]
        )

    def deduplicate(keys: Column) -> Column:
        unique_firms = transform(
            sort_array(tally(keys)["value"]["first"]), lambda index: firms[index]
        )
        return when(
            array_size(array_distinct(keys)) < array_size(firms), unique_firms
        ).otherwise(firms)

    return when(
        array_size(firms) > 1, let(transform(firms, build_dedup_key), deduplicate)
    ).otherwise(firms)


def current_name(display_name: Column) -> Column:
    """Remove the former-name clause, falling back to the full name if the result is empty."""
    return coalesce(
        clean_text(split(display_name, FORMER_NAME_PREFIX_PATTERN, 2)[0]), display_name
    )


def former_name(display_name: Column) -> Column:
    """Extract the name from the former-name clause, which may be truncated in the source."""
    clause = get(split(display_name, FORMER_NAME_PREFIX_PATTERN, 2), 1)
    return clean_text(regexp_replace(clause, r"\)\z", ""))


def is_truncated(display_name: Column) -> Column:
    """Check whether a name has unbalanced parentheses, which indicates truncation."""
    without_opening, without_closing = (
        replace(display_name, lit(bracket)) for bracket in "()"
    )
    return octet_length(without_opening) != octet_length(without_closing)


def format_winner_names(members: Column) -> Column:
    """Sort and join member names to match the format of the register's winner field."""
    names = members["display_name"]
    sorted_names = sort_array(
        transform(names, lambda name: record(key=name_key(name), name=name))
    )["name"]
    return array_join(
        when(array_size(names) > 1, sorted_names).otherwise(names), WINNER_SEPARATOR
    )
