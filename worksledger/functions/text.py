"""Text cleaning helpers that handle all Unicode whitespace, not just the space character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    trim,
    upper,
)

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean_text(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty. Case and internal whitespace are preserved."""
    return null_if_empty(strip(text))


def normalise_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def name_key(name: Column | str) -> Column:
    """Normalise a name to A-Z and 0-9 for comparisons that ignore case, whitespace and punctuation."""
    return regexp_replace(upper(name), "[^A-Z0-9]+", "")


def holds(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only whitespace. Never returns null."""
    return ~holds(strip(text) != "")
