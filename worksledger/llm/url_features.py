"""Column expressions for parsing URLs and extracting lexical features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    greatest,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from worksledger.llm.documents import lower_ascii, sanitise_text

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def split_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the passthrough columns plus non-null ``url``, ``host``, ``path`` and ``query`` columns.

    The host follows the first ``://`` and is ASCII-lowercased. Without that separator, all components are empty.
    """
    host, path, query = (
        regexp_extract("url", URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    urls_df = df.select(*passthrough_cols, sanitise_text("url").alias("url"))
    return urls_df.withColumns(
        {"host": lower_ascii(host), "path": path, "query": query}
    )


def lexical_features() -> dict[str, Column]:
    """Return numeric lexical features of a parsed URL."""
    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "query_length": F.length("query"),
        "longest_label": array_max(transform(split("host", r"\."), F.length)),
        "host_depth": _count_matches("host", r"[^.]+"),
        "path_depth": _count_matches("path", "[^/]+"),
        "host_hyphens": _count_matches("host", "-"),
        "url_digit_ratio": _digit_ratio("url"),
        "host_digit_ratio": _digit_ratio("host"),
        "url_entropy": entropy("url"),
        "host_entropy": entropy("host"),
        "parameters": _count_matches("query", "[^&;]+"),
        "escapes": _count_matches("url", "%[0-9A-Fa-f]{2}"),
    }


def suffix_features() -> dict[str, Column]:
    """Return the suffixes of a parsed URL used for target encoding. DNS labels have at most 63 characters."""
    return {
        "top_domain": regexp_extract("host", r"\.([^.:]{1,63})(?::\d+)?\z", 1),
        "domain": regexp_extract(
            "host", r"(?:^|\.)([^.]{1,63}\.[^.:]{1,63})(?::\d+)?\z", 1
        ),
        "extension": lower(regexp_extract("path", r"\.(\w{1,8})\z", 1)),
    }


def entropy(col_name: str) -> Column:
    """Compute the Shannon entropy of each string in bits, in a single pass over its sorted characters."""

    def make_state(character: Column, run_length: Column, total: Column) -> Column:
        return struct(
            character.alias("character"),
            run_length.alias("length"),
            total.alias("total"),
        )

    def finish_run(acc: Column) -> Column:
        return acc["total"] + acc["length"] * log2(acc["length"])

    def merge(acc: Column, character: Column) -> Column:
        extended = make_state(character, acc["length"] + 1, acc["total"])
        return when(character == acc["character"], extended).otherwise(
            make_state(character, lit(1), finish_run(acc))
        )

    initial_state = make_state(lit(None).cast("string"), lit(1), lit(0.0))
    length = greatest(F.length(col_name), lit(1))
    return (
        log2(length)
        - aggregate(sort_array(split(col_name, "")), initial_state, merge, finish_run)
        / length
    )


def _count_matches(col_name: str, pattern: str) -> Column:
    return regexp_count(col_name, lit(pattern))


def _digit_ratio(col_name: str) -> Column:
    return _count_matches(col_name, "[0-9]") / greatest(F.length(col_name), lit(1))
