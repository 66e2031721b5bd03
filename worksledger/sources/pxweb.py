"""Parse PX-Web responses: rows of keys and values, labelled using the table's separate metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    exists,
    forall,
    isnull,
    lit,
    posexplode,
    transform,
    try_element_at,
    when,
    zip_with,
)

from worksledger.functions.documents import (
    allow_duplicate_json_keys,
    at,
    parse_json_document,
    strip_byte_order_mark,
)
from worksledger.functions.nested import (
    first_element,
    let,
    look_up,
    array_product,
    record,
    build_sorted_index,
)
from worksledger.functions.parsing import parse_plain_number
from worksledger.functions.reuse import built_once
from worksledger.functions.text import holds, strip

FORMAT = "json"

# PX-Web column types and missing-value markers.
DIMENSION_TYPES = ("d", "t")
CONTENT_TYPE = "c"
MISSING_MARKERS = ("", ".", "..", "...", "-")

COLUMNS_TYPE = "array<struct<code: string, type: string>>"
ITEMS_TYPE = "array<struct<key: array<string>, values: array<string>>>"
VARIABLES_TYPE = "array<struct<code: string, text: string, values: array<string>, valueTexts: array<string>>>"
QUERY_TYPE = "array<struct<code: string, selection: struct<filter: string, values: array<string>>>>"


def _parse_json_column(column: str) -> Column:
    return parse_json_document(
        when(col("response_format") == FORMAT, strip_byte_order_mark(col(column)))
    )


def _coalesce_to_empty_array(items: Column) -> Column:
    return coalesce(items, array())


def _parse_variable(written: Column) -> Column:
    values = _coalesce_to_empty_array(written["values"])
    labels = when(
        array_size(written["valueTexts"]) > 0, written["valueTexts"]
    ).otherwise(values)
    return record(
        code=written["code"], title=written["text"], values=values, labels=labels
    )


def _find_variable(code: Column) -> Column:
    return try_element_at(
        F.filter("variables", lambda variable: variable["code"] == code), lit(-1)
    )


def _build_label_index(variable: Column) -> Column:
    """Build a dimension's code-to-label index, or return null if the metadata lists no values for it."""
    labels = zip_with(
        variable["labels"],
        variable["values"],
        lambda label, code: coalesce(label, code),
    )
    return when(
        array_size(variable["values"]) > 0,
        build_sorted_index(variable["values"], labels),
    )


def _parse_cell(item: Column, label_indexes: Column) -> Column:
    def resolve_label(code: Column, index: Column) -> Column:
        return when(index.isNull(), code).otherwise(look_up(index, code))

    return let(
        when(array_size(item["values"]) == 1, strip(item["values"][0])),
        lambda text: record(
            codes=_coalesce_to_empty_array(item["key"]),
            labels=zip_with(
                _coalesce_to_empty_array(item["key"]), label_indexes, resolve_label
            ),
            cell_value=parse_plain_number(text),
            is_missing=text.isin(*MISSING_MARKERS),
        ),
    )


def _is_valid_cell(cell: Column) -> Column:
    has_all_keys = array_size(cell["codes"]) == array_size("dimension_ids")
    return (
        has_all_keys
        & ~exists(cell["labels"], isnull)
        & (cell["cell_value"].isNotNull() | cell["is_missing"])
    )


def _evaluate_selection(item: Column) -> Column:
    """Return the number of values a query item selects, or a verdict if it cannot be determined."""
    filter_type = item["selection"]["filter"]
    requested_values = _coalesce_to_empty_array(item["selection"]["values"])

    def evaluate(variable: Column) -> Column:
        has_unknown_value = (filter_type == "item") & (
            array_size(array_except(requested_values, variable["values"])) > 0
        )
        selected_count = when(filter_type == "item", array_size(requested_values)).when(
            (filter_type == "all") & (requested_values == lit(["*"])),
            array_size(array_distinct(variable["values"])),
        )
        verdict = when(variable.isNull() | has_unknown_value, "bad_query").when(
            selected_count.isNull(), "unchecked"
        )
        return record(selected=selected_count, verdict=verdict)

    return let(_find_variable(item["code"]), evaluate)


@built_once
def _decoding_steps() -> tuple[dict[str, Column], ...]:
    items = let(
        transform(transform("dimension_ids", _find_variable), _build_label_index),
        lambda label_indexes: transform(
            at("body", "data", ITEMS_TYPE),
            lambda item: _parse_cell(item, label_indexes),
        ),
    )
    is_readable = (
        (
            array_size(
                F.filter("columns", lambda column: column["type"] == CONTENT_TYPE)
            )
            == 1
        )
        & (array_size("variables") > 0)
        & forall(
            "variables",
            lambda variable: array_size(variable["values"])
            == array_size(variable["labels"]),
        )
        & (array_size("items") > 0)
        & forall("items", _is_valid_cell)
    )
    return (
        {"body": _parse_json_column("response_body")},
        {
            "columns": at("body", "columns", COLUMNS_TYPE),
            "variables": transform(
                at(_parse_json_column("table_metadata"), "variables", VARIABLES_TYPE),
                _parse_variable,
            ),
        },
        {
            "dimension_ids": F.filter(
                "columns", lambda column: column["type"].isin(*DIMENSION_TYPES)
            )["code"]
        },
        {"items": items},
        {"table_cells": when(is_readable, col("items"))},
    )


@built_once
def _validation_steps() -> tuple[dict[str, Column], ...]:
    query = parse_json_document(col("request_query")).try_cast(QUERY_TYPE)
    skip_reason = (
        when(col("actual_rows").isNull(), "unreadable")
        .when(col("selections").isNull(), "bad_query")
        .otherwise(first_element(array_compact("selections.verdict")))
    )
    count_verdict = when(
        holds(col("expected_rows") == col("actual_rows")), "complete"
    ).otherwise("wrong_count")
    return (
        {"actual_rows": array_size("table_cells").cast("bigint")},
        {"selections": transform(query, _evaluate_selection)},
        {"obstacle": skip_reason},
        {
            "expected_rows": when(
                col("obstacle").isNull(), array_product(col("selections.selected"))
            )
        },
        {"verdict": coalesce("obstacle", count_verdict)},
    )


def _apply_steps(responses: DataFrame, *steps: dict[str, Column]) -> DataFrame:
    allow_duplicate_json_keys(responses.sparkSession)
    for columns in (*_decoding_steps(), *steps):
        responses = responses.withColumns(columns)
    return responses


def with_completeness_verdicts(responses: DataFrame) -> DataFrame:
    """Add ``actual_rows``, ``expected_rows`` (derived from the query) and a ``verdict``.

    The verdict is 'complete' or 'wrong_count' if the counts are comparable, 'unchecked' if the selection
    size is unknown, 'bad_query' if the query is malformed or contradicts the metadata, else 'unreadable'.
    """
    return _apply_steps(responses, *_validation_steps())


def check_completeness(responses: DataFrame) -> DataFrame:
    """Return the completeness verdict and row counts for each PX-Web response."""
    checked_df = with_completeness_verdicts(
        responses.filter(col("response_format") == FORMAT)
    )
    return checked_df.select("cube_id", "verdict", "expected_rows", "actual_rows")


def read_cells(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one labelled row per data item, dropping any response with an unknown code or invalid value.

    ``passthrough_columns`` may include other response columns and the dimensions' ``titles``.
    """
    titles = transform(
        "dimension_ids", lambda code: coalesce(_find_variable(code)["title"], code)
    )
    decoded_df = _apply_steps(
        responses.filter(col("response_format") == FORMAT), {"titles": titles}
    )
    exploded_cells = posexplode(_coalesce_to_empty_array(col("table_cells"))).alias(
        "index", "cell"
    )
    cell_index = col("index").cast("bigint").alias("cell_index")
    return decoded_df.select(
        "cube_id", "dimension_ids", *passthrough_columns, exploded_cells
    ).select(
        "cube_id",
        cell_index,
        "dimension_ids",
        "cell.codes",
        "cell.labels",
        "cell.cell_value",
        *passthrough_columns,
    )
