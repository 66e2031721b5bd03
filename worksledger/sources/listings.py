"""Read the portal's paginated listings regardless of their response envelope.

The envelope changes without notice, so each page is flattened into an array of JSON values in
document order, and the records and totals are extracted from that array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    array_size,
    coalesce,
    col,
    exists,
    flatten,
    forall,
    lit,
    map_entries,
    posexplode_outer,
    regexp_extract,
    sequence,
    transform,
    when,
)

from worksledger.functions import documents
from worksledger.functions.nested import first_element, let, record
from worksledger.functions.reuse import built_once

# The portal's page file name pattern and the JSON key variants seen so far.
PAGE_NAME_PATTERN = r"\Aprojects/page_([0-9]{5})\.json\z"
ID_FIELD = "contractId"
RECORD_LIST_KEYS = ("data", "projects", "items", "results", "records")
PAGE_TOTAL_KEYS = ("totalPages", "total_pages", "lastPage")
RECORD_TOTAL_KEYS = ("totalCount", "total_count", "total")
MAX_ENVELOPE_DEPTH = 4

# Maps each expected record field to its output column name and JSON type.
EXPECTED_FIELDS = {
    ID_FIELD: ("contract_id", "string"),
    "status": ("status", "string"),
    "region": ("region", "string"),
    "budget": ("budget", "number"),
    "progress": ("progress", "number"),
}

RUN_KEY_COLUMNS = ("source_name", "run_id")


def _make_json_node(value: Column, raw_json: Column) -> Column:
    """Wrap a JSON value in a node. ``unopened`` holds the raw JSON of an object that is not yet expanded."""
    return record(value=value, unopened=when(raw_json.rlike(r"\A\s*\{"), raw_json))


def _expand_node(node: Column) -> Column:
    """Return the node followed by any children that may be objects or arrays, in document order."""
    container_entries = F.filter(
        map_entries(documents.extract_ordered_members(node["unopened"])),
        lambda entry: entry["value"].rlike(r"\A[\[{]"),
    )
    children = let(
        documents.as_object(node["value"]),
        lambda values: transform(
            container_entries,
            lambda entry: _make_json_node(values[entry["key"]], entry["value"]),
        ),
    )
    expanded = array_prepend(
        children, record(value=node["value"], unopened=lit(None).cast("string"))
    )
    return coalesce(when(node["unopened"].isNotNull(), expanded), array(node))


def _flatten_envelope(document: Column, content: Column) -> Column:
    """Return the root and its nested objects and arrays in depth-first order, descending only into objects."""
    nodes = aggregate(
        sequence(lit(1), lit(MAX_ENVELOPE_DEPTH)),
        array(_make_json_node(document, when(document.isNotNull(), content))),
        lambda acc, _: flatten(transform(acc, _expand_node)),
    )
    return nodes["value"]


def _find_record_list(values: Column) -> Column:
    def is_record(item: Column) -> Column:
        return item[ID_FIELD].isNotNull()

    arrays = transform(
        values, lambda value: value.try_cast("array<map<string,variant>>")
    )
    return first_element(
        F.filter(
            arrays, lambda items: (array_size(items) > 0) & forall(items, is_record)
        )
    )


def _first_integer(objects: Column, keys: tuple[str, ...]) -> Column:
    candidates = transform(
        objects, lambda obj: coalesce(*(documents.as_integer(obj[key]) for key in keys))
    )
    return first_element(array_compact(candidates))


def _has_empty_list(objects: Column) -> Column:
    def is_empty(obj: Column, key: Column) -> Column:
        return array_size(documents.as_array(obj[key])).eqNullSafe(0)

    keys = lit(list(RECORD_LIST_KEYS))
    return exists(objects, lambda obj: exists(keys, lambda key: is_empty(obj, key)))


@built_once
def _decoding_steps() -> tuple[dict[str, Column], ...]:
    values = col("values")
    objects = col("objects")
    return (
        {"document": documents.parse_json_document(col("content"))},
        {
            "values": _flatten_envelope(col("document"), col("content")),
            "is_json": col("document").isNotNull(),
        },
        {
            "records": _find_record_list(values),
            "objects": transform(values, documents.as_object),
        },
        {
            "is_empty": col("records").isNull() & _has_empty_list(objects),
            "total_pages": _first_integer(objects, PAGE_TOTAL_KEYS),
            "total_count": _first_integer(objects, RECORD_TOTAL_KEYS),
        },
    )


def filter_page_files(files_df: DataFrame) -> DataFrame:
    """Filter landed files to listing pages and add the ``page`` number."""
    pages_df = files_df.filter(col("file_name").rlike(PAGE_NAME_PATTERN))
    return pages_df.withColumn(
        "page", regexp_extract("file_name", PAGE_NAME_PATTERN, 1).try_cast("int")
    )


def read_pages(files_df: DataFrame) -> DataFrame:
    """Parse each page into its records and pagination metadata.

    ``records`` is the first non-empty array of objects that all have a contract ID, or null if there is none.
    ``is_empty`` is true if the page has an empty record array instead, which marks the end of a listing.
    ``is_json`` is true for valid JSON. ``total_pages`` and ``total_count`` are the totals the page reports.
    """
    documents.allow_duplicate_json_keys(files_df.sparkSession)
    pages_df = filter_page_files(files_df)
    for columns in _decoding_steps():
        pages_df = pages_df.withColumns(columns)
    return pages_df.drop("document", "values", "objects")


def explode_records(pages_df: DataFrame) -> DataFrame:
    """Return one row per record, with its position on the page and its untyped ``fields``."""
    exploded_df = pages_df.select(
        *RUN_KEY_COLUMNS, "page", posexplode_outer("records").alias("index", "fields")
    )
    # With plain posexplode, Spark would infer a size filter that parses every page again.
    return exploded_df.filter(col("index").isNotNull()).select(
        *RUN_KEY_COLUMNS, "page", (col("index") + 1).alias("record_position"), "fields"
    )


def extract_expected_columns() -> list[Column]:
    """Return the expected fields as typed columns. Missing fields and type mismatches become null."""
    parsers = {"string": documents.as_string, "number": documents.as_number}
    return [
        parsers[json_type](col("fields")[key]).alias(name)
        for key, (name, json_type) in EXPECTED_FIELDS.items()
    ]


def read_records(pages_df: DataFrame) -> DataFrame:
    """Return one typed row per record, including duplicates."""
    return explode_records(pages_df).select(
        *RUN_KEY_COLUMNS, "page", "record_position", *extract_expected_columns()
    )
