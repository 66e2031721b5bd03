"""Read JSON-stat 2.0 datasets, which consist of named dimensions and a flat vector of values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    json_object_keys,
    least,
    lit,
    map_entries,
    map_keys,
    map_values,
    sequence,
    sort_array,
    transform,
    when,
    zip_with,
)

from worksledger.functions import documents
from worksledger.functions.documents import at
from worksledger.functions.nested import (
    let,
    look_up,
    array_product,
    record,
    build_sorted_index,
)
from worksledger.functions.parsing import parse_plain_number
from worksledger.functions.reuse import built_once
from worksledger.functions.text import strip

FORMAT = "json-stat2"
# A sparse dataset can define far more cells than it stores, so cells are generated in batches.
CELLS_PER_BATCH = 10_000


def _dimension_codes(category: Column, dimension_id: Column) -> Column:
    """Return a dimension's codes in cube order from its index array or object, falling back to its label keys."""
    positions = transform(
        map_entries(at(category, "index", "map<string,double>")),
        lambda entry: record(position=entry["value"], code=entry["key"]),
    )
    labels_json = col("response_body")
    for key in ("dimension", dimension_id, "category", "label"):
        labels_json = documents.extract_ordered_members(labels_json)[key]
    return coalesce(
        at(category, "index", "array<string>"),
        sort_array(positions)["code"],
        when(
            at(category, "index", "string").isNull(),
            array_distinct(json_object_keys(labels_json)),
        ),
    )


def _parse_categories(category: Column, dimension_id: Column) -> Column:
    labels = at(category, "label", "map<string,string>")
    return let(
        build_sorted_index(map_keys(labels), map_values(labels)),
        lambda index: transform(
            _dimension_codes(category, dimension_id),
            lambda code: record(code=code, label=coalesce(look_up(index, code), code)),
        ),
    )


def _parse_cell_value(value: Column) -> Column:
    return parse_plain_number(strip(value.try_cast("string")))


@built_once
def _decoding_steps() -> tuple[dict[str, Column], ...]:
    dataset, dense, sparse, sizes = map(col, ("dataset", "dense", "sparse", "sizes"))
    dataset_fields = {
        "dimension_ids": at(dataset, "id", "array<string>"),
        "described": at(dataset, "dimension", "map<string,variant>"),
        "dense": at(dataset, "value", "array<variant>"),
        "sparse": at(dataset, "value", "map<string,variant>"),
    }
    categories = transform(
        "dimension_ids",
        lambda name: let(
            at(col("described")[name], "category"),
            lambda category: _parse_categories(category, name),
        ),
    )
    is_valid = (
        (at(dataset, "class", "string") == "dataset")
        & col("described").isNotNull()
        & (
            transform(at(dataset, "size", "array<variant>"), documents.as_number)
            == sizes.cast("array<double>")
        )
        & (array_product(sizes) > 0)
        & (sparse.isNotNull() | (array_size(dense) == array_product(sizes)))
    )
    positions = coalesce(
        map_keys(sparse), transform(dense, lambda _, position: position.cast("string"))
    )
    value_index = build_sorted_index(
        positions, transform(coalesce(map_values(sparse), dense), _parse_cell_value)
    )
    return (
        {
            "dataset": documents.parse_json_document(
                when(col("response_format") == FORMAT, col("response_body"))
            )
        },
        dataset_fields,
        {"categories": categories},
        {"sizes": transform("categories", array_size)},
        {"dataset_cells": when(is_valid, array_product(sizes)), "figures": value_index},
    )


def decode_datasets(responses: DataFrame) -> DataFrame:
    """Decode JSON-stat responses. ``dataset_cells`` is the cell count, or null if the dataset is invalid."""
    documents.allow_duplicate_json_keys(responses.sparkSession)
    for columns in _decoding_steps():
        responses = responses.withColumns(columns)
    return responses


@built_once
def _build_cell_batch() -> Column:
    def build_cell(position: Column) -> Column:
        def get_category(categories: Column, stride: Column) -> Column:
            return categories[
                (call_function("div", position, stride) % array_size(categories)).cast(
                    "int"
                )
            ]

        return record(
            cell_index=position,
            coordinates=zip_with("categories", "strides", get_category),
            cell_value=look_up(col("figures"), position.cast("string")),
        )

    start = col("first_cell")
    return transform(
        sequence(start, least(start + col("batch_cells"), "dataset_cells") - 1),
        build_cell,
    )


def read_cells(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one labelled row per cell of each valid dataset, indexed in row-major order.

    ``passthrough_columns`` may include other columns of ``responses`` and the dimension ``titles``.
    A dataset's batches are distributed across tasks and exploded in parallel.
    """
    spark = responses.sparkSession
    strides = transform(
        "sizes",
        lambda _, position: array_product(
            F.slice("sizes", position + 2, array_size("sizes"))
        ),
    )
    titles = transform(
        "dimension_ids",
        lambda key: coalesce(at(col("described")[key], "label", "string"), key),
    )
    # Each batch copies all the dataset's values and categories, so their count is a lower bound on the batch size.
    entry_count = aggregate(
        "sizes", array_size("figures").cast("bigint"), lambda acc, size: acc + size
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        decode_datasets(responses.filter(col("response_format") == FORMAT))
        .withColumns(
            {
                "strides": strides,
                "titles": titles,
                "batch_cells": greatest(entry_count, lit(CELLS_PER_BATCH)),
            }
        )
        .withColumn(
            "first_cell",
            explode(sequence(lit(0), col("dataset_cells") - 1, "batch_cells")),
        )
        .repartition(num_partitions, "cube_id", "first_cell")
        .select(
            "cube_id",
            "dimension_ids",
            *passthrough_columns,
            inline(_build_cell_batch()),
        )
        .select(
            "cube_id",
            "cell_index",
            "dimension_ids",
            col("coordinates.code").alias("codes"),
            col("coordinates.label").alias("labels"),
            "cell_value",
            *passthrough_columns,
        )
    )
