"""Naming document rows, so that decisions can be made on narrow tables and applied to the wide ones."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)

from worksledger.sources.scratch import create_scratch_folder, stored

# An id alone does not name a row, because it may be null or used twice.
DOCUMENT_KEY = ("doc_id", "text_hash")


def sanitise_text(column: str = "text") -> Column:
    """A text column with null as the empty text and broken byte sequences replaced."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def lower_ascii(text: Column) -> Column:
    """A text with A to Z lower-cased and every other character as it is."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def key_columns() -> list[Column]:
    """The ``KEY`` of a document row."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def key_join_condition(one: DataFrame, other: DataFrame) -> Column:
    """The join condition between two frames that have the ``KEY`` columns."""
    return one["doc_id"].eqNullSafe(other["doc_id"]) & (
        one["text_hash"] == other["text_hash"]
    )


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Each input row as the struct ``row``, beside working columns whose names therefore cannot clash."""
    return docs.select(struct("*").alias("row"), *columns)


def exclude_by_key(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose ``KEY`` is not among the unwanted ones."""
    return _join_on_key(docs, unwanted, "left_anti").select("row.*")


def select_distinct_by_key(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One document for each ``KEY`` among the wanted ones. Tasks drop their own repeats before the shuffle."""
    return (
        _join_on_key(docs, wanted, "left_semi")
        .dropDuplicates(list(DOCUMENT_KEY))
        .select("row.*")
    )


def _join_on_key(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    # Stored, their size is known: a list that fits a broadcast spares the texts a shuffle.
    keys = materialise(listed.select(*DOCUMENT_KEY), "keys")
    rows = pack_rows(docs, *key_columns())
    return rows.join(keys, key_join_condition(rows, keys), how)


def materialise(frame: DataFrame, label: str) -> DataFrame:
    """Compute a frame once, into the shared folder, where it outlives any executor."""
    return stored(frame, create_scratch_folder(frame.sparkSession, label))
