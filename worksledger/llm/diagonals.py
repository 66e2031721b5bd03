"""Merge individual matches between a document and a reference text into passages.

A match at ``position`` in the document and ``place`` in the reference text lies on the alignment
diagonal ``position - place``. All matches of an exact copy share one diagonal, and each inserted or
deleted word shifts the subsequent matches to an adjacent one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    lag,
    sort_array,
)


def merge_diagonals(votes: DataFrame, pair: Sequence[str], slack: Column) -> DataFrame:
    """Return one row per passage, with the ``pair`` columns and its distinct ``votes`` in document order.

    Each ``vote`` is a struct whose first fields are ``position`` and ``place``. The ``pair`` columns
    identify one document and one reference text, which bounds the size of each group. Diagonals at most
    ``slack`` apart are merged into the same passage.
    """
    diagonal = (col("vote.position") - col("vote.place")).alias("diagonal")
    diagonals = votes.groupBy(*pair, diagonal).agg(collect_set("vote").alias("votes"))
    window_spec = Window.partitionBy(*pair).orderBy("diagonal")
    return (
        diagonals.withColumn(
            "begins", col("diagonal") - lag("diagonal").over(window_spec) > slack
        )
        .withColumn("passage", count_if("begins").over(window_spec))
        .groupBy(*pair, "passage")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
        .drop("passage")
    )
