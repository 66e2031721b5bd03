"""Connected components by alternating large-star and small-star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
edge count never increases, and the number of iterations is logarithmic in the longest path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from worksledger.operators.joins import join_by_size, total_bytes
from worksledger.sources.layers import fingerprint_columns
from worksledger.sources.scratch import create_scratch_folder, stored


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by its minimum node.

    The minimum nodes themselves and isolated nodes are omitted.
    """
    src, dst = map(col, edges_df.columns)
    current_df = edges_df.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    previous_metrics = previous_folder = None
    while True:
        folder = create_scratch_folder(edges_df.sparkSession, "links")
        observation = Observation()
        size = total_bytes(current_df.schema).alias("bytes")
        current_df = stored(
            current_df.distinct().observe(
                observation, size, *fingerprint_columns(current_df.schema)
            ),
            folder,
        )
        if previous_folder is not None:
            previous_folder.discard()
        metrics = observation.get
        if metrics == previous_metrics or metrics["rows"] == 0:
            return current_df.toDF("node", "component")
        previous_metrics = metrics
        previous_folder = folder
        current_df = _small_star(
            _large_star(current_df, metrics["bytes"]), metrics["bytes"]
        )


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    """Return each node's minimum lower neighbour. The result is a subset of the edges, so their size bounds it."""
    return (
        edges_df.groupBy(col("high").alias("node"))
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges_df: DataFrame, max_bytes: int) -> DataFrame:
    """Replace the low endpoint of each edge with that node's minimum lower neighbour, if any."""
    joined_df = join_by_size(
        edges_df, _min_neighbours(edges_df, "low"), ["low"], max_bytes
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame, max_bytes: int) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other lower neighbours to that minimum."""
    joined_df = join_by_size(
        edges_df, _min_neighbours(edges_df, "high"), ["high"], max_bytes, "inner"
    )
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("least").alias("low"))
