"""Connected components over 64-bit node IDs, with edges contracted both within and across partitions.

Each iteration redirects every edge to the smallest neighbour of its low endpoint, repartitions by the
high endpoint, and contracts each partition into star graphs. The edge count never grows, and the number
of iterations is logarithmic in the longest path (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, xxhash64

from worksledger.llm.workers import prepare_workers
from worksledger.operators.joins import join_by_size
from worksledger.sources.scratch import create_scratch_folder, stored

EDGE_SCHEMA = "high bigint, low bigint"
BYTES_PER_EDGE = 32
EDGE_BATCH_SIZE = 500_000


def build_star_forest(edges: DataFrame) -> DataFrame:
    """Reduce (``high``, ``low``) edges to one edge from each node to the smallest node in its component."""
    prepare_workers(edges.sparkSession)
    previous_metrics = previous_folder = None
    while True:
        folder = create_scratch_folder(edges.sparkSession, "stars")
        observation = Observation()
        stars = (
            edges.repartition("high")
            .sortWithinPartitions("high")
            .mapInArrow(_contract_batches, EDGE_SCHEMA)
        )
        checksum = F.sum(xxhash64("high", "low").cast("decimal(38,0)")).cast("string")
        edges = stored(
            stars.observe(
                observation, count("*").alias("links"), checksum.alias("checksum")
            ),
            folder,
        )
        if previous_folder is not None:
            previous_folder.discard()
        metrics = observation.get
        if metrics == previous_metrics or metrics["links"] == 0:
            return edges
        previous_metrics = metrics
        previous_folder = folder
        min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
        joined = join_by_size(
            edges, min_neighbours, ["low"], metrics["links"] * BYTES_PER_EDGE
        )
        edges = joined.select("high", coalesce("least", "low").alias("low"))


def contract_edges(
    edge_arrays: Iterable[np.ndarray], at_once: int = EDGE_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Contract arrays of (high, low) edges into star graphs with the same connectivity, using bounded memory."""
    buffer = [np.empty((0, 2), np.int64)]
    num_buffered = 0
    for edges in edge_arrays:
        buffer.append(edges)
        num_buffered += len(edges)
        if num_buffered >= at_once:
            stars = _build_star_edges(np.concatenate(buffer))
            # The last node may have more edges in the next batch, so carry its edge over to merge with them.
            carry_over = stars[:, 0] == edges[-1, 0]
            yield _to_record_batch(stars[~carry_over])
            buffer, num_buffered = [stars[carry_over]], 0
    yield _to_record_batch(_build_star_edges(np.concatenate(buffer)))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.column_stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    )


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
    return np.column_stack([nodes, nodes[root]])[nodes != nodes[root]]


def _to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"high": edges[:, 0], "low": edges[:, 1]})
