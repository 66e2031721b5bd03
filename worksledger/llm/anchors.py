"""Hamming-distance similarity join for 64-bit fingerprints, using the anchor points algorithm.

Anchors are the codewords of a covering code, so every value has a home anchor within the covering
radius. Each value also probes every anchor within that radius plus the threshold. By the triangle
inequality, this includes the home anchor of each of its neighbours, so no pair is missed (Afrati et al.,
"Fuzzy Joins Using MapReduce", 2012).

Using all 64 bits would require thousands of probes per value. Instead, the bits are split into two or
three bands with the threshold divided between them. Each band uses its own perfect Hamming code,
padded to the band width with unchecked bits, which keeps the covering radius at one.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from worksledger.llm.components import EDGE_SCHEMA, contract_edges
from worksledger.llm.documents import materialise
from worksledger.llm.workers import prepare_workers
from worksledger.operators.joins import join_lookup

BITS = 64
COVERING_RADIUS = 1
MAX_DISTANCE = 15
# Limits how many fingerprints a task compares at once on each side (build and probe) of the join.
TILE_SIZE = 1024
FINGERPRINTS_PER_TASK = 200_000
# Approximate cost of shuffling one probe row, measured in comparisons.
COMPARISONS_PER_PROBE = 1000


@dataclass(frozen=True)
class Band:
    """A slice of ``width`` bits at offset ``shift``, used to find pairs differing in up to ``threshold`` of them."""

    shift: int
    width: int
    threshold: int

    @property
    def checks(self) -> int:
        """The number of parity checks in the longest Hamming code that fits the band."""
        return (self.width + 1).bit_length() - 1

    def _bit_syndrome(self, bit: int) -> int:
        return bit + 1 if bit + 1 < 1 << self.checks else 0

    @cached_property
    def steps(self) -> list[list[int]]:
        """The XOR masks giving the anchors to probe, by syndrome. The first in each list gives the home anchor."""
        masks: list[list[int]] = [[] for _ in range(1 << self.checks)]
        for num_flips in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), num_flips):
                masks[reduce(operator.xor, map(self._bit_syndrome, bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return masks

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the cost per fingerprint in comparisons, assuming a uniform distribution."""
        ball_size = sum(
            comb(self.width, num_flips)
            for num_flips in range(COVERING_RADIUS + self.threshold + 1)
        )
        fingerprints_per_anchor = num_fingerprints / 2 ** (self.width - self.checks)
        return (
            ball_size
            / 2**self.checks
            * (COMPARISONS_PER_PROBE + fingerprints_per_anchor)
        )

    def visits(self, fingerprints: DataFrame) -> DataFrame:
        """Return one row per ``fingerprint`` and probed ``anchor``, with ``at_home`` flagging the home anchor."""
        bits = shiftrightunsigned("fingerprint", self.shift).bitwiseAND(
            (1 << self.width) - 1
        )
        mask_arrays = (
            f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in self.steps
        )
        masks = expr(f"array({', '.join(mask_arrays)})")[self._syndrome(bits)]
        return fingerprints.select(
            "fingerprint", posexplode(masks).alias("rank", "step")
        ).select(
            (bits.bitwiseXOR(col("step")) + (self.shift << BITS // 2)).alias("anchor"),
            "fingerprint",
            (col("rank") == 0).alias("at_home"),
        )

    def _syndrome(self, bits: Column) -> Column:
        syndrome = lit(0)
        for check in range(self.checks):
            parity_mask = sum(
                1 << bit
                for bit in range(self.width)
                if self._bit_syndrome(bit) >> check & 1
            )
            syndrome += shiftleft(bit_count(bits.bitwiseAND(parity_mask)) % 2, check)
        return syndrome


def split_into_bands(max_distance: int, num_bands: int) -> list[Band]:
    """Split the bits into bands so that any pair within ``max_distance`` matches in at least one band."""
    bands, shift = [], 0
    for i in range(num_bands):
        width = (BITS + i) // num_bands
        distance_budget = (max_distance + 1 + i) // num_bands
        bands.append(Band(shift, width, distance_budget - 1))
        shift += width
    return [band for band in bands if band.threshold >= 0]


def plan_bands(max_distance: int, num_fingerprints: int) -> list[Band]:
    """Choose the band layout with the lowest estimated cost.

    Wider bands need more probes but have fewer fingerprints per anchor. All layouts find the same pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    plans = (
        split_into_bands(max_distance, max(2, ceil((max_distance + 1) / budget)))
        for budget in (2, 3)
    )
    return min(
        plans, key=lambda bands: sum(band.cost(num_fingerprints) for band in bands)
    )


def near_links(
    fingerprints: DataFrame,
    max_distance: int,
    bands: Sequence[Band] | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (``high``, ``low``) edges with the same connected components as the pairs within ``max_distance``.

    ``fingerprints`` must contain distinct values and should be materialised, as it is read several times.
    Matching pairs are contracted within each task, so the full set of pairs is never shuffled.
    """
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    prepare_workers(spark)
    partitioned = fingerprints.repartition(
        max(spark.sparkContext.defaultParallelism, count // FINGERPRINTS_PER_TASK)
    )
    probes = reduce(
        DataFrame.union,
        (band.visits(partitioned) for band in bands or plan_bands(max_distance, count)),
    )
    edges = _build_tiles(probes, tile_size).mapInArrow(
        partial(_find_tile_edges, max_distance), EDGE_SCHEMA
    )
    # A retried task may emit different edges for the same pairs. Materialise so a shuffle cannot mix attempts.
    return materialise(edges, "near-links")


def _build_tiles(probes: DataFrame, tile_size: int) -> DataFrame:
    """Group fingerprints into tiles of ``residents`` (build side) and ``visitors`` (probe side).

    Most anchors fit in one tile. Skewed anchors are salted into a grid of tiles.
    """
    grid_sizes = (
        probes.groupBy("anchor")
        .agg(
            F.ceil(count_if("at_home") / tile_size).alias("rows"),
            F.ceil(F.count("*") / tile_size).alias("columns"),
        )
        .filter(col("columns") > 1)
    )
    rows = coalesce("rows", lit(1))
    columns = coalesce("columns", lit(1))
    is_build = col("resides")
    salt = xxhash64("fingerprint")
    index = col("along")
    build_flags = when(col("at_home"), lit([True, False])).otherwise(lit([False]))
    # Replicate each build-side fingerprint across one grid row and each probe-side one across one grid column.
    replicas = array_repeat(lit(0), when(is_build, columns).otherwise(rows).cast("int"))
    tile = when(is_build, pmod(salt, rows) * columns + index).otherwise(
        index * columns + pmod(salt, columns)
    )
    return (
        join_lookup(probes, grid_sizes, ["anchor"])
        .select("*", explode(build_flags).alias("resides"))
        .select("*", posexplode(replicas).alias("along", "seat"))
        .groupBy("anchor", tile.alias("tile"))
        .agg(
            collect_list(when(is_build, col("fingerprint"))).alias("residents"),
            collect_list(when(~is_build, col("fingerprint"))).alias("visitors"),
        )
        .filter((size("residents") > 0) & (size("visitors") > 1))
        .select("residents", "visitors")
    )


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_pairs() -> Iterator[np.ndarray]:
        for batch in batches:
            for build_side, probe_side in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                distances = np.bitwise_count(
                    (build_side[:, None] ^ probe_side).view(np.uint64)
                )
                high_idx, low_idx = np.nonzero(
                    (distances <= max_distance) & (build_side[:, None] > probe_side)
                )
                if len(high_idx):
                    yield np.column_stack([build_side[high_idx], probe_side[low_idx]])

    return contract_edges(find_pairs())
