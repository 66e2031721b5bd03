"""Tests for SimHash fingerprints, anchor-point matching and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows, collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from worksledger.llm import anchors, components, simhash
from worksledger.llm.queries import near_duplicates


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def make_clustered_fingerprints(seed):
    """Return signed fingerprints: chains with Hamming distance 0-5 per step, a dense cluster and boundary values."""
    rng, values = random.Random(seed), {0, 1 << 63, 2**64 - 1, 2**63 - 1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(4):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            values.add(value)
    values |= {
        value ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5))
        for _ in range(200)
    }
    return sorted(value - (value >> 63 << 64) for value in values)


@pytest.mark.parametrize("distance", range(anchors.MAX_DISTANCE + 1))
@pytest.mark.parametrize("fingerprints", [1, 10**11])
def test_bands_cover_all_pairs_within_distance(distance, fingerprints):
    bands = anchors.plan_bands(distance, fingerprints)
    assert sum(band.threshold + 1 for band in bands) > distance
    assert all(
        band.shift + band.width <= next_band.shift
        for band, next_band in zip(bands, bands[1:])
    )
    assert all(
        steps[0].bit_count() <= anchors.COVERING_RADIUS
        for band in bands
        for steps in band.steps
    )


def test_larger_corpus_uses_wider_bands():
    assert [len(anchors.plan_bands(4, count)) for count in (10**6, 10**10)] == [3, 2]


@pytest.mark.parametrize(
    ("distance", "bands", "tile_side"),
    [(4, 3, 1024), (4, 2, 1024), (4, 3, 7), (1, 2, 1024)],
)
def test_anchor_components_match_all_pairs_comparison(
    spark, distance, bands, tile_side
):
    values = make_clustered_fingerprints(bands)
    near_pairs = [
        pair
        for pair in combinations(values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = anchors.near_links(
        fingerprints_df, distance, anchors.split_into_bands(distance, bands), tile_side
    ).collect()
    assert compute_expected_components(values, edges) == compute_expected_components(
        values, near_pairs
    )


def test_batched_edge_contraction_preserves_components():
    edges = np.sort(np.random.default_rng(1).integers(-300, 300, (500, 2)))[:, ::-1]
    batches = list(components.contract_edges(np.array_split(edges, 50), at_once=25))
    star_edges = [
        pair for batch in batches for pair in zip(*batch.to_pydict().values())
    ]
    assert len(star_edges) <= len(edges)
    assert compute_expected_components(
        range(-300, 300), star_edges
    ) == compute_expected_components(range(-300, 300), edges.tolist())


def test_builds_star_forest_from_chain_and_hub_across_partitions(spark, as_if_large):
    chain = random.Random(2).sample(range(1, 300), 299)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (node, 1000) for node in range(1001, 1200)
    ]
    forest_df = components.build_star_forest(
        spark.createDataFrame(edges * 2, components.EDGE_SCHEMA)
    )
    assert collect_by_key(forest_df, "high", "low") == dict.fromkeys(
        range(2, 300), 1
    ) | dict.fromkeys(range(1001, 1200), 1000)


def test_near_duplicates_matches_brute_force(spark, tmp_path):
    edited = [
        f"{prose(seed % 5, 1500)} {prose(100 + seed, seed)}" for seed in range(30)
    ]
    texts = [*EDGE_CASE_TEXTS, *edited, prose(7), prose(7).upper().replace(" ", "\n ")]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = list(map(plain_fingerprint, texts))
    near_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 4
    ]
    assert any(fingerprints[left] != fingerprints[right] for left, right in near_pairs)
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in compute_expected_components(
            range(len(texts)), near_pairs
        ).items()
    }
    assert (
        collect_by_key(
            near_duplicates(spark, str(tmp_path)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_dedup_keeps_one_row_per_cluster_with_null_and_duplicate_ids(
    spark, as_if_large
):
    hot_key_rows = [(doc_id, prose(1)) for doc_id in range(10, 60)]
    edge_case_rows = [
        (None, prose(1)),
        (2, prose(2)),
        (2, prose(2)),
        (2, prose(3)),
        (None, prose(4)),
        (5, None),
        (6, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, hot_key_rows + edge_case_rows))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (10, prose(1)),
        (2, prose(2)),
        (2, prose(3)),
        (None, prose(4)),
        (5, None),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_dedup_of_repeated_row_preserves_document_order(spark):
    rows = [(doc_id, prose(doc_id)) for doc_id in range(50)]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows + rows[-1:] * 100))
    assert [row.doc_id for row in deduped_df.collect()] == list(range(50))
