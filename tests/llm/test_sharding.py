"""Tests for k-d tree sharding, where each leaf is a shard."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, length, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from worksledger.llm.queries import document_shards
from worksledger.llm.sharding import assign_shards, write_shards


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def compute_skew_ratio(shards):
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    return max(sizes) / min(sizes)


def test_document_shards_balances_bytes_and_colocates_duplicates(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = document_shards(spark, sample_dir).collect()
    shards = group_by_shard(rows)
    assert sorted(shards) == list(range(8)) and compute_skew_ratio(shards) < 1.25
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_shards_split_along_widest_dimension(spark, tmp_path):
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id", "lpad(id, 9, '0') AS text", "id % 40 AS x", "id div 40 AS y"
    )
    write_shards(
        assign_shards(grid_df, ["x", "y"], target_bytes=4000), str(tmp_path / "shards")
    )
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")).collect())
    quadrants = {
        shard: {(row.x // 20, row.y // 20) for row in rows}
        for shard, rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_hot_key_is_split_across_arbitrary_shard_count(spark, as_if_large):
    rng = random.Random(1)
    texts = [prose(0, 20)] * 700 + [
        prose(seed, rng.randint(5, 40)) for seed in range(1, 700)
    ]
    shards = group_by_shard(
        assign_shards(
            documents(spark, texts), ["lang", length("text")], shards=3
        ).collect()
    )
    assert sorted(shards) == [0, 1, 2] and compute_skew_ratio(shards) < 1.03


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", None, None),
        (None, "no id", None, None),
        (3, "one"),
        (3, "other"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    non_finite_key = expr(
        "CASE doc_id WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE doc_id END"
    )
    sharded_df = assign_shards(
        docs_df.withColumn("Size", lit("mine")), ["source", non_finite_key], shards=4
    )
    assert sharded_df.columns == [*docs_df.columns, "size", "shard", "slot"]
    actual = sharded_df.collect()
    assert set(group_by_shard(actual)) <= set(range(4))
    assert Counter(row[:-3] for row in actual) == Counter(map(tuple, docs_df.collect()))
    assert all(row.size == len((row.text or "").encode()) + 1 for row in actual)


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 10}]
)
def test_requires_exactly_one_positive_sizing_option(spark, options):
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, ["text"]), ["lang"], **options)
