"""Tests for per-source targets and hash sampling thresholds against a sort-based reference."""

import random
from collections import Counter, defaultdict

import pytest

from tests.compare import collect_by_key
from tests.llm.corpus import documents, with_conflicting_columns
from worksledger.llm import cuts, mixing
from worksledger.llm.queries import source_mix


def make_skewed_rows():
    rng = random.Random(3)
    sources = ["a"] * 300 + ["B"] * 8 + ["é"] * 60 + [""] * 30 + [None] * 50 + ["z"] * 2
    rows = [
        (doc_id, "w " * rng.randint(0, 80), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (900, None, None, "a"), (901, " ", None, "wordless")]


def compute_expected_targets(sizes, weights, budget):
    targets, uncapped_weights = {}, dict(weights)
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def test_source_mix_redistributes_excess_budget_and_approximates_targets(
    spark, tmp_path
):
    rows = make_skewed_rows()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    weights = dict(
        zip(["", "B", "a", "wordless", "z", "é", None], [5, 2, 1, 5, 2, 1, 5])
    )
    targets = compute_expected_targets(sizes, weights, sizes.total())

    mix = source_mix(spark, str(tmp_path)).collect()
    sampled_sizes = Counter()
    for row in mix:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_sizes[row.source] += row.taken
    assert len(mix) == len(rows)
    assert all(
        abs(sampled_sizes[source] - target) <= 40 for source, target in targets.items()
    )
    assert sorted(source_mix(spark, str(tmp_path)).collect()) == sorted(mix)


def test_thresholds_select_optimal_prefix_and_produce_nested_samples(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(cuts, "BUCKETS", 16)
    sizes_df = mixing.measure_documents(
        documents(spark, make_skewed_rows()).repartition(5)
    )
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("é", 1.0), (None, 1.0), ("z", None)],
        "source string, weight double",
    )
    plan_df = mixing.plan_mix(sizes_df, weights_df, budgets=(0.3, 1.2))
    small_mix, large_mix = (
        mixing.count_copies(sizes_df, plan_df, budget).orderBy("draw").collect()
        for budget in (0.3, 1.2)
    )
    assert all(
        small_row.copies <= large_row.copies
        for small_row, large_row in zip(small_mix, large_mix, strict=True)
    )
    for mix in (small_mix, large_mix):
        by_source = defaultdict(list)
        for row in mix:
            by_source[row.source].append(row)
        assert not any(row.copies for row in by_source["B"] + by_source["z"])
        for rows in by_source.values():
            repeated_sizes, target = [row.size for row in rows] * 3, rows[0].target
            min_error = min(
                abs(sum(repeated_sizes[:count]) - target)
                for count in range(len(repeated_sizes) + 1)
            )
            assert abs(
                sum(row.copies * row.size for row in rows) - target
            ) == pytest.approx(min_error)


def test_oversized_budget_caps_upsampling_at_three_copies(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", "en", "web"),
        (2, None, "en", "web"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    sizes_df = mixing.measure_documents(docs_df)
    plan_df = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, [1]), budgets=[5]
    )
    assert collect_by_key(plan_df, "source", "target") == {None: 12.0, "web": 3.0}
    mixed_df = mixing.sample_mix(docs_df, plan_df, budget=5)
    assert mixed_df.columns == docs_df.columns and Counter(
        mixed_df.collect()
    ) == Counter(docs_df.collect() * 3)
