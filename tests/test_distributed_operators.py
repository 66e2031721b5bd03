"""Compare the large-input code paths of join, ranking, sampling and graph operators with brute-force results."""

import statistics
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, count_distinct, desc, spark_partition_id, when

from tests import rows
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    physical_plan,
)
from worksledger.operators import contractors, joins, ordering, sampling
from worksledger.operators.graph import connected_components
from worksledger.queries.catalog import discover_queries


@pytest.fixture
def facts(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 600, 1, 4).withColumn("key", key.cast("int"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 300).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, lookup):
    plan = physical_plan(joins.join_lookup(facts, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_plain_join(as_if_large, facts, lookup, how):
    assert_same_rows(
        joins.join_lookup(facts, lookup, ["key"], how).collect(),
        facts.join(lookup, "key", how).collect(),
    )


def test_skewed_join_keys_are_spread_across_partitions(as_if_large, facts, lookup):
    joined_df = joins.join_lookup(facts, lookup, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    tasks_per_key = collect_by_key(
        joined_df.groupBy("key").agg(count_distinct("task").alias("tasks")),
        "key",
        "tasks",
    )
    assert tasks_per_key[7] == tasks_per_key[None] == 4


def test_running_totals_and_medians_are_correct_across_range_partitions(
    as_if_large, spark
):
    rng = Random(3)
    groups = {
        "even": [1, 1, 2, 9],
        "one": [5],
        "tied": [4] * 200 + [rng.randint(-50, 50) for _ in range(301)],
    }
    records = [
        (group, i, value)
        for group, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = spark.createDataFrame(records, "name string, position int, value int")

    totals_df = ordering.with_running_total(
        df, [desc("position")], col("value"), ["name"]
    )
    assert_same_rows(
        totals_df.select("name", "position", "total_before", "group_total").collect(),
        [
            (group, i, sum(groups[group][i + 1 :]), sum(groups[group]))
            for group, i, _ in records
        ],
    )
    medians_df = ordering.exact_medians(df, "value", ["name"])
    assert collect_by_key(medians_df, "name", "median") == {
        group: statistics.median(values) for group, values in groups.items()
    }


@pytest.mark.parametrize("size", [0, 700, 60_000])
def test_seeded_sample_selects_rows_with_lowest_hashes(spark, size):
    df = spark.range(50_000)
    expected_df = df.orderBy(sampling.sampling_hash("id", 5)).limit(size)
    assert_same_rows(
        sampling.seeded_sample(df.repartition(3), "id", size, 5).collect(),
        expected_df.collect(),
    )


def test_stratified_split_is_exact_per_class_and_independent_of_partitioning(spark):
    df = spark.range(1003).withColumn("label", when(col("id") > 1, col("id") % 4 == 0))

    def collect_test_rows(examples_df, seed):
        split_df = sampling.stratified_split(examples_df, "id", "label", 0.2, seed)
        return set(
            split_df.filter(col("split_name") == "test").select("id", "label").collect()
        )

    test_rows = collect_test_rows(df, 1)
    assert Counter(row.label for row in test_rows) == {True: 50, False: 150}
    assert (
        collect_test_rows(df.repartition(7), 1) == test_rows != collect_test_rows(df, 2)
    )


def _compute_expected_components(edges):
    components = {node: node for edge in edges for node in edge}
    while any(components[src] != components[dst] for src, dst in edges):
        for src, dst in edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def test_connected_components_handles_long_chains_cycles_and_hubs(as_if_large, spark):
    rng = Random(5)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((250, spoke) for spoke in range(200, 300)),
        (1000, 1000),
        (400, 401),
        (401, 400),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    components_df = connected_components(
        spark.createDataFrame([*edges, (3, None)], "one int, other int")
    )
    expected = {
        node: component
        for node, component in _compute_expected_components(edges).items()
        if node != component
    }
    assert collect_by_key(components_df, "node", "component") == expected


def test_counts_partners_in_large_overlapping_ventures_without_enumerating_pairs(spark):
    ventures = {
        "big": range(6000),
        "bigger": range(3000, 10_000),
        "inside": [1, 2],
        "across": [1, 9999, 20_000],
    }
    ventures |= {
        f"medium {start}": [1, *range(start, 12_000, 500)] for start in range(2, 40)
    }
    members = [
        rows.member(name, i, firm)
        for name, firms in ventures.items()
        for i, firm in enumerate(firms)
    ]
    ventures_by_firm = defaultdict(list)
    for row in members:
        ventures_by_firm[row["contractor_source_id"]].append(row["contract_id"])
    partner_counts = {
        names: len(set().union(*map(ventures.get, names))) - 1
        for names in set(map(tuple, ventures_by_firm.values()))
    }

    networks_df = contractors.build_venture_networks(
        rows.create_df(spark, "staged_members", members)
    )
    assert collect_by_key(
        networks_df, "contractor_source_id", "network_id", "network_size", "partners"
    ) == {
        firm: (0, len(ventures_by_firm), partner_counts[tuple(names)])
        for firm, names in ventures_by_firm.items()
    }


def _count_shuffle_records(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    job_ids = tracker.getJobIdsForGroup(
        spark.sparkContext.getLocalProperty("spark.jobGroup.id")
    )
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long sessions evict skipped stages first. Those wrote no records, but every completed stage must be retained.
    retained_stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    completed_count = sum(store.job(job_id).numCompletedStages() for job_id in job_ids)
    assert (
        sum(stage.status().name() == "COMPLETE" for stage in retained_stages)
        == completed_count
    )
    return sum(stage.shuffleWriteRecords() for stage in retained_stages)


def test_partner_count_shuffle_is_linear_in_memberships_when_contract_sets_are_distinct(
    spark,
):
    shuffle_per_membership = []
    for bits in (9, 11):
        # Firm i is a member of contract b if bit b of i is set.
        firms = range(1, 2**bits)
        members = [
            rows.member(f"C{bit}", firm, firm)
            for firm in firms
            for bit in range(bits)
            if firm >> bit & 1
        ]
        spark.sparkContext.setJobGroup(f"partners {bits}", "")
        networks_df = contractors.build_venture_networks(
            rows.create_df(spark, "staged_members", members)
        )
        expected = {
            firm: sum(firm & other > 0 for other in firms) - 1 for firm in firms
        }
        assert (
            collect_by_key(networks_df, "contractor_source_id", "partners") == expected
        )
        shuffle_per_membership.append(_count_shuffle_records(spark) / len(members))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < shuffle_per_membership[1] < 1.2 * shuffle_per_membership[0]


@pytest.mark.parametrize(
    "name",
    [
        "stage_quarantine",
        "curate_members",
        "contractor_portfolio",
        "retry_failed_slices",
        "land_source_files",
    ],
)
def test_queries_match_sql_when_inputs_are_too_large_to_broadcast(
    as_if_large, spark, awkward_dir, name
):
    assert_matches_sql(discover_queries()[name](spark, awkward_dir), name, awkward_dir)
