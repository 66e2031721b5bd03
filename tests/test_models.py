"""Compare estimates with exact values and evaluate models on held-out contracts."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tests import rows
from tests.compare import collect_by_key, read_metrics, run_sql
from worksledger.models.boosting import BoostedTrees, BoostingParams, FeatureEncoder
from worksledger.models.evaluation import auc_band, roc_auc
from worksledger.models.features import FEATURES
from worksledger.models.forecast import forecast_delays
from worksledger.models.importance import permutation_importance, with_permuted_rows
from worksledger.models.study import DelayExperiment
from worksledger.operators.delays import COST_QUANTILES
from worksledger.plans import layout
from worksledger.plans.analysis import analyze, tune_delay_model
from worksledger.plans.curation import Curated
from worksledger.queries import analysis, inputs, modelling
from worksledger.settings import DEFAULTS, ModelSettings
from worksledger.sources.tables import read_table


def compute_pairwise_auc(labeled_scores):
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    positives, negatives = (
        [score for label, score in labeled_scores if label is class_label]
        for class_label in (True, False)
    )
    concordance = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        concordance / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


@pytest.fixture(scope="module")
def fitted(spark, large_sample_dir):
    experiment = DelayExperiment.of(inputs.contract_metrics(spark, large_sample_dir))
    return experiment, experiment.fit()


def test_roc_auc_is_exact_with_ties_and_across_range_partitions(as_if_large, spark):
    rng = Random(6)
    groups = {
        "mixed": [(rng.random() < 0.4, round(rng.gauss(0, 1), 1)) for _ in range(500)],
        "all tied": [(True, 1.0), (False, 1.0)],
        "one class": [(True, 1.0)],
    }
    records = [
        (name, *example) for name, examples in groups.items() for example in examples
    ]
    scored_df = spark.createDataFrame(
        records, "name string, label boolean, score double"
    )
    actual = collect_by_key(
        roc_auc(scored_df, "score", "label", ["name"]), "name", "roc_auc"
    )
    assert actual == {
        name: compute_pairwise_auc(examples) for name, examples in groups.items()
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    columns, contracts = run_sql("ongoing_contracts", data_dir)
    costs = defaultdict(list)
    for contract in (dict(zip(columns, row)) for row in contracts):
        if contract["project_cost"] is not None:
            costs[contract["region"], contract["is_delayed"]].append(
                float(contract["project_cost"])
            )
    estimates = analysis.approx_cost_quantiles_by_region(spark, data_dir).collect()
    assert {row[:2]: row.contracts for row in estimates} == {
        group: len(values) for group, values in costs.items()
    }
    for row in estimates:
        values = sorted(costs[row[:2]])
        for name, quantile in COST_QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = len(values) / 100
            assert (
                min_rank <= max_rank
                and min_rank - 1 - tolerance
                <= quantile * len(values)
                <= max_rank + 1 + tolerance
            )


def test_stratified_split_holds_out_20_percent_of_each_class(spark, data_dir):
    split = modelling.stratified_split(spark, data_dir).collect()
    assert sorted(row[:2] for row in split) == sorted(
        row[:2] for row in run_sql("delay_features", data_dir)[1]
    )
    for label in (True, False):
        split_names = [row.split_name for row in split if row.is_delayed is label]
        assert abs(split_names.count("test") - len(split_names) / 5) <= 0.5


def test_model_outperforms_contract_age_baseline_on_test_set(
    spark, large_sample_dir, fitted
):
    experiment, model = fitted
    scores = experiment.scores(model).collect()
    assert all(0 <= row.delay_probability <= 1 for row in scores)
    assert all(row.predicted_delayed == (row.delay_probability > 0.5) for row in scores)
    test_scores = [
        (row.is_delayed, row.delay_probability)
        for row in scores
        if row.split_name == "test"
    ]
    assert compute_pairwise_auc(test_scores) > max(
        0.67, modelling.score_evaluation(spark, large_sample_dir).first().roc_auc
    )


@pytest.mark.parametrize("size", [4999, 5000])
def test_fit_trains_requested_number_of_trees_on_all_rows(spark, size):
    examples_df = spark.range(size).selectExpr(
        "id AS contract_id", "id % 7 = 0 AS is_delayed", "0 AS constant"
    )
    model = BoostedTrees.fit(
        examples_df,
        FeatureEncoder.fit(examples_df, ["constant"], ()),
        BoostingParams(rounds=15),
    )
    assert model.trees.getNumTrees == 15
    # A constant feature allows no splits, so the first tree predicts the mean label of exactly the rows used to fit it.
    mean_label = float(model.trees.trees[0].toDebugString.split("Predict: ")[1])
    assert mean_label == pytest.approx(2 * len(range(0, size, 7)) / size - 1, abs=1e-12)


def test_experiment_respects_model_settings(spark, sample_dir):
    experiment = DelayExperiment.of(
        inputs.contract_metrics(spark, sample_dir), ModelSettings(0.5, 2, 4, 3)
    )
    assert (
        abs(experiment.test_rows - experiment.contracts / 2) <= 1
        and experiment.fit().trees.getNumTrees == 3
    )
    assert [len(values) for values in experiment.encoder.pools.kept.values()] == [3, 3]


def test_permutation_importance_is_high_only_for_predictive_features(fitted):
    experiment, model = fitted
    ranking_df = permutation_importance(
        model, experiment.held_out.withColumn("category", lit("constant"))
    )
    importance = dict(
        ranking_df.orderBy("importance_rank").select("feature", "importance").collect()
    )
    assert set(importance) == set(FEATURES) and list(importance.values()) == sorted(
        importance.values(), reverse=True
    )
    assert (
        min(importance["infra_year"], importance["region"]) > 0.01
        and importance["category"] == 0
    )
    assert (
        max(abs(importance["contractor_count"]), abs(importance["is_joint_venture"]))
        < 0.01
    )


def test_each_repeat_is_a_distinct_permutation_of_all_rows(as_if_large, spark):
    examples_df = spark.range(0, 400, 1, 4).toDF("contract_id")
    permutations = defaultdict(dict)
    for row in with_permuted_rows(examples_df, repeats=2, seed=1).collect():
        permutations[row.repeat][row.contract_id] = row.donor.contract_id
    assert permutations.keys() == {1, 2} and permutations[1] != permutations[2]
    for permutation in permutations.values():
        assert sorted(permutation) == sorted(permutation.values()) == list(range(400))
        assert (
            sum(
                target_id // 100 != source_id // 100
                for target_id, source_id in permutation.items()
            )
            > 250
        )


def test_tuning_reports_test_metrics_only_for_best_params(
    spark, warehouse, large_sample_dir
):
    tuned = tune_delay_model(
        warehouse, inputs.contract_metrics(spark, large_sample_dir)
    )
    best, *others = tuned.read("settings").orderBy(desc("is_best")).collect()
    grid = {(Decimal(rate), depth) for rate in ("0.05", "0.1") for depth in (3, 6)}
    assert {row[:2] for row in (best, *others)} == grid
    assert best.is_best and all(row.cv_roc_auc <= best.cv_roc_auc for row in others)
    assert [row[5:] for row in others] == [(False, None, None, None)] * 3
    assert 0.67 <= best.test_roc_auc <= 0.9 and best.auc_band == auc_band(
        best.test_roc_auc
    )
    assert (
        tuned.report["test_rows"] >= 1000
        and tuned.report["trees"] == DEFAULTS.study.rounds
    )
    assert (
        tuned.report["features"] == list(FEATURES)
        and "expiry_date" in tuned.report["excluded_features"]
    )


@pytest.mark.parametrize(
    "progress", [[50, 100, 100] * 33, [100] * 150], ids=["too few", "one class"]
)
def test_skips_training_when_data_is_insufficient(spark, tmp_path, progress):
    contracts = [
        rows.staged(f"C{i}", status="On-Going", progress_pct=Decimal(pct))
        for i, pct in enumerate(progress)
    ]
    rows.write_table(tmp_path, "staged_contracts", contracts)
    for query in (
        modelling.delay_model_scores,
        modelling.delay_model_tuning,
        modelling.delay_feature_importance,
    ):
        assert query(spark, str(tmp_path)).collect() == []


def test_forecast_has_high_auc_without_leakage_from_target_release(spark, sample_dir):
    releases_df = read_table(spark, sample_dir, "raw_contracts")
    forecast = collect_by_key(
        forecast_delays(releases_df), "contract_id", "delayed_next", "delay_probability"
    )
    assert compute_pairwise_auc(forecast.values()) > 0.85

    is_latest = col("run_id") == releases_df.agg(F.max("run_id")).first()[0]
    all_finished_df = releases_df.withColumn(
        "progress", when(is_latest, 100.0).otherwise(col("progress"))
    )
    assert collect_by_key(
        forecast_delays(all_finished_df),
        "contract_id",
        "delayed_next",
        "delay_probability",
    ) == {
        contract_id: (False, pytest.approx(probability))
        for contract_id, (_, probability) in forecast.items()
    }
    assert forecast_delays(releases_df.filter(~is_latest)).collect() == []


@pytest.mark.parametrize("more_statuses", [0, 20_000])
def test_metrics_include_all_analysis_rows_regardless_of_size(
    spark, warehouse, awkward_dir, more_statuses
):
    contracts_df = inputs.build_curated_contracts(spark, awkward_dir)
    population = inputs.get_latest_population(spark, awkward_dir)
    extra_statuses_df = spark.range(more_statuses).selectExpr(
        "'status ' || id AS status_name", "false AS is_delayed"
    )
    curated = Curated(
        contracts_df.unionByName(extra_statuses_df, allowMissingColumns=True),
        population,
        "r1",
        DEFAULTS.as_of,
    )
    published = analyze(warehouse, curated, ModelSettings(rounds=5))
    output_dir = Path(warehouse.layer(layout.ANALYSIS).path, published.report["folder"])
    metrics = read_metrics(output_dir)
    findings = (output_dir / "findings.md").read_text()

    assert metrics["summary"][0]["ongoing"] == metrics["model"][0]["population"]
    assert (
        metrics["lineage"][0]["curated_run_id"] == "r1"
        and len(metrics["status_counts"]) > more_statuses
    )
    assert {section: len(records) for section, records in metrics.items()} == {
        "lineage": 1,
        "model": 1,
        **{
            name: table.rows
            for name, table in published.tables.items()
            if name != "metrics"
        },
    }
    assert {
        "regional_delay_rates",
        "per_capita",
        "cost_histogram",
        "feature_importance",
    } < metrics.keys()
    assert "has the highest delay rate" in findings and "It leans most on" in findings
