"""Queries for delay model features, training and evaluation, and for forecasting the next release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worksledger.models import features
from worksledger.models.evaluation import evaluate_age_baseline
from worksledger.models.forecast import forecast_delays
from worksledger.models.importance import IMPORTANCE_SCHEMA, permutation_importance
from worksledger.models.study import SCORES_SCHEMA, DelayExperiment
from worksledger.plans.analysis import tune_delay_model
from worksledger.queries.inputs import contract_metrics
from worksledger.settings import DEFAULTS, Settings
from worksledger.sources.layers import Warehouse
from worksledger.sources.tables import read_table, create_summary_table


def delay_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the label and nine features per ongoing contract. To avoid leakage, no feature defines the label."""
    return features.delay_features(contract_metrics(spark, data_dir, settings))


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split ongoing contracts into train and test sets (80/20 by default), stratified by the delay label."""
    labels_df = delay_features(spark, data_dir, settings).select(
        "contract_id", features.LABEL
    )
    return features.with_split(labels_df, settings.study.test_share)


def capped_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode category and region with capped cardinality (ten by default), grouping rare values in the last index."""
    features_df = delay_features(spark, data_dir, settings)
    return features.FrequentCategories.fit(
        features_df, settings.study.kept_categories
    ).encode(features_df)


def delay_model_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score every ongoing contract."""
    experiment = DelayExperiment.of(
        contract_metrics(spark, data_dir, settings), settings.study
    )
    return (
        create_summary_table(spark, [], SCORES_SCHEMA)
        if experiment is None
        else experiment.scores(experiment.fit())
    )


def delay_model_tuning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune hyperparameters with cross-validation and evaluate the best model on the test set."""
    contracts_df = contract_metrics(spark, data_dir, settings)
    return tune_delay_model(
        Warehouse.scratch(spark), contracts_df, settings.study
    ).read("settings")


def delay_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank features by permutation importance, measured as the drop in ROC AUC on the test set."""
    experiment = DelayExperiment.of(
        contract_metrics(spark, data_dir, settings), settings.study
    )
    if experiment is None:
        return create_summary_table(spark, [], IMPORTANCE_SCHEMA)
    return permutation_importance(experiment.fit(), experiment.held_out)


def score_evaluation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the baseline that predicts delay from contract age alone."""
    return evaluate_age_baseline(
        contract_metrics(spark, data_dir, settings), settings.as_of.year
    )


def delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast delays in the latest release (N) from release N-1, with a model trained on the N-2 to N-1 transition."""
    return forecast_delays(read_table(spark, data_dir, "raw_contracts", spread=True))
