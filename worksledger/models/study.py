"""Identify the features that distinguish delayed from on-schedule contracts within one snapshot.

The analysis is exploratory, not causal, and does not predict future delays. See ``forecast`` for forecasting.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce
from itertools import product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from worksledger.models.boosting import (
    PROBABILITY_COLUMN,
    BoostedTrees,
    BoostingParams,
    FeatureEncoder,
)
from worksledger.models.evaluation import auc_band, evaluate, roc_auc
from worksledger.models.features import (
    EXCLUDED_COLUMNS,
    FEATURES,
    LABEL,
    SEED,
    delay_features,
    with_split,
)
from worksledger.operators.ordering import with_rank
from worksledger.operators.sampling import sampling_hash, sampling_bucket
from worksledger.session import run_in_parallel
from worksledger.settings import DEFAULTS, ModelSettings
from worksledger.sources.scratch import materialize

MIN_CONTRACTS = 100
THRESHOLD = 0.5
# (learning rate, max depth) combinations for the grid search.
PARAM_GRID = tuple(product((0.05, 0.1), (3, 6)))
SCORES_SCHEMA = f"""
    contract_id string, {LABEL} boolean, split_name string, {PROBABILITY_COLUMN} double, predicted_delayed boolean"""


@dataclass(frozen=True)
class DelayExperiment:
    """Ongoing contracts as labelled examples, with one train/test split shared by every fit."""

    examples: DataFrame
    contracts: int
    delayed: int
    test_rows: int
    design: ModelSettings

    @classmethod
    def of(
        cls, contracts: DataFrame, config: ModelSettings = DEFAULTS.study
    ) -> DelayExperiment | None:
        """Build an experiment from curated contracts, or return None if there are too few or only one class."""
        examples = materialize(with_split(delay_features(contracts), config.test_share))
        counts = examples.agg(
            count("*"), count_if(LABEL), count_if(col("split_name") == "test")
        )
        total, delayed, test_rows = counts.first()
        return (
            cls(examples, total, delayed, test_rows, config)
            if total >= MIN_CONTRACTS and 0 < delayed < total
            else None
        )

    @property
    def training(self) -> DataFrame:
        return self.examples.filter(col("split_name") == "train")

    @property
    def held_out(self) -> DataFrame:
        return self.examples.filter(col("split_name") == "test")

    @cached_property
    def encoder(self) -> FeatureEncoder:
        return FeatureEncoder.fit(self.training, slots=self.design.kept_categories)

    @property
    def untuned(self) -> BoostingParams:
        return BoostingParams(rounds=self.design.rounds)

    def fit(self, params: BoostingParams | None = None) -> BoostedTrees:
        """Fit a model on the full training split, excluding held-out rows."""
        return BoostedTrees.fit(self.training, self.encoder, params or self.untuned)

    def scores(self, model: BoostedTrees) -> DataFrame:
        """Return each contract's label, split, delay probability and predicted class."""
        predicted = (col(PROBABILITY_COLUMN) > THRESHOLD).alias("predicted_delayed")
        return model.score(self.examples).select(
            "contract_id", LABEL, "split_name", PROBABILITY_COLUMN, predicted
        )

    def cross_validate(self) -> dict[BoostingParams, float | None]:
        """Return the mean ROC AUC of each ``PARAM_GRID`` entry over stratified folds of the training split."""
        grid = [
            BoostingParams(rate, depth, self.design.rounds)
            for rate, depth in PARAM_GRID
        ]
        n_folds = self.design.folds
        sort_hash = sampling_hash("contract_id", SEED + 2)
        encoder = self.encoder
        ranked = with_rank(
            self.training,
            [sort_hash, "contract_id"],
            "fold",
            [LABEL],
            ranges=sampling_bucket(sort_hash),
        )
        folds_df = materialize(ranked.withColumn("fold", col("fold") % n_folds))

        def score_fold(param_index: int, fold: int) -> DataFrame:
            model = BoostedTrees.fit(
                folds_df.filter(col("fold") != fold), encoder, grid[param_index]
            )
            scored = model.score(folds_df.filter(col("fold") == fold))
            return scored.select(
                lit(param_index).alias("setting"), "fold", LABEL, PROBABILITY_COLUMN
            )

        tasks = (
            partial(score_fold, param_index, fold)
            for param_index in range(len(grid))
            for fold in range(n_folds)
        )
        all_scores = reduce(
            DataFrame.union, run_in_parallel(folds_df.sparkSession, *tasks)
        )
        mean_auc_df = (
            roc_auc(all_scores, PROBABILITY_COLUMN, groups=["setting", "fold"])
            .groupBy("setting")
            .avg("roc_auc")
        )
        auc_by_index = dict(mean_auc_df.take(len(grid)))
        return {params: auc_by_index[index] for index, params in enumerate(grid)}

    def metrics(self, model: BoostedTrees, params: BoostingParams) -> dict[str, Any]:
        """Return the model configuration, dataset statistics and held-out evaluation metrics."""
        result = evaluate(
            model.score(self.held_out),
            PROBABILITY_COLUMN,
            col(PROBABILITY_COLUMN) > THRESHOLD,
        ).first()
        return {
            "population": self.contracts,
            "train_rows": self.contracts - self.test_rows,
            "test_rows": self.test_rows,
            "positive_rate_pct": float(
                round(Fraction(100 * self.delayed, self.contracts), 2)
            ),
            "learning_rate": params.learning_rate,
            "max_depth": params.max_depth,
            "test_share": self.design.test_share,
            "cv_folds": self.design.folds,
            "kept_categories": self.design.kept_categories,
            "trees": model.trees.getNumTrees,
            "test_roc_auc": result.roc_auc,
            "test_balanced_accuracy": result.balanced_accuracy,
            "auc_band": None if result.roc_auc is None else auc_band(result.roc_auc),
            "features": list(FEATURES),
            "excluded_features": list(EXCLUDED_COLUMNS),
        }


def select_best_params(cv_scores: dict[BoostingParams, float | None]) -> BoostingParams:
    """Return the parameters with the highest cross-validation score, taking the first on a tie."""
    return max(cv_scores, key=lambda params: cv_scores[params] or 0.0)
