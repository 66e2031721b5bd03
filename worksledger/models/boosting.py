"""Gradient-boosted trees with missing-value handling and grouping of infrequent categories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from worksledger.functions.numeric import is_finite
from worksledger.functions.text import holds
from worksledger.models.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SEED,
    FrequentCategories,
)
from worksledger.settings import DEFAULTS
from worksledger.sources.scratch import materialize

PROBABILITY_COLUMN = "delay_probability"
# Imputed for missing numeric values. It is below every real value and is paired with an indicator column.
MISSING_VALUE_SENTINEL = -1e30
MIN_LEAF_ROWS = 20
MIN_LEAF_SHARE = 0.01
BINS = 32
# Each level of each tree is a pass over the data, so tasks need enough rows to justify the scheduling overhead.
MIN_TASK_ROWS = 20_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one training run, which fits ``rounds`` trees on all input rows."""

    learning_rate: float = 0.1
    max_depth: int = 6
    rounds: int = DEFAULTS.study.rounds


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes feature columns and assembles them into the model's feature vector."""

    numbers: Sequence[str]
    pools: FrequentCategories

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numbers: Sequence[str] = NUMERIC_FEATURES,
        categories: Sequence[str] = CATEGORICAL_FEATURES,
        slots: int = DEFAULTS.study.kept_categories,
    ) -> FeatureEncoder:
        return cls(numbers, FrequentCategories.fit(train_df, slots, categories))

    def with_vector(self, df: DataFrame) -> DataFrame:
        nominal = {"ml_attr": {"type": "nominal", "num_vals": self.pools.slots}}
        feature_cols = [
            self.pools.slot(name)
            .cast("double")
            .alias(f"_slot_{name}", metadata=nominal)
            for name in self.pools.kept
        ]
        for name in self.numbers:
            value = col(name).cast("double")
            is_valid = holds(is_finite(value))
            feature_cols.append(
                when(is_valid, value)
                .otherwise(MISSING_VALUE_SENTINEL)
                .alias(f"_value_{name}")
            )
            feature_cols.append(is_valid.alias(f"_known_{name}"))
        encoded_df = df.select("*", *feature_cols)
        feature_names = encoded_df.columns[len(df.columns) :]
        return (
            VectorAssembler(inputCols=feature_names, outputCol="features")
            .transform(encoded_df)
            .drop(*feature_names)
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted classifier and the feature encoder used to train it."""

    encoder: FeatureEncoder
    trees: GBTClassificationModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        encoder: FeatureEncoder,
        params: BoostingParams,
        label_col: str = LABEL,
    ) -> BoostedTrees:
        classifier = GBTClassifier(
            stepSize=params.learning_rate,
            maxDepth=params.max_depth,
            maxIter=params.rounds,
            maxBins=max(BINS, encoder.pools.slots),
            minInstancesPerNode=MIN_LEAF_ROWS,
            minWeightFractionPerNode=MIN_LEAF_SHARE,
            seed=SEED,
        )
        encoded_df = encoder.with_vector(train_df).select(
            "features", col(label_col).cast("double").alias("label")
        )
        # Checkpoint to truncate the lineage, which would otherwise be sent with each of the many training tasks.
        return cls(
            encoder,
            classifier.fit(
                materialize(encoded_df.coalesce(train_df.count() // MIN_TASK_ROWS + 1))
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the probability of the positive class."""
        predictions_df = self.trees.transform(self.encoder.with_vector(df))
        return predictions_df.select(
            *df.columns, vector_to_array("probability")[1].alias(PROBABILITY_COLUMN)
        )
