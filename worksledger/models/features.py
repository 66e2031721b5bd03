"""Feature engineering for the contract delay model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    inline,
    lit,
    log1p,
    when,
)

from worksledger.functions.nested import record
from worksledger.operators.delays import ongoing, or_unknown
from worksledger.operators.sampling import stratified_split
from worksledger.session import run_in_parallel
from worksledger.settings import DEFAULTS

LABEL = "is_delayed"
SEED = 42

# The model's features, and the columns excluded to prevent target leakage: they either define the label
# or hold the timeline it is derived from.
NUMERIC_FEATURES = (
    "log_project_cost",
    "log_abc_php",
    "award_to_abc_pct",
    "bidder_count",
    "contractor_count",
    "is_joint_venture",
    "infra_year",
)
CATEGORICAL_FEATURES = ("category", "region")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
EXCLUDED_COLUMNS = (
    "status_name",
    "physical_accomplishment",
    "start_date",
    "completion_date",
    "contract_effectivity_date",
    "expiry_date",
    "date_of_award",
    "delay_as_of_date",
)

INFREQUENT_CATEGORY = "__infrequent__"


def _log_amount(col_name: str) -> Column:
    amount = col(col_name).cast("double")
    return log1p(when(amount < 0, 0.0).otherwise(amount)).alias(f"log_{col_name}")


def delay_features(contracts_df: DataFrame) -> DataFrame:
    """Return the label and features of each ongoing contract. Missing numeric values are not imputed."""
    derived_df = ongoing(contracts_df).select(
        "*", _log_amount("project_cost"), _log_amount("abc_php")
    )
    numeric_cols = (col(name).cast("double") for name in NUMERIC_FEATURES)
    return derived_df.select(
        "contract_id", LABEL, *numeric_cols, *map(or_unknown, CATEGORICAL_FEATURES)
    )


def with_split(
    df: DataFrame, test_fraction: float = DEFAULTS.study.test_share
) -> DataFrame:
    """Add a stratified split that holds out a fraction of each class as 'test'."""
    return stratified_split(df, "contract_id", LABEL, test_fraction, SEED)


@dataclass(frozen=True)
class FrequentCategories:
    """Indexes the most frequent values of each categorical feature. All other values map to the last index."""

    kept: Mapping[str, Sequence[str]]
    slots: int

    @classmethod
    def fit(
        cls, df: DataFrame, slots: int, features: Sequence[str] = CATEGORICAL_FEATURES
    ) -> FrequentCategories:
        def get_top_values(feature: str) -> list[str]:
            counts_df = (
                df.groupBy(feature).count().orderBy(desc("count"), desc(feature))
            )
            return sorted(row[feature] for row in counts_df.take(slots - 1))

        top_values = run_in_parallel(
            df.sparkSession,
            *(lambda name=name: get_top_values(name) for name in features),
        )
        return cls(dict(zip(features, top_values)), slots)

    def slot(self, feature: str) -> Column:
        """Return the index of each row's category in the feature's one-hot encoding."""
        categories = lit(list(self.kept[feature])).cast("array<string>")
        position = array_position(categories, col(feature)).cast("int")
        return when(position > 0, position - 1).otherwise(self.slots - 1)

    def encode(self, df: DataFrame) -> DataFrame:
        """Return one row per contract and feature, with the encoded value and its category index."""
        encodings = (
            record(
                feature=lit(feature),
                encoded_value=when(
                    self.slot(feature) == self.slots - 1, INFREQUENT_CATEGORY
                ).otherwise(col(feature)),
                slot=self.slot(feature),
            )
            for feature in self.kept
        )
        return df.select("contract_id", inline(array(*encodings)))
