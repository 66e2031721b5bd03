"""Exact binary classification metrics, computed for multiple models in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from worksledger.models.features import LABEL
from worksledger.operators.delays import ongoing
from worksledger.operators.joins import combine_summaries
from worksledger.operators.ordering import with_running_total

# Qualitative ROC AUC ratings by exclusive upper bound, followed by the rating for anything higher.
AUC_BANDS = ((0.6, "little better than chance"), (0.7, "weak"), (0.8, "moderate"))
BEST_AUC_BAND = "strong"
OLD_CONTRACT_YEARS = 3


def roc_auc(
    scored_df: DataFrame,
    score_col: str,
    label_col: str = LABEL,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute ROC AUC per group: the fraction of positive-negative pairs ranked correctly, with ties counting half.

    Avoids a pairwise join by multiplying the positives at each score by the running total of negatives below it.
    The result is null if either class is empty.
    """
    counts_df = scored_df.groupBy(*groups, score_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    cumulative_df = with_running_total(counts_df, [score_col], col("negatives"), groups)
    positives = col("positives").cast("decimal(18,0)")
    doubled_u_statistic = F.sum(
        positives * (col("total_before") * 2 + col("negatives"))
    )
    num_pairs = F.sum(positives) * F.sum("negatives")
    auc = try_divide(doubled_u_statistic.cast("double"), num_pairs.cast("double") * 2)
    return cumulative_df.groupBy(*groups).agg(auc.alias("roc_auc"))


def confusion_matrix(
    scored_df: DataFrame, predicted: Column, label_col: str = LABEL
) -> DataFrame:
    """Return one row with the confusion matrix counts and balanced accuracy (the mean recall of both classes)."""
    actual = col(label_col)
    true_positives = count_if(predicted & actual)
    true_negatives = count_if(~predicted & ~actual)
    recall_sum = try_divide(true_positives, count_if(actual)) + try_divide(
        true_negatives, count_if(~actual)
    )
    return scored_df.agg(
        true_positives.alias("true_positives"),
        count_if(predicted & ~actual).alias("false_positives"),
        true_negatives.alias("true_negatives"),
        count_if(~predicted & actual).alias("false_negatives"),
        (recall_sum / 2).alias("balanced_accuracy"),
    )


def evaluate(
    scored_df: DataFrame, score_col: str, predicted: Column, label_col: str = LABEL
) -> DataFrame:
    """Return the confusion matrix and ROC AUC in one row."""
    return combine_summaries(
        confusion_matrix(scored_df, predicted, label_col),
        roc_auc(scored_df, score_col, label_col),
    )


def evaluate_age_baseline(contracts_df: DataFrame, year: int) -> DataFrame:
    """Evaluate a baseline that predicts delay for ongoing contracts from their age alone."""
    age = year - col("infra_year").cast("decimal(20,0)")
    with_age_df = (
        ongoing(contracts_df)
        .filter(col("infra_year").isNotNull())
        .withColumn("age", age)
    )
    return evaluate(with_age_df, "age", col("age") >= OLD_CONTRACT_YEARS)


def auc_band(auc: float) -> str:
    """Return the qualitative rating for a ROC AUC."""
    return next(
        (rating for upper_bound, rating in AUC_BANDS if auc < upper_bound),
        BEST_AUC_BAND,
    )
