"""Permutation importance: the drop in held-out ROC AUC when one feature is permuted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from worksledger.functions.nested import record
from worksledger.models.boosting import PROBABILITY_COLUMN, BoostedTrees
from worksledger.models.evaluation import roc_auc
from worksledger.models.features import FEATURES, LABEL, SEED
from worksledger.operators.ordering import with_rank
from worksledger.operators.sampling import sampling_hash, sampling_bucket
from worksledger.sources.scratch import materialize

REPEATS = 5
UNSHUFFLED = 0
IMPORTANCE_SCHEMA = "feature string, repeats int, importance double, importance_std double, importance_rank int"


def with_permuted_rows(examples: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Pair each row with a ``donor`` row from a random permutation of all rows, once per ``repeat``.

    Rows are ranked by one seeded hash as recipients and by a different hash per repeat as donors,
    then joined on rank. This gives a global permutation while each task processes only a range of it.
    """
    repeat = explode(sequence(lit(UNSHUFFLED), lit(repeats))).alias("repeat")
    replicated = examples.select("contract_id", struct("*").alias("row"), repeat)
    sort_hash = sampling_hash("contract_id", sampling_hash("repeat", seed))
    ranked = with_rank(
        replicated,
        [sort_hash, "contract_id"],
        "rank",
        ["repeat"],
        ranges=sampling_bucket(sort_hash),
    )
    recipients = ranked.filter(col("repeat") == UNSHUFFLED).select("rank", "row.*")
    donors = ranked.filter(col("repeat") != UNSHUFFLED).select(
        "rank", "repeat", col("row").alias("donor")
    )
    return recipients.join(donors, "rank").drop("rank")


def permutation_importance(
    model: BoostedTrees, held_out: DataFrame, repeats: int = REPEATS, seed: int = SEED
) -> DataFrame:
    """Return the mean and standard deviation of each feature's ROC AUC drop, scoring all permutations in one job."""
    examples = held_out.select("contract_id", LABEL, *FEATURES)
    swaps = {
        name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
        for name in FEATURES
    }
    permuted = (
        with_permuted_rows(examples, repeats, seed)
        .withColumn("feature", explode(lit(list(FEATURES))))
        .withColumns(swaps)
        .drop("donor")
    )
    baseline = examples.withColumns({"repeat": lit(UNSHUFFLED), "feature": lit("")})
    scored = model.score(permuted.unionByName(baseline))
    auc_scores = materialize(
        roc_auc(scored, PROBABILITY_COLUMN, groups=["feature", "repeat"])
    )

    is_baseline = col("repeat") == UNSHUFFLED
    summaries = (
        auc_scores.filter(~is_baseline)
        .withColumn(
            "fall",
            auc_scores.filter(is_baseline).select("roc_auc").scalar() - col("roc_auc"),
        )
        .groupBy("feature")
        .agg(
            avg("fall").alias("importance"), stddev_pop("fall").alias("importance_std")
        )
    )
    # There is only one summary per feature, so it is safe to collect and sort them in a single array.
    ranking = sort_array(
        collect_list(
            record(order=-col("importance"), summary=struct(*summaries.columns))
        )
    )
    return (
        summaries.agg(ranking.alias("ranking"))
        .select(posexplode("ranking.summary").alias("index", "summary"))
        .select(
            "summary.feature",
            lit(repeats).alias("repeats"),
            "summary.importance",
            "summary.importance_std",
            (col("index") + 1).alias("importance_rank"),
        )
    )
