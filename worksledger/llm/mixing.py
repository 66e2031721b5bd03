"""Mix sources to target weights using hash thresholds, without sorting or shuffling documents.

Each document gets a sampling key (``draw``) by hashing its id. If a source's target is 2.3 times its
size, every document is emitted twice, plus a third time if its key is below the threshold that covers
0.3 of the source's words. Thresholds are computed from word-count histograms by source and sampling key.
Sampling is deterministic and nested: a mix with a smaller budget is a subset of any mix with a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from worksledger.llm.cuts import KEY_BITS, find_weighted_cutoffs
from worksledger.llm.documents import materialise, pack_rows, sanitise_text
from worksledger.operators.joins import join_lookup
from worksledger.operators.ordering import with_rank

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SEED = 42


def measure_documents(
    docs: DataFrame, size: Column | None = None, seed: int = SEED
) -> DataFrame:
    """Materialise each row's ``doc_id``, ``source``, ``size`` (word count by default), join key and sampling key."""
    size = (
        regexp_count(sanitise_text(), lit(WORD))
        if size is None
        else coalesce(size, lit(0))
    )
    return materialise(
        docs.select(
            "doc_id",
            "source",
            size.cast("long").alias("size"),
            _source_join_key(),
            _sampling_key(seed),
        ),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    ranked = with_rank(
        sizes.select("source").distinct(), [col("source").asc_nulls_last()], "rank"
    )
    weights = lit([float(weight) for weight in pattern])
    return ranked.select(
        "source",
        weights[((col("rank") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``whole_copies`` and ``threshold`` per ``budget`` and ``source``.

    A budget is a fraction of the total corpus size. It is allocated in proportion to each source's
    ``weight``, capped at ``max_repeats`` times the source's size. Any excess is redistributed by weight
    to sources with remaining capacity. Null is treated as a regular source. Sources with no positive
    weight or no words get a zero target, and a source listed more than once uses its maximum weight.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "mixing needs budgets that are not negative and at least one repeat"
        )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").alias("weight")
    )
    sources = (
        sizes.groupBy("pool", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "pool", "left")
    )
    sources = materialise(
        sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
    )
    targets = reduce(
        DataFrame.union,
        (_allocate_targets(sources, budget, max_repeats) for budget in set(budgets)),
    )

    source_size = col("source_size")
    targets = targets.withColumn(
        "whole_copies", coalesce(floor(try_divide("target", source_size)), lit(0))
    )
    search_ranges = targets.select(
        "pool",
        "budget",
        (col("target") - col("whole_copies") * source_size).alias("goal"),
        lit(0).cast("long").alias("low"),
        lit((1 << KEY_BITS) - 1).alias("high"),
        source_size.alias("weight"),
    )
    cutoffs = find_weighted_cutoffs(
        sizes, search_ranges.filter(col("goal") > 0), "pool", col("draw"), col("size")
    )
    plan = targets.join(cutoffs, ["pool", "budget"], "left").withColumn(
        "threshold", coalesce("cut", lit(0))
    )
    return materialise(plan.drop("cut"), "mix-plan")


def count_copies(sizes: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Join the plan for the given budget and add the number of ``copies`` to emit for each row.

    Documents are never split, so a source misses its target by at most half a document. Rows with the
    same id share a sampling key and count as one document; rows with a null id are hashed by text.
    """
    joined = join_lookup(
        sizes, plan.filter(col("budget") == budget).drop("source"), ["pool"]
    )
    copies = col("whole_copies") + (col("draw") < col("threshold")).cast("int")
    return joined.withColumn("copies", coalesce(copies, lit(0)).cast("int"))


def sample_mix(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Replicate each row according to ``count_copies``. Use the same ``seed`` as for ``measure_documents``."""
    with_copies = count_copies(
        pack_rows(docs, _source_join_key(), _sampling_key(seed)), plan, budget
    )
    return with_copies.select(
        "row", explode(array_repeat(lit(0), col("copies")))
    ).select("row.*")


def _source_join_key() -> Column:
    """Build a non-null join key from ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "pool"
    )


def _sampling_key(seed: int) -> Column:
    hashed = when(isnull("doc_id"), xxhash64("text", lit(seed))).otherwise(
        xxhash64("doc_id", lit(seed))
    )
    return shiftrightunsigned(hashed, 64 - KEY_BITS).alias("draw")


def _allocate_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources (water-filling)."""
    weight = col("weight")
    capacity = col("source_size") * max_repeats
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= capacity
        # Decimal sums are order-independent, which keeps reruns bit-for-bit reproducible.
        uncapped_weight_sum = F.sum(when(~is_capped, weight.cast("decimal(38,18)")))
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"), F.sum(when(is_capped, capacity)), uncapped_weight_sum
        ).first()
        next_size_per_weight = (
            (budget * total_size - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources.withColumns(
                {
                    "budget": lit(float(budget)),
                    "target": least(weight * size_per_weight, capacity),
                }
            )
        size_per_weight = next_size_per_weight
