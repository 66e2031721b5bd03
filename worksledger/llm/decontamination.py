"""Detect benchmark items in a corpus, including variants with different numbers, names and units.

Documents and items are normalised to templates, and their token windows are joined by hash. Matches along
a diagonal form a passage. A long enough passage is contaminated if it is an exact copy or if its slots are
substituted consistently: wherever the item repeats a value, the document repeats one too. A variant must also
retain a few of the item's words or names, otherwise any sequence of numbers would match.

A Bloom filter built from the benchmark drops nearly all corpus windows before the join, with no false
negatives. Documents whose remaining windows cover too few tokens to be contaminated produce no votes, so
boilerplate shared by many items does not fan out across otherwise unrelated documents.
No text is shuffled, and the benchmark can be any size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from worksledger.llm.canonical import KIND_BITS, KIND_MASK, TokenKind, windows
from worksledger.llm.diagonals import merge_diagonals
from worksledger.llm.documents import (
    DOCUMENT_KEY,
    materialise,
    key_columns,
    key_join_condition,
    sanitise_text,
    exclude_by_key,
)

WINDOW_TOKENS = 8
# Items shorter than a full window use this smaller window size and must match in full.
SHORT_WINDOW_TOKENS = 5
MAX_SHIFT = 4
MIN_TOKENS = 13
MIN_OVERLAP_RATIO = 0.7
MIN_CONSISTENCY = 0.8
MIN_LITERAL_WORDS = 3

BLOOM_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 1 << 27
BLOOM_PROBE_SHIFTS = (0, 32)


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tokens: int = MIN_TOKENS,
    min_overlap_ratio: float = MIN_OVERLAP_RATIO,
    min_consistency: float = MIN_CONSISTENCY,
) -> DataFrame:
    """Return one row per passage that matches at least ``min_tokens`` or ``min_overlap_ratio`` of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. The result has the ``DOCUMENT_KEY`` columns, ``item_id``,
    ``first_token`` and ``last_token`` in the document, ``coverage`` of the item, ``consistency`` (the
    item's distinct slot values divided by the distinct substitutions) and ``changed_slots``. Duplicate
    rows in either input count once. Null items and items under five tokens never match, because they
    are indistinguishable from ordinary language.
    """
    benchmark_windows = materialise(
        _build_benchmark_windows(benchmark), "benchmark-windows"
    )
    count, window_sizes = benchmark_windows.agg(
        F.count("*"), collect_set(size("expected"))
    ).first()
    candidate_windows = windows(
        sanitise_text(),
        sorted(window_sizes),
        _build_bloom_filter(benchmark_windows, count),
    )
    doc_windows = (
        docs.select(*key_columns(), candidate_windows.alias("windows"))
        .withColumn("suspect_tokens", _count_covered_tokens(col("windows")))
        .select(*DOCUMENT_KEY, "suspect_tokens", inline("windows"))
    )
    item_length = col("item_tokens")
    required_tokens = least(
        lit(min_tokens),
        item_length,
        greatest(item_length * min_overlap_ratio, lit(WINDOW_TOKENS)),
    )
    matches = doc_windows.join(benchmark_windows, "hash").filter(
        col("suspect_tokens") >= required_tokens
    )
    pair_columns = [*DOCUMENT_KEY, "item_id", "item_hash", "item_tokens"]
    support = F.count("*").over(
        Window.partitionBy(*pair_columns, col("position") - col("place"))
    )
    votes = matches.withColumn("support", support).select(
        *pair_columns, explode(_build_token_votes()).alias("vote")
    )

    def count_distinct(
        predicate: Callable[[Column], Column], *fields: str, column: str = "aligned"
    ) -> Column:
        filtered_votes = F.filter(column, predicate)
        return size(
            array_distinct(
                transform(
                    filtered_votes, lambda vote: xxhash64(*map(vote.getField, fields))
                )
            )
        )

    def is_slot(vote: Column) -> Column:
        return vote["is_slot"]

    consistency = try_divide(
        count_distinct(is_slot, "expected"),
        count_distinct(is_slot, "expected", "found"),
    )
    merged_df = merge_diagonals(votes, pair_columns, lit(MAX_SHIFT)).withColumn(
        "aligned", _select_best_alignment(col("votes"))
    )
    passages = merged_df.withColumns(
        {
            "matched": size(array_distinct("votes.place")),
            "copied": count_distinct(
                lambda vote: vote["is_copy"], "place", column="votes"
            ),
            "literal_words": count_distinct(
                lambda vote: vote["is_literal"], "position"
            ),
            "consistency": coalesce(consistency, lit(1.0)),
        }
    )
    # One document window can match many positions in a repetitive item, so check the length on both sides.
    passages = passages.filter(
        size(array_distinct("votes.position")) >= required_tokens
    )
    is_variant = (col("matched") >= required_tokens) & (
        col("consistency") >= min_consistency
    )
    is_variant &= col("literal_words") >= MIN_LITERAL_WORDS
    return passages.filter((col("copied") >= required_tokens) | is_variant).select(
        *DOCUMENT_KEY,
        "item_id",
        array_min("votes.position").alias("first_token"),
        array_max("votes.position").alias("last_token"),
        (col("matched") / item_length).alias("coverage"),
        "consistency",
        count_distinct(lambda vote: vote["expected"] != vote["found"], "place").alias(
            "changed_slots"
        ),
    )


def contamination_report(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, the matching ``item_ids`` and match statistics for each input row."""
    summary_df = passages.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.count("*").alias("n_passages"),
        F.max("coverage").alias("coverage"),
        bool_or(col("changed_slots") > 0).alias("reparameterised"),
    )
    keys = docs.select(*key_columns()).alias("keys")
    summary_df = materialise(summary_df, "leaks")
    return keys.join(summary_df, key_join_condition(keys, summary_df), "left").select(
        keys["doc_id"],
        col("n_passages").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("n_passages", lit(0)).alias("n_passages"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_contaminated_passages``."""
    return exclude_by_key(docs, find_contaminated_passages(docs, benchmark))


def _build_benchmark_windows(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", "text").distinct()
    all_windows = windows(sanitise_text(), (SHORT_WINDOW_TOKENS, WINDOW_TOKENS))
    return (
        items.select(
            "item_id", xxhash64("text").alias("item_hash"), all_windows.alias("windows")
        )
        .select("item_id", "item_hash", inline("windows"))
        .filter((size("tokens") == WINDOW_TOKENS) | (col("n_tokens") < WINDOW_TOKENS))
        .withColumnsRenamed(
            {"n_tokens": "item_tokens", "position": "place", "tokens": "expected"}
        )
    )


def _count_covered_tokens(token_windows: Column) -> Column:
    """Count the token positions covered by at least one window in the array."""

    def get_positions(window: Column) -> Column:
        return sequence(
            window["position"], window["position"] + size(window["tokens"]) - 1
        )

    return size(array_distinct(flatten(transform(token_windows, get_positions))))


def _build_token_votes() -> Column:
    """Build one vote per token, comparing a document window with its matching benchmark window."""

    def get_word_hash(token: Column) -> Column:
        return shiftright(token, KIND_BITS)

    def build_vote(token: Column, offset: Column) -> Column:
        kind = token.bitwiseAND(KIND_MASK)
        doc_word_hash = get_word_hash(col("tokens")[offset])
        return struct(
            (col("position") + offset).alias("position"),
            (col("place") + offset).alias("place"),
            get_word_hash(token).alias("expected"),
            doc_word_hash.alias("found"),
            (kind != TokenKind.WORD.value).alias("is_slot"),
            (
                kind.isin(TokenKind.WORD.value, TokenKind.NAME.value)
                & (get_word_hash(token) == doc_word_hash)
            ).alias("is_literal"),
            (
                transform("expected", get_word_hash)
                == transform("tokens", get_word_hash)
            ).alias("is_copy"),
            col("support"),
        )

    return transform("expected", build_vote)


def _select_best_alignment(votes: Column) -> Column:
    """For each item position, select the vote from the diagonal with the most matching windows.

    A list of similar entries also matches itself shifted by one entry, which would align the wrong values.
    """

    def add_sort_key(vote: Column) -> Column:
        return struct(
            vote["place"].alias("place"),
            (-vote["support"]).alias("rank"),
            vote.alias("vote"),
        )

    def deduplicate_by_place(sorted_votes: Column) -> Column:
        return F.filter(
            sorted_votes,
            lambda entry, index: ~entry["place"].eqNullSafe(
                get(sorted_votes, index - 1)["place"]
            ),
        )

    # Pass the sorted array as a lambda argument so the sort runs once rather than once per vote.
    return transform(
        array(sort_array(transform(votes, add_sort_key))), deduplicate_by_place
    )[0]["vote"]


def _build_bloom_filter(
    benchmark_windows: DataFrame, count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a membership test that accepts every benchmark hash. Saturation only sends more false positives to the join."""
    num_bits = min(
        1 << ((count + 1) * BLOOM_BITS_PER_WINDOW).bit_length(), MAX_FILTER_BITS
    )
    probes = array(
        *(
            shiftright("hash", shift).bitwiseAND(num_bits - 1)
            for shift in BLOOM_PROBE_SHIFTS
        )
    )
    nonzero_cells = (
        benchmark_windows.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_bitset = benchmark_windows.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bit_indices = (
            (hashes >> shift) & (num_bits - 1) for shift in BLOOM_PROBE_SHIFTS
        )
        return np.logical_and.reduce(
            [
                (broadcast_bitset.value[bit >> 6] >> (bit & 63)) & 1 == 1
                for bit in bit_indices
            ]
        )

    return might_contain
