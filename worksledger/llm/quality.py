"""Rule-based document quality filtering with a failure bitmask.

Each text is scanned once. Its metrics and one bit per failed rule are stored in a metrics table about
a hundred times smaller than the corpus. A policy is a versioned mask over those bits, so changing the
policy or running a rule ablation never rescans the text.

Words are delimited by ASCII whitespace. Null or empty text has all-zero metrics and fails only
``too_few_words``. The shape rules follow Rae et al., "Scaling Language Models" (2021).
``abuse_bits`` sums the learned lexicon scores of a text's distinct words. ``n_abuse_uses`` and
``abuse_use_bits`` count every occurrence, so they grow with text length. All three are zero without a lexicon.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    struct,
    when,
)

from worksledger.llm.documents import pack_rows, sanitise_text
from worksledger.llm.insults import (
    ENGLISH_INSULTS,
    WHITESPACE,
    Lexicon,
    extract_normalised_words,
)
from worksledger.llm.workers import map_texts

SYMBOLS = b"#*$%&|<>"
UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
CONTROL_BYTES = bytes(code for code in range(32) if code not in WHITESPACE)
# Excluding UTF-8 continuation bytes leaves exactly one byte per code point.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}".encode()
BULLETS = (b"- ", b"* ", "\N{BULLET}".encode())
ELLIPSES = (b"...", "\N{HORIZONTAL ELLIPSIS}".encode())


class QualityMetrics(NamedTuple):
    """Per-document metrics that the quality rules are evaluated against."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_dup_line_words: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_alphabetic_words: int
    top_word_count: int
    n_capitals: int
    n_digits: int
    n_garbled: int
    n_placeholders: int
    n_insults: int
    abuse_bits: int
    n_abuse_uses: int
    abuse_use_bits: int


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that is true when a document fails. Never reuse a bit for another rule."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "few_alphabetic_words", "100 * n_alphabetic_words < 80 * n_words"),
    Rule(5, "repeated_lines", "100 * n_dup_line_words > 30 * n_words"),
    Rule(6, "mostly_bullets", "n_lines > 1 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule(
        7,
        "trailing_off",
        "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines",
    ),
    Rule(8, "dominant_word", "100 * top_word_count > 30 * n_words"),
    Rule(9, "shouting", "100 * n_capitals > 50 * word_chars"),
    Rule(10, "mostly_digits", "100 * n_digits > 30 * word_chars"),
    Rule(11, "garbled", "100 * n_garbled > word_chars"),
    Rule(12, "placeholder_text", "n_placeholders > 0"),
    Rule(13, "abusive", "n_insults >= 3 AND 200 * n_insults > n_words"),
    # 13 bits of evidence raise prior odds of 1:8 to about 1000:1. Long texts accumulate some by chance.
    Rule(14, "abusive_by_lexicon", "abuse_bits >= 13 AND 40 * abuse_bits > n_words"),
    # Distinct terms saturate in long texts, so also count repeats once there are too many to be accidental.
    Rule(
        15,
        "abusive_repeatedly",
        "n_abuse_uses >= 3 AND abuse_use_bits >= 13 AND 40 * abuse_use_bits > n_words",
    ),
)


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. Published versions are immutable; add a new version instead."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return reduce(operator.or_, (rule.mask for rule in self.rules), 0)

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = Policy(1, RULES[:2])
SHAPE_POLICY = Policy(2, RULES[:11])
CONTENT_POLICY = Policy(3, RULES[:14])
LEXICON_POLICY = Policy(4, RULES[:15])
CURRENT_POLICY = Policy(5, RULES[:16])


def measure(text: bytes, lexicon: Lexicon | None = None) -> QualityMetrics:
    """Compute metrics for UTF-8 text. Blank lines are ignored; a line equal to an earlier one is a duplicate."""
    words = text.split()
    line_counts = Counter(line for line in text.split(b"\n") if line.strip())
    alphabetic_words = extract_normalised_words(text)
    lexicon_matches = (
        list(filter(lexicon.__contains__, alphabetic_words)) if lexicon else []
    )

    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    return QualityMetrics(
        n_words=len(words),
        word_chars=len(text) - count_bytes(WHITESPACE + UTF8_CONTINUATION_BYTES),
        n_symbols=count_bytes(SYMBOLS),
        n_dup_lines=line_counts.total() - len(line_counts),
        n_repeat_words=_count_words_in_repeated_trigrams(words),
        n_lines=line_counts.total(),
        n_dup_line_words=sum(
            len(line.split()) * (count - 1)
            for line, count in line_counts.items()
            if count > 1
        ),
        n_bullet_lines=sum(
            count
            for line, count in line_counts.items()
            if line.lstrip().startswith(BULLETS)
        ),
        n_ellipsis_lines=sum(
            count
            for line, count in line_counts.items()
            if line.rstrip().endswith(ELLIPSES)
        ),
        n_alphabetic_words=len(alphabetic_words),
        top_word_count=max(Counter(words).values(), default=0),
        n_capitals=count_bytes(UPPERCASE_BYTES),
        n_digits=count_bytes(DIGITS),
        n_garbled=count_bytes(CONTROL_BYTES) + text.count(REPLACEMENT_CHARACTER),
        n_placeholders=text.lower().count(b"lorem ipsum"),
        n_insults=sum(map(ENGLISH_INSULTS.__contains__, alphabetic_words)),
        abuse_bits=sum(lexicon[term] for term in set(lexicon_matches)),
        n_abuse_uses=len(lexicon_matches),
        abuse_use_bits=sum(lexicon[term] for term in lexicon_matches),
    )


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(trigram_counts.__getitem__, trigrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def write_quality_metrics(
    docs: DataFrame,
    path: str,
    rules: Sequence[Rule] = RULES,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Write and return ``doc_id``, the ``QualityMetrics`` fields and ``failure_bits`` for each input row."""
    evaluated = _evaluate_rules(docs.select("doc_id", "text"), rules, lexicon)
    metrics = evaluated.select("row.doc_id", *QualityMetrics._fields, "failure_bits")
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the comma-separated ``failed_rules`` and the ``policy_version``."""
    failed_rule_names = (
        when(col("failure_bits").bitwiseAND(rule.mask) != 0, rule.name)
        for rule in policy.rules
    )
    return metrics.withColumns(
        {
            "kept": policy.keeps(),
            "failed_rules": concat_ws(",", *failed_rule_names),
            "policy_version": lit(policy.version),
        }
    )


def ablate(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Count the documents that fail each rule, and the documents and words recovered by removing that rule.

    ``overlaps`` is a bitmask of the other rules that fail on at least one of the same documents.
    """
    failure_patterns = metrics.groupBy(policy.failures().alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        struct(lit(rule.name).alias("rule"), lit(rule.mask).alias("mask"))
        for rule in policy.rules
    ]
    bits, mask = col("bits"), col("mask")
    fails_rule = bits.bitwiseAND(mask) != 0
    is_only_failure = bits == mask
    return (
        failure_patterns.select("*", inline(array(*rule_structs)))
        .groupBy("rule")
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias(
                "failed_documents"
            ),
            F.sum(when(is_only_failure, col("documents")).otherwise(0)).alias(
                "regained_documents"
            ),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            bit_or(when(fails_rule, bits.bitwiseXOR(mask)).otherwise(0)).alias(
                "overlaps"
            ),
        )
    )


def drop_rejected(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, lexicon: Lexicon | None = None
) -> DataFrame:
    """Return the input rows that pass the policy. Metrics are computed inline, which avoids a shuffle."""
    return (
        _evaluate_rules(docs, policy.rules, lexicon)
        .filter(policy.keeps())
        .select("row.*")
    )


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule], lexicon: Lexicon | None
) -> DataFrame:
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) != len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    return_type = pa.struct([(name, pa.int64()) for name in QualityMetrics._fields])
    metrics = map_texts(
        sanitise_text().cast("binary"), partial(measure, lexicon=lexicon), return_type
    )
    with_metrics = pack_rows(docs, metrics.alias("measured"))
    rule_bits = (when(expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules)
    failure_bits = reduce(Column.bitwiseOR, rule_bits, lit(0).cast("long"))
    return with_metrics.select("row", "measured.*").withColumn(
        "failure_bits", failure_bits
    )
