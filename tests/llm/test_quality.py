"""Tests for quality metrics, filtering policies and rule ablations."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_by_key, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from worksledger.llm import quality
from worksledger.llm.queries import quality_verdicts

WORDS = prose(1).split()
# One text per rule, constructed to fail that rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": prose(2, 49),
    "repeated_phrases": prose(3, 40) + " " + prose(3, 40),
    "odd_word_length": " ".join(word * 3 for word in WORDS),
    "many_symbols": " ".join(f"{word}#" for word in WORDS),
    "few_alphabetic_words": " ".join(WORDS + [str(number) for number in range(40)]),
    "repeated_lines": "\n".join(f"read more\n{word}" for word in WORDS),
    "mostly_bullets": "\n".join(f"- {prose(seed, 12)}" for seed in range(10)),
    "trailing_off": "\n".join(f"{prose(seed, 12)}..." for seed in range(10)),
    "dominant_word": " buy ".join(WORDS),
    "shouting": prose(5).upper(),
    "mostly_digits": " ".join(f"{word}123" for word in WORDS),
    "garbled": prose(6).replace("e", "\N{REPLACEMENT CHARACTER}"),
    "placeholder_text": f"Lorem ipsum {prose(7)}",
    "abusive": f"{prose(8)} you stupid, worthless idiot!",
    "abusive_by_lexicon": f"{prose(11)} Grumpfwicht!",
    "abusive_repeatedly": " Grumpfwicht! ".join(
        prose(seed, 200) for seed in range(12, 16)
    ),
}


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("ab é#漢\n\r\t\x0b\x1c\x85\xa0", max_size=60))
def test_base_metrics_match_reference(text):
    assert quality.measure(text.encode())[:5] == compute_expected_metrics(text)


def test_each_rule_flags_its_violation_and_passes_clean_text(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            *FAILING_TEXT_BY_RULE.values(),
            prose(9, 50),
            f"{prose(10)} took out the trash",
        ],
    )
    metrics_df = quality.write_quality_metrics(
        docs_df, str(tmp_path / "ledger"), lexicon={b"grumpfwicht": 13}
    )
    failed_rules = collect_by_key(
        quality.apply_policy(metrics_df), "doc_id", "failed_rules"
    )
    assert list(FAILING_TEXT_BY_RULE) == [rule.name for rule in quality.RULES]
    assert all(
        name in failed_rules[doc_id].split(",")
        for doc_id, name in enumerate(FAILING_TEXT_BY_RULE)
    )
    assert (
        failed_rules[len(FAILING_TEXT_BY_RULE)]
        == failed_rules[len(FAILING_TEXT_BY_RULE) + 1]
        == ""
    )


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    short_uppercase_text = FAILING_TEXT_BY_RULE["too_few_words"].upper()
    docs_df = documents(
        spark,
        [
            prose(1),
            FAILING_TEXT_BY_RULE["shouting"],
            FAILING_TEXT_BY_RULE["shouting"],
            short_uppercase_text,
            FAILING_TEXT_BY_RULE["abusive"],
        ],
    )
    metrics_df = quality.write_quality_metrics(docs_df, str(tmp_path / "ledger"))
    policies = (quality.BASE_POLICY, quality.SHAPE_POLICY, quality.CURRENT_POLICY)
    assert [
        quality.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in policies
    ] == [4, 2, 1]
    ablation_by_rule = {
        row.rule: row[1:] for row in quality.ablate(metrics_df).collect()
    }
    assert ablation_by_rule["shouting"] == (3, 2, 240, 1)
    assert ablation_by_rule["too_few_words"] == (1, 0, 0, 1 << 9)
    assert ablation_by_rule["garbled"] == (0, 0, 0, 0)


def test_quality_verdicts_handles_edge_cases_and_base_threshold_boundaries(
    spark, tmp_path
):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(3, 49),
        prose(3, 50),
        half_repeated,
        f"{prose(1, 25)} {prose(2, 49)} {prose(1, 25)}",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(quality_verdicts(spark, str(tmp_path)).collect())
    assert [tuple(row[1:6]) for row in actual] == [
        compute_expected_metrics(text or "") for text in texts
    ]
    assert [row.base_failed for row in actual[-4:]] == [True, False, False, True]
    assert actual[0].failed_rules == "too_few_words"


def test_drop_rejected_preserves_valid_rows_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, None)])
    )
    filtered_df = quality.drop_rejected(docs_df)
    assert (
        filtered_df.collect() == docs_df.collect()[:3]
        and filtered_df.columns == docs_df.columns
    )
    assert "Exchange" not in physical_plan(filtered_df)
    assert quality.drop_rejected(docs_df.limit(0)).collect() == []


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.drop_rejected(
            documents(spark, []),
            quality.Policy(9, (quality.RULES[0], quality.Rule(0, "x", "true"))),
        )


def test_current_policy_agrees_with_labels(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet").filter(
        "toxic = 0"
    )
    verdicts_df = (
        quality_verdicts(spark, large_sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = collect_by_key(
        verdicts_df.selectExpr("quality", "int(kept) AS kept").groupBy("quality").avg(),
        "quality",
        "avg(kept)",
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.01
