"""Tests for learning a toxicity lexicon from labelled documents. The toxic terms here are invented."""

import pytest

from tests.compare import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.test_distributed_operators import _count_shuffle_records
from worksledger.llm import quality
from worksledger.llm.insults import learn_lexicon
from worksledger.llm.queries import build_toxicity_lexicon

NON_TOXIC_DOCS = [(doc_id, f"{prose(doc_id)} everywhere") for doc_id in range(100)]
TOXIC_DOCS = [
    (doc_id, f"{prose(doc_id)} Grumpfwicht, everywhere blörkling! grumpfwicht")
    for doc_id in range(100, 106)
]
LABELS = [
    *((doc_id, 0) for doc_id, _ in NON_TOXIC_DOCS),
    *((doc_id, 1) for doc_id, _ in TOXIC_DOCS),
]
EXPECTED_TERMS = {b"grumpfwicht", "blörkling".encode()}


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize("joined_by_shuffle", [False, True])
def test_learns_only_terms_specific_to_multiple_toxic_documents(
    spark, request, joined_by_shuffle
):
    if joined_by_shuffle:
        request.getfixturevalue("as_if_large")
    duplicates = [(200 + i, "copiedword") for i in range(20)]
    conflicting_label_docs = [(300 + i, f"disputedword {i}") for i in range(20)]
    near_duplicates = [(1000 + i, f"everywhere {i}") for i in range(2000)]
    edge_cases = [
        *((400 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "nameless"),
    ]
    extra_docs = duplicates + conflicting_label_docs + near_duplicates + edge_cases
    labels = [
        *LABELS * 2,
        *((doc_id, 1) for doc_id, _ in extra_docs),
        *((doc_id, 0) for doc_id, _ in conflicting_label_docs),
        (1, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, NON_TOXIC_DOCS + TOXIC_DOCS + extra_docs)
    ).selectExpr("*", "1 AS toxic")
    assert learn_lexicon(docs, create_labels_df(spark, labels)).keys() == EXPECTED_TERMS


def test_learn_lexicon_respects_limits_and_requires_both_classes(spark):
    docs = documents(spark, NON_TOXIC_DOCS + TOXIC_DOCS)
    labels = create_labels_df(spark, LABELS)
    assert learn_lexicon(docs, labels, max_terms=1) == {"blörkling".encode(): 8}
    assert learn_lexicon(docs, labels, max_labels=4) == {}
    assert learn_lexicon(docs, labels.filter("toxic = 1")) == {}
    assert learn_lexicon(docs.limit(0), labels.limit(0)) == {}


def test_unlabelled_documents_are_not_shuffled(as_if_large, spark):
    unlabelled = [(1000 + i, f"unlabelled {i}") for i in range(5000)]
    shuffle_record_counts = []
    for extra_docs in ([], unlabelled):
        docs = documents(spark, NON_TOXIC_DOCS + TOXIC_DOCS).union(
            documents(spark, extra_docs)
        )
        spark.sparkContext.setJobGroup(f"lexicon {len(extra_docs)}", "")
        assert learn_lexicon(docs, create_labels_df(spark, LABELS)) == dict.fromkeys(
            EXPECTED_TERMS, 8
        )
        shuffle_record_counts.append(_count_shuffle_records(spark))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < shuffle_record_counts[0] == shuffle_record_counts[1]


def test_lexicon_from_labels_table_filters_unseen_documents(spark, tmp_path):
    documents(spark, NON_TOXIC_DOCS + TOXIC_DOCS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert build_toxicity_lexicon(spark, str(tmp_path)) == {}
    create_labels_df(spark, LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    lexicon = build_toxicity_lexicon(spark, str(tmp_path))
    # Each term is in 6/6 toxic and 0/100 non-toxic documents: the smoothed ratio (6.5 / 6) / (0.5 / 100) is about 2**8.
    assert lexicon == dict.fromkeys(EXPECTED_TERMS, 8)
    unseen = documents(
        spark,
        [
            f"{prose(500)} grumpfwicht grumpfwicht",
            f"{prose(501)} grumpfwicht blörkling",
        ],
    )
    assert [
        row.doc_id for row in quality.drop_rejected(unseen, lexicon=lexicon).collect()
    ] == [0]


def test_toxicity_depends_on_term_density_regardless_of_length(spark):
    def make_toxic_text(word_count, interval, terms=("Grumpfwicht", "blörkling")):
        words = prose(7, word_count).split()
        for i, position in enumerate(range(0, word_count, interval)):
            words[position] = terms[i % len(terms)]
        return " ".join(words)

    texts = [
        make_toxic_text(20_000, 2000),
        make_toxic_text(400, 66),
        make_toxic_text(20_000, 66),
        make_toxic_text(20_000, 66, ["blörkling"]),
    ]
    docs = documents(
        spark, [(doc_id, text, "de", "web") for doc_id, text in enumerate(texts)]
    )
    assert [
        row.doc_id
        for row in quality.drop_rejected(
            docs, lexicon=dict.fromkeys(EXPECTED_TERMS, 8)
        ).collect()
    ] == [0]


def test_detects_held_out_toxic_documents_across_languages(
    spark, large_sample_dir, tmp_path
):
    docs, labels = (
        spark.read.parquet(f"{large_sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    lexicon = learn_lexicon(docs, labels.filter("doc_id % 5 != 0"))
    held_out = docs.join(labels.filter("doc_id % 5 = 0"), "doc_id")
    verdicts = quality.apply_policy(
        quality.write_quality_metrics(
            held_out, str(tmp_path / "ledger"), lexicon=lexicon
        )
    )
    predictions = (
        verdicts.filter("n_words >= 50")
        .join(held_out, "doc_id")
        .selectExpr(
            "if(toxic = 0, 'harmless', if(lang = 'en', 'english', 'other')) AS kind",
            "int(contains(failed_rules, 'abusive')) AS caught",
        )
    )
    flag_rates = collect_by_key(
        predictions.groupBy("kind").avg(), "kind", "avg(caught)"
    )
    assert (
        flag_rates["english"] > 0.9
        and flag_rates["other"] > 0.8
        and flag_rates["harmless"] < 0.003
    ), flag_rates
