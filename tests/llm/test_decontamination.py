"""Tests for detecting exact and reparameterised copies of benchmark items."""

import pytest

from tests.compare import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from worksledger.llm import canonical, decontamination
from worksledger.llm.queries import benchmark_contamination

QUESTION_TEMPLATE = (
    "{a} walks {n} {u} to the market and meets {b} there. {b} hands {a} a basket, and {a} carries it "
    "another {n} {u} before resting. How far has {a} walked when {b} goes home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(a="Alice", b="Bob", n=3, u="miles")
LONG_ITEM = prose(1, 60)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, LONG_ITEM),
    (3, "why is the sky so blue"),
    (4, "too short"),
    (5, None),
    (6, "1 2 3 4 " * 5),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id bigint, text string"
    )


def embed_in_document(passage):
    return f"{prose(8, 30)}\n{passage}\n{prose(9, 30)}"


def test_classifies_token_kinds():
    kinds = [
        token & canonical.KIND_MASK
        for token in canonical.tokens_of("Then Raj paid $1,200.50 for twelve kg.")
    ]
    word, number, name, unit = canonical.TokenKind
    assert kinds == [word, name, word, unit, number, word, number, unit]


@pytest.mark.parametrize("joined_by_shuffle", [False, True])
def test_detects_contamination_without_false_positives(
    spark, benchmark, request, joined_by_shuffle
):
    if joined_by_shuffle:
        request.getfixturevalue("as_if_large")
    words = LONG_ITEM.split()
    names = iter("Ann Ben Cem Dev Eve Fay Gus".split())
    inconsistent_names = " ".join(
        next(names) if word in ("Alice", "Bob") else word
        for word in ORIGINAL_QUESTION.split()
    )
    inconsistent_names_and_numbers = inconsistent_names.replace("3", "7", 1).replace(
        "3", "8", 1
    )
    cases = [
        (ORIGINAL_QUESTION, ([1], False)),
        (embed_in_document(ORIGINAL_QUESTION.upper()), ([1], False)),
        (
            embed_in_document(ORIGINAL_QUESTION.lower().replace(" ", " ,\n")),
            ([1], False),
        ),
        (
            embed_in_document(
                QUESTION_TEMPLATE.format(a="Priya", b="Tomás", n="twelve", u="km")
            ),
            ([1], True),
        ),
        (embed_in_document(inconsistent_names_and_numbers), ([], False)),
        # The names are also inconsistent here, but an 18-token span between them still matches the item.
        (embed_in_document(inconsistent_names), ([1], True)),
        (embed_in_document(" ".join(words[20:33])), ([2], False)),
        (embed_in_document(" ".join(words[20:32])), ([], False)),
        (
            embed_in_document(" ".join([*words[:9], "inserted", *words[9:18]])),
            ([2], False),
        ),
        (f"{prose(3, 30_000)} {LONG_ITEM} {ORIGINAL_QUESTION}", ([1, 2], False)),
        (embed_in_document("Why is the sky so blue?"), ([3], False)),
        (embed_in_document("why is the sky so grey, and too short"), ([], False)),
        (embed_in_document("5 6 7 8 " * 5), ([], False)),
        (embed_in_document("1 2 3 4 " * 5), ([6], False)),
        (embed_in_document("1 2 3 4 " * 2), ([], False)),
        (embed_in_document("1 2 3 4 " * 2) + " " + " ".join(words[:8]), ([], False)),
        (" ".join(words[:7]), ([], False)),
        (" ".join(words[7:14]), ([], False)),
        *((text, ([], False)) for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, [text for text, _ in cases])
    report = decontamination.contamination_report(
        docs, decontamination.find_contaminated_passages(docs, benchmark)
    )
    assert collect_by_key(report, "doc_id", "item_ids", "reparameterised") == {
        i: case[1] for i, case in enumerate(cases)
    }


def test_detects_parameter_heavy_questions_but_ignores_unrelated_number_lists(spark):
    def format_number_list(start, count):
        return ", ".join(map(str, range(start, start + count)))

    # The questions and the people named in them are fictional.
    items = [
        "Tom ran 5 km in 30 minutes and Ann ran 8 km in 45 minutes. Who is faster?",
        "What is 15 percent of 240 dollars?",
        f"Find the mean of {format_number_list(1, 20)}",
        f"{format_number_list(30, 20)}: which is prime?",
        "Who lifts most of Tom 5 kg, Ann 8 kg, Bob 9 kg, Sue 3 kg, Max 4 kg?",
        f"{format_number_list(60, 7)} and {format_number_list(70, 7)}",
    ]
    cases = [
        (
            "Raj ran 7 km in 40 minutes and Eva ran 9 km in 50 minutes. Who is faster?",
            ([0], True, 1.0),
        ),
        ("What is 20 percent of 360 euros?", ([1], True, 1.0)),
        (f"Find the mean of {format_number_list(101, 20)}", ([2], True, 1.0)),
        (f"{format_number_list(201, 20)}: which is prime?", ([3], True, 1.0)),
        (
            "Who lifts most of Raj 6 lb, Eva 7 lb, Cem 2 lb, Fay 1 lb, Gus 11 lb?",
            ([4], True, 1.0),
        ),
        *((item, ([i], False, 1.0)) for i, item in enumerate(items)),
        (format_number_list(101, 40), ([], False, 0.0)),
        (f"a table of {format_number_list(101, 20)}", ([], False, 0.0)),
        (
            f"{format_number_list(160, 7)} and {format_number_list(170, 7)}",
            ([], False, 0.0),
        ),
    ]
    docs = documents(spark, [embed_in_document(text) for text, _ in cases])
    passages = decontamination.find_contaminated_passages(
        docs, spark.createDataFrame(enumerate(items), "item_id bigint, text string")
    )
    report = decontamination.contamination_report(docs, passages)
    actual = collect_by_key(report, "doc_id", "item_ids", "reparameterised", "coverage")
    assert actual == {i: case[1] for i, case in enumerate(cases)}


def test_contaminated_passage_reports_token_span(spark, benchmark):
    (passage,) = decontamination.find_contaminated_passages(
        documents(spark, [(7, embed_in_document(LONG_ITEM))] * 2), benchmark
    ).collect()
    assert (
        passage.doc_id,
        passage.item_id,
        passage.first_token,
        passage.last_token,
        passage.coverage,
    ) == (7, 2, 30, 89, 1.0)


def test_saturated_filter_has_no_false_negatives(spark, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    passages = decontamination.find_contaminated_passages(
        documents(spark, [prose(5), embed_in_document(LONG_ITEM)]), benchmark
    )
    assert collect_by_key(passages, "doc_id", "item_id") == {1: 2}


def test_shared_boilerplate_produces_no_candidate_matches(spark, monkeypatch):
    boilerplate = "which of the following is the best way to describe"
    candidate_doc_ids = set()
    items = spark.createDataFrame(
        [(n, f"{boilerplate} {prose(n, 20)}") for n in range(200)],
        "item_id bigint, text string",
    )
    docs = documents(
        spark,
        [f"{boilerplate} {prose(7, 20)}", *(f"{boilerplate} {i}" for i in range(200))],
    )
    merge_diagonals = decontamination.merge_diagonals

    def merge_diagonals_spy(candidates, *args):
        candidate_doc_ids.update(
            row.doc_id for row in candidates.select("doc_id").distinct().collect()
        )
        return merge_diagonals(candidates, *args)

    monkeypatch.setattr(decontamination, "merge_diagonals", merge_diagonals_spy)
    assert collect_by_key(
        decontamination.find_contaminated_passages(docs, items), "doc_id", "item_id"
    ) == {0: 7}
    assert candidate_doc_ids == {0}


def test_drops_only_contaminated_rows(spark, benchmark):
    rows = [
        (1, prose(5)),
        (1, prose(5)),
        (None, prose(6)),
        (2, None),
        (1, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert (
        decontamination.drop_contaminated(docs, benchmark).collect()
        == docs.collect()[:4]
    )
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(
        rows
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return "".join(filter(str.isalpha, text.casefold()))

    items = [
        normalize(row.text)
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    texts = {
        row.doc_id: normalize(row.text)
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_key(
            benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
