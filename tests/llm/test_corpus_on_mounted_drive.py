"""Test corpus queries on a cluster whose shared directory is a local path mounted on every node."""

import pytest

import corpus_pipeline
from tests.compare import collect_by_key
from tests.llm.corpus import documents, prose
from tests.llm.test_pipeline import write_tables
from worksledger.llm import queries

# The texts, benchmark item and pages are synthetic test data.
BENCHMARK_ITEM = prose(999, 30)
TEXTS = [*map(prose, range(10)), prose(0), f"{prose(11, 90)} {BENCHMARK_ITEM}"]
PAGES = [
    (1, "https://a.com/", "<title>One</title>"),
    (2, "https://b.net/es/", "<title>Two</title>"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(
        PAGES, "page_id bigint, url string, html string"
    ).write.parquet(f"{base_dir}/pages.parquet")
    return write_tables(spark, base_dir, documents(spark, TEXTS), [BENCHMARK_ITEM])


@pytest.fixture(autouse=True)
def executors_without_the_library(as_if_on_cluster, monkeypatch):
    monkeypatch.setattr("worksledger.llm.workers._supplied_applications", set())


def test_pipeline_removes_duplicate_and_contaminated_documents(spark, corpus_dir):
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    ) == list(range(10))


def test_a_copy_joins_its_original(spark, corpus_dir):
    component_ids = collect_by_key(
        queries.near_duplicates(spark, corpus_dir), "doc_id", "component_id"
    )
    assert component_ids == {
        doc_id: TEXTS.index(text) for doc_id, text in enumerate(TEXTS)
    }


def test_urls_are_judged(spark, corpus_dir):
    verdicts = collect_by_key(
        queries.url_verdicts(spark, corpus_dir), "page_id", "rule", "verdict"
    )
    assert verdicts == {1: ("com/", "allow"), 2: ("net/es/", "block")}


def test_every_document_gets_a_slot_of_its_own(spark, corpus_dir):
    shard_assignments = collect_by_key(
        queries.document_shards(spark, corpus_dir), "doc_id", "shard", "slot"
    )
    assert len(set(shard_assignments.values())) == len(TEXTS)


def test_pages_are_read(spark, corpus_dir):
    assert collect_by_key(
        queries.page_texts(spark, corpus_dir), "page_id", "title"
    ) == {1: "One", 2: "Two"}


def test_the_quality_ledger_is_read_back(spark, corpus_dir):
    verdicts = collect_by_key(
        queries.quality_verdicts(spark, corpus_dir), "doc_id", "n_words", "kept"
    )
    assert verdicts == dict.fromkeys(range(len(TEXTS)), (120, True))


def test_the_leak_is_found(spark, corpus_dir):
    report = collect_by_key(
        queries.benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
    )
    assert report == {
        doc_id: BENCHMARK_ITEM in text for doc_id, text in enumerate(TEXTS)
    }


def test_words_are_counted(spark, corpus_dir, tokenizer_dir):
    word_counts = collect_by_key(
        queries.token_counts(spark, corpus_dir, tokenizer_dir), "doc_id", "n_words"
    )
    assert word_counts == dict.fromkeys(range(len(TEXTS)), 120)


def test_token_files_are_read_back_without_gaps(spark, corpus_dir, tokenizer_dir):
    token_rows = sorted(
        queries.stored_token_ids(spark, corpus_dir, tokenizer_dir).collect()
    )
    assert [row.doc_id for row in token_rows] == list(range(len(TEXTS)))
    assert [row.start for row in token_rows] == [
        0,
        *(row.start + row.n_tokens for row in token_rows[:-1]),
    ]
    assert len({row.ids_crc32 for row in token_rows}) == len(set(TEXTS))


def test_a_single_source_is_taken_once(spark, corpus_dir):
    assert collect_by_key(
        queries.source_mix(spark, corpus_dir), "doc_id", "taken"
    ) == dict.fromkeys(range(len(TEXTS)), 120)
