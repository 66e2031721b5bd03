"""End-to-end pipeline tests, plus empty-input tests for every query."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from worksledger.llm import queries

QUERIES = [
    queries.license_findings,
    queries.url_verdicts,
    queries.document_shards,
    queries.page_texts,
    queries.quality_verdicts,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.stored_token_ids,
    queries.near_duplicates,
    queries.source_mix,
    corpus_pipeline.run,
]


def write_tables(spark, data_dir, docs_df, benchmark_texts):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        list(enumerate(benchmark_texts)), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return write_tables(spark, data_dir, documents(spark, []), [])


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = prose(999, 30)
    clean_rows = [
        (doc_id, prose(doc_id), "en", "small" if doc_id < 10 else None)
        for doc_id in range(60)
    ]
    bad_rows = [
        *((100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (200, prose(1).capitalize()),
        clean_rows[2],
        (201, f"{prose(201)} {benchmark_text}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + bad_rows))
    data_dir = write_tables(spark, tmp_path, docs_df, [benchmark_text])
    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        assert spark.read.parquet(f"{data_dir}/{name}").dtypes == docs_df.dtypes
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        id_counts_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    assert id_counts_by_stage["quality_rules"] == Counter([*range(60), 2, 200, 201])
    assert id_counts_by_stage["simhash_near_dedup"] == Counter([*range(60), 201])
    assert id_counts_by_stage["benchmark_decontamination"] == Counter(range(60))
    mixed_counts = id_counts_by_stage["source_mixing"]
    assert mixed_counts.total() == 60 and all(
        mixed_counts[doc_id] == 3 for doc_id in range(10)
    )

    sharded_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(row.doc_id for row in sharded_rows) == mixed_counts
    assert {row.shard for row in sharded_rows} == set(range(8))
    assert len({(row.shard, row.slot) for row in sharded_rows}) == 60
