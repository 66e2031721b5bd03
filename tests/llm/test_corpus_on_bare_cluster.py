"""Test that corpus queries return the same results on a cluster with no checkpoint directory configured."""

import pytest

from tests.llm import test_corpus_on_mounted_drive as mounted

pytestmark = pytest.mark.usefixtures("as_if_on_bare_cluster")

corpus_dir = mounted.corpus_dir


def test_url_verdicts(spark, corpus_dir):
    mounted.test_urls_are_judged(spark, corpus_dir)


def test_document_shards(spark, corpus_dir):
    mounted.test_every_document_gets_a_slot_of_its_own(spark, corpus_dir)


def test_page_texts_without_warehouse_dir(spark, corpus_dir, as_if_on_bare_cluster):
    as_if_on_bare_cluster.add("spark.sql.warehouse.dir")
    mounted.test_pages_are_read(spark, corpus_dir)


def test_quality_verdicts(spark, corpus_dir):
    mounted.test_the_quality_ledger_is_read_back(spark, corpus_dir)


def test_benchmark_contamination(spark, corpus_dir):
    mounted.test_the_leak_is_found(spark, corpus_dir)


def test_token_counts_without_warehouse_dir(
    spark, corpus_dir, tokenizer_dir, as_if_on_bare_cluster
):
    as_if_on_bare_cluster.add("spark.sql.warehouse.dir")
    mounted.test_words_are_counted(spark, corpus_dir, tokenizer_dir)


def test_stored_token_ids(spark, corpus_dir, tokenizer_dir):
    mounted.test_token_files_are_read_back_without_gaps(
        spark, corpus_dir, tokenizer_dir
    )


def test_near_duplicates(spark, corpus_dir):
    mounted.test_a_copy_joins_its_original(spark, corpus_dir)


def test_source_mix(spark, corpus_dir):
    mounted.test_a_single_source_is_taken_once(spark, corpus_dir)
