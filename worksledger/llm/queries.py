"""Queries that run each operator with its production settings on the full tables in an input directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    log1p,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
)

from worksledger.errors import MissingInputError
from worksledger.llm import (
    decontamination,
    html_text,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    token_files,
    urls,
    wordpiece,
)
from worksledger.llm.documents import sanitise_text
from worksledger.llm.insults import Lexicon, learn_lexicon
from worksledger.llm.license_templates import BASE_NAME_TEMPLATES, TEMPLATES
from worksledger.llm.tokenizing import tokenize
from worksledger.sources.scratch import create_scratch_folder
from worksledger.sources.tables import read_with_inferred_schema

URL_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_PIECE_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mentions of the four base licenses, plus the labels, top score and spans of all matches."""
    scanned = licenses.scan_licenses(
        read_with_inferred_schema(spark, data_dir, "documents", spread=True)
    )
    base_spans = F.filter(
        "spans",
        lambda span: span["template"].isin(*map(TEMPLATES.index, BASE_NAME_TEMPLATES)),
    )

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
        "spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Training labels come from blocklisted terms in hostnames."""
    pages = read_with_inferred_schema(spark, data_dir, "pages")
    return urls.classify_urls(
        pages, urls.train_model(urls.label_by_terms(pages)), URL_RULES
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, using eight byte-balanced shards split by language and length."""
    docs = read_with_inferred_schema(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(sanitise_text())
    )
    sharded = sharding.assign_shards(
        docs, ["lang", log1p(octet_length("text"))], shards=SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return html_text.extract_text(
        read_with_inferred_schema(spark, data_dir, "pages", spread=True)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its results under the base and current policies."""
    docs = read_with_inferred_schema(spark, data_dir, "documents", spread=True)
    scratch_folder = create_scratch_folder(spark, "quality-ledger")
    metrics = quality.write_quality_metrics(
        docs, scratch_folder.path, lexicon=build_toxicity_lexicon(spark, data_dir)
    )
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
        "policy_version",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, verbatim or with different numbers, names and units."""
    docs = read_with_inferred_schema(spark, data_dir, "documents", spread=True)
    matches = decontamination.find_contaminated_passages(
        docs, read_with_inferred_schema(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(docs, matches)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, word pieces and unknown words in each document."""
    vocabulary = wordpiece.read_vocabulary(
        _get_tokenizer_path(tokenizer_dir, WORD_PIECE_FILE)
    )
    return wordpiece.count_tokens(
        read_with_inferred_schema(spark, data_dir, "documents", spread=True), vocabulary
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to a new store and read back each document's start offset, length and checksum."""
    docs = read_with_inferred_schema(spark, data_dir, "documents", spread=True)
    store_path = create_scratch_folder(spark, "token-store").path
    token_files.write_tokens(
        tokenize(
            docs, _get_tokenizer_path(tokenizer_dir, TOKENIZER_FILE), END_OF_DOCUMENT_ID
        ),
        store_path,
    )
    stored_docs = token_files.read_tokens(spark, store_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_with_inferred_schema(spark, data_dir, "documents", spread=True)
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id", "group_size"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    sizes = mixing.measure_documents(
        read_with_inferred_schema(spark, data_dir, "documents", spread=True)
    )
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixing.count_copies(sizes, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def build_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labelled documents, or return an empty one if ``labels`` is missing."""
    try:
        labels, docs = (
            read_with_inferred_schema(spark, data_dir, name)
            for name in ("labels", "documents")
        )
    except MissingInputError:
        return {}
    return learn_lexicon(docs, labels)


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise MissingInputError(
            f"pass the folder that holds {filename}, or name it in {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(tokenizer_dir, filename)
