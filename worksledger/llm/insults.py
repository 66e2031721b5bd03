"""Toxic terms used by the quality ledger: a short English word list and a lexicon learned from labels.

No fixed list covers every language in a crawl. When documents are labelled toxic or non-toxic, each
word that is common in toxic documents and rare in non-toxic ones gets a weight of evidence: a weight of
n bits means that a toxic document is 2**n times as likely to contain the word.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    log2,
    xxhash64,
)

from worksledger.llm.documents import materialise, sanitise_text
from worksledger.llm.workers import map_texts

Lexicon = Mapping[bytes, int]

# Common English insults. Many also have benign uses, so only their density matters.
ENGLISH_INSULTS = frozenset(
    b"""asshole bastard bitch clown cretin disgusting dumb dumbass fool fuck fucking idiot idiots imbecile jerk
    loser losers moron morons pathetic scum scumbag shit stupid trash worthless""".split()
)
WHITESPACE = b" \t\n\v\f\r"
NON_LETTERS = bytes(
    code for code in range(128) if not chr(code).isalpha() and code not in WHITESPACE
)

MAX_LABELS = 20_000
MAX_TERMS = 10_000
MAX_TERM_BYTES = 64
MIN_TOXIC_DOCS = 5
# Exclude words found in a larger fraction of non-toxic documents, however many toxic near-duplicates contain them.
MAX_NON_TOXIC_RATIO = 0.001


def extract_normalised_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words after lowercasing ASCII letters and removing ASCII digits and punctuation."""
    return text.lower().translate(None, NON_LETTERS).split()


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn weights of evidence, in bits, for words found in several toxic documents and almost no non-toxic ones.

    Words come from ``extract_normalised_words``. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The
    lexicon is fitted on at most ``max_labels`` ids, sampled by hash, and keeps the top ``max_terms`` words
    by toxic document frequency. Null and conflicting labels are ignored, and duplicate texts count once.
    The lexicon is empty unless both classes are present.
    """
    sampled_labels = (
        _get_unanimous_labels(labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    texts = docs.select("doc_id", sanitise_text().cast("binary").alias("text"))
    # Broadcast the sample, which is bounded by max_labels, to avoid shuffling every text in the corpus.
    labelled_df = texts.join(broadcast(sampled_labels), "doc_id")
    examples = materialise(
        labelled_df.select("text", "toxic").distinct(), "labelled-texts"
    )
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return {}

    terms = map_texts(col("text"), _extract_distinct_terms, pa.list_(pa.binary()))
    doc_frequencies = (
        examples.select("toxic", terms.alias("terms"))
        .select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_harmless"),
        )
    )
    toxic_count = col("in_toxic")
    non_toxic_count = col("in_harmless")
    is_toxic_term = (
        (toxic_count >= MIN_TOXIC_DOCS)
        & (toxic_count > non_toxic_count)
        & (non_toxic_count <= MAX_NON_TOXIC_RATIO * class_counts[False])
    )
    # Additive smoothing of 0.5 keeps the weight finite for words that appear in no non-toxic document.
    evidence_bits = F.round(
        log2(
            (toxic_count + 0.5)
            / class_counts[True]
            * class_counts[False]
            / (non_toxic_count + 0.5)
        )
    ).cast("int")
    toxic_terms = (
        doc_frequencies.filter(is_toxic_term)
        .withColumn("bits", evidence_bits)
        .orderBy(toxic_count.desc(), "term")
    )
    return {bytes(row.term): row.bits for row in toxic_terms.take(max_terms)}


def _get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id`` whose labels all agree."""
    is_toxic = col("toxic").cast("boolean")
    labels_by_id = labels.groupBy("doc_id").agg(
        bool_or(is_toxic).alias("toxic"), bool_and(is_toxic).alias("always")
    )
    return labels_by_id.filter(
        col("doc_id").isNotNull() & (col("toxic") == col("always"))
    ).drop("always")


def _extract_distinct_terms(text: bytes) -> list[bytes]:
    return [
        word
        for word in dict.fromkeys(extract_normalised_words(text))
        if len(word) <= MAX_TERM_BYTES
    ]
