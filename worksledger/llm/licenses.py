"""Detect license names and edited license notices using diagonal voting.

Document word n-grams are joined to template n-grams by hash. Each match votes for its alignment
diagonal, neighbouring diagonals are merged into a span, and the span is verified word by word.
Text is read once and never shuffled; only the votes and one row per document are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from worksledger.llm.diagonals import merge_diagonals
from worksledger.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    lower_ascii,
    sanitise_text,
)
from worksledger.llm.license_templates import TEMPLATES, Template
from worksledger.sources.tables import create_summary_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 4
# Templates shorter than NGRAM_SIZE words are matched using bigrams.
SHORT_NGRAM_SIZE = 2
# Templates totalling this many characters produce at most about 60 MB of n-grams.
MAX_BROADCAST_CHARACTERS = 1_000_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and the ``spans`` that match a template, in text order.

    A span has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index, its ``label``
    and a ``score``: the number of words matched in order, divided by the greater of the template and span
    lengths. Matching ignores ASCII case, punctuation and whitespace. Rows with the same id and text are
    deduplicated, and null text has no words and no spans.
    """
    votes = (
        _build_document_ngrams(docs)
        .join(_build_template_ngrams(docs.sparkSession, templates), "hash", "left")
        # Keep the first n-gram so documents without a match still appear in the output.
        .filter(col("template").isNotNull() | (coalesce("position", lit(0)) == 0))
        .withColumn("vote", explode_outer(_build_word_votes()))
    )
    passages = merge_diagonals(
        votes, [*DOCUMENT_KEY, "n_words", "template"], col("template.slack")
    )
    first_word = array_min("votes.position")
    last_word = array_max("votes.position")
    span = struct(
        first_word.cast("long").alias("first_word"),
        last_word.cast("long").alias("last_word"),
        col("template.index").alias("template"),
        col("template.label").alias("label"),
        (
            _count_ordered_matches()
            / greatest("template.length", last_word - first_word + 1)
        ).alias("score"),
    )
    verified_span = when(col("span.score") >= col("template.min_score"), col("span"))
    return (
        passages.withColumn("span", span)
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(sort_array(collect_list(verified_span)).alias("spans"))
        .drop("text_hash")
    )


def _build_document_ngrams(docs: DataFrame) -> DataFrame:
    """Return each word's ``position`` and the ``gram`` starting there, with one ``hash`` row per n-gram size."""
    words = docs.select(
        *key_columns(),
        regexp_extract_all(lower_ascii(sanitise_text()), lit(WORD), 0).alias("words"),
    )
    shifted_words = (
        F.slice("words", start + 1, F.size("words")) for start in range(NGRAM_SIZE)
    )
    ngrams = words.select(
        *DOCUMENT_KEY,
        F.size("words").cast("long").alias("n_words"),
        posexplode_outer(arrays_zip(*shifted_words)).alias("position", "gram"),
    )
    hashes = (
        xxhash64(*_ngram_word_columns()[:size])
        for size in (SHORT_NGRAM_SIZE, NGRAM_SIZE)
    )
    return ngrams.withColumn("hash", explode(array(*hashes)))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = []
    for index, template in enumerate(templates):
        words = re.findall(WORD, template.text.encode().lower().decode())
        if len(words) < SHORT_NGRAM_SIZE or not 0 < template.min_score <= 1:
            raise ValueError(
                f"the template {template.label} needs two words and a least score above 0, up to 1"
            )
        ngram_size = NGRAM_SIZE if len(words) >= NGRAM_SIZE else SHORT_NGRAM_SIZE
        metadata = {
            "index": index,
            "label": template.label,
            "length": len(words),
            "min_score": template.min_score,
            "slack": ceil(len(words) * (1 - template.min_score) / 2),
        }
        for start in range(len(words) - ngram_size + 1):
            rows.append(
                {
                    "template": metadata,
                    "place": start,
                    "expected": words[start : start + ngram_size],
                }
            )
    schema = """template struct<index: int, label: string, length: int, min_score: double, slack: int>,
        place int, expected array<string>"""
    # xxhash64 ignores the trailing nulls of a short n-gram.
    ngram_hash = xxhash64(*(get("expected", offset) for offset in range(NGRAM_SIZE)))
    ngrams = create_summary_table(spark, rows, schema).withColumn("hash", ngram_hash)
    is_broadcastable = (
        sum(len(template.text) for template in templates) <= MAX_BROADCAST_CHARACTERS
    )
    return broadcast(ngrams) if is_broadcastable else ngrams


def _ngram_word_columns() -> list[Column]:
    return [col("gram")[str(offset)] for offset in range(NGRAM_SIZE)]


def _build_word_votes() -> Column:
    """Build one vote per word of a joined n-gram, comparing the words to rule out hash collisions."""

    def build_vote(_: Column, offset: Column) -> Column:
        return struct(
            (col("position") + offset).alias("position"),
            (col("place") + offset).alias("place"),
        )

    doc_words = F.slice(array(*_ngram_word_columns()), 1, array_size("expected"))
    return when(doc_words == col("expected"), transform("expected", build_vote))


def _count_ordered_matches() -> Column:
    """Greedily count the votes whose positions strictly increase in both the document and the template."""

    def build_state(
        length: Column, doc_position: Column, template_position: Column
    ) -> Column:
        return struct(
            length.alias("length"),
            doc_position.alias("position"),
            template_position.alias("place"),
        )

    def update_state(acc: Column, vote: Column) -> Column:
        is_increasing = (vote["position"] > acc["position"]) & (
            vote["place"] > acc["place"]
        )
        return when(
            is_increasing,
            build_state(acc["length"] + 1, vote["position"], vote["place"]),
        ).otherwise(acc)

    return aggregate("votes", build_state(lit(0), lit(-1), lit(-1)), update_state)[
        "length"
    ]
