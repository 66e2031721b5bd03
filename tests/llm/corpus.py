"""Synthetic test documents."""

from __future__ import annotations

import random
import string

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "fingerprint",
    "n_words",
    "failure_bits",
    "pool",
    "draw",
    "copies",
    "id",
    "a.b",
)

_words = random.Random(0)
VOCABULARY = [
    "".join(_words.choices(string.ascii_lowercase, k=_words.randint(3, 8)))
    for _ in range(3000)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "\N{NO-BREAK SPACE}ÉLAN İstanbul straße 漢字かな \N{GRINNING FACE}\N{IDEOGRAPHIC SPACE}end\x85\x1c\x00x",
    "same\nsame\n\n \nsame\r\nsame",
    "x" * 70_000,
    "ab cd ef " * 20_000,
]


def prose(seed: int, words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def documents(spark, texts):
    """Create a documents DataFrame from texts, (id, text) tuples or (id, text, language, source) tuples.

    Plain texts use their zero-based index as the ID.
    """
    rows = (
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    )
    return spark.createDataFrame(
        [(*row, "en", "web")[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
