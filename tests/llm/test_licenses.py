"""Tests for license name and notice detection using diagonal voting."""

import random
import re

import pytest

from tests.compare import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from worksledger.llm import licenses
from worksledger.llm.license_templates import NOTICE_TEXTS, NOTICE_TEMPLATES, Template
from worksledger.llm.queries import license_findings

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def by_searching(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_mentions_match_naive_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "GNU General",
        "public",
        "Public License",
        "license",
        "CC",
        "by",
        "MIT",
        "apache",
        "LİCENSE",
        "éby",
        "nc",
    ]
    separators = [" ", "-", "\n", "_", ", ", "\N{NO-BREAK SPACE}"]
    random_texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(length % 40)
        )
        for length in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "cc by " * 500,
        "mit license",
        f"{prose(1, 30_000)} Apache License",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(license_findings(spark, str(tmp_path)).collect())
    assert [tuple(row[1:6]) for row in actual] == list(map(by_searching, texts))
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all(row.score == (1 if row.labels else 0) for row in actual)


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_edited_notice_matches_as_single_span(
    spark, request, monkeypatch, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(licenses, "MAX_BROADCAST_CHARACTERS", 0)
    words = re.findall(r"\w+", NOTICE_TEXTS["mit"])
    edited = [*words[:12], "or", "firm", *words[12:30], *words[31:]]
    texts = [
        f"{prose(1, 10)} {' * '.join(edited)} {prose(2, 10)}",
        f"{NOTICE_TEXTS['mit']} {NOTICE_TEXTS['mit']}",
        " ".join(words[:20]),
        " ".join(words[32:] + words[16:32] + words[:16]),
    ]
    spans = collect_by_key(
        licenses.scan_licenses(documents(spark, texts), NOTICE_TEMPLATES),
        "doc_id",
        "spans",
    )
    (span,) = spans[0]
    assert (span.label, span.first_word, span.last_word) == ("mit", 10, 9 + len(edited))
    assert span.score == pytest.approx((len(words) - 1) / len(edited))
    assert [(span.first_word, span.score) for span in spans[1]] == [
        (0, 1),
        (len(words), 1),
    ]
    assert spans[2] == spans[3] == []


def test_scan_deduplicates_rows_and_separates_texts_with_same_id(spark):
    rows = [
        (1, "CC BY-SA"),
        (1, "CC BY-SA"),
        (1, "nothing"),
        (None, "All rights reserved."),
    ]
    result_df = licenses.scan_licenses(
        with_conflicting_columns(documents(spark, rows))
    ).selectExpr("doc_id", "spans.label")
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        (1, ["cc-by", "cc-by-sa"]),
        (1, []),
        (None, ["all-rights-reserved"]),
    ]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        licenses.scan_licenses(documents(spark, []), [Template("short", "GPL")])
