"""Tests for URL rules, features and the boosted classifier. All hosts are fictional."""

import math
import random
from collections import Counter

import pytest

from tests.compare import collect_by_key, physical_plan
from tests.llm.corpus import VOCABULARY, with_conflicting_columns
from worksledger.llm import url_features, urls
from worksledger.llm.queries import URL_RULES, url_verdicts

LABELLED_SCHEMA = "page_id bigint, url string, blocked boolean"


def make_labelled_urls(spark, seed, count):
    """Generate benign URLs and three kinds of blocked ones: random hosts, keyword-stuffed queries and a spam TLD."""
    rng, rows = random.Random(seed), []
    for page_id in range(count):
        host = rng.choice(VOCABULARY)
        tld = rng.choice(["test", "example"])
        query = ""
        kind = page_id % 9
        if kind == 0:
            host = f"{rng.getrandbits(60):x}"
        elif kind == 1:
            query = "?" + "&".join(f"{word}=1" for word in rng.sample(VOCABULARY, 6))
        elif kind == 2:
            tld = "invalid"
        path = "/".join(rng.sample(VOCABULARY, rng.randint(0, 4)))
        rows.append((page_id, f"https://{host}.{tld}/{path}{query}", kind < 3))
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/1#a?b": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "://net/fr/\nx://b.com/": ("net", "/fr/\nx://b.com/", "net/fr/", "block"),
        "http://É.example.net/es": ("É.example.net", "/es", None, "allow"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "http://example.net/es/"
        + "ab." * 20_000: ("example.net", "/es/" + "ab." * 20_000, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(cases)), "page_id bigint, url string")
    )
    untrained_model = urls.train_model(
        spark.createDataFrame([(1, None, True), (2, "http://a", None)], LABELLED_SCHEMA)
    )
    classified_df = urls.classify_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS score"), untrained_model, URL_RULES
    )
    assert collect_by_key(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(cases.values()))


def test_entropy_matches_shannon_formula(spark):
    texts = ["", "a", "aaaa", "abab", "http://x.test/漢字?a=1"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, actual in df.select("text", url_features.entropy("text")).collect():
        probabilities = [count / len(text) for count in Counter(text).values()]
        assert actual == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities), abs=1e-12
        )


def test_model_classifies_held_out_urls_without_shuffle_or_udf(spark):
    model = urls.train_model(make_labelled_urls(spark, 1, 1500), max_urls=800, trees=8)
    assert sum(count for count, _ in model.suffix_counts["top_domain"].values()) == 800
    held_out_df = make_labelled_urls(spark, 2, 900)
    classified_df = urls.classify_urls(held_out_df, model)
    verdicts = collect_by_key(classified_df, "page_id", "verdict")
    assert (
        sum(
            (verdicts[row.page_id] == "block") == row.blocked
            for row in held_out_df.collect()
        )
        > 0.97 * 900
    )
    assert not any(
        operator in physical_plan(classified_df)
        for operator in ("Exchange", "EvalPython", "UDF")
    )


def test_training_domains_are_classified_by_per_domain_statistics(spark):
    rng = random.Random(3)
    blocked_by_host = {
        f"{word}é.test": rng.random() < 0.5
        for word in rng.sample(sorted(set(VOCABULARY)), 400)
    }

    def make_pages(paths):
        rows = [
            (f"https://{host}/{path}", blocked)
            for host, blocked in blocked_by_host.items()
            for path in paths
        ]
        return spark.createDataFrame(
            [(page_id, *row) for page_id, row in enumerate(rows)], LABELLED_SCHEMA
        )

    model = urls.train_model(make_pages("012345"), trees=4)
    assert model.suffix_counts["domain"] == {
        host: (6, 6 * blocked) for host, blocked in blocked_by_host.items()
    }
    classified_df = urls.classify_urls(make_pages("6"), model)
    assert {
        row.host: row.verdict == "block" for row in classified_df.collect()
    } == blocked_by_host
    assert "from_json" not in physical_plan(classified_df)


def test_url_verdicts_blocks_flagged_hosts_without_matching_rule(
    spark, large_sample_dir
):
    labels_df = urls.label_by_terms(
        spark.read.parquet(f"{large_sample_dir}/pages.parquet")
    )
    blocked_hosts = {
        row.host
        for row in url_features.split_urls(labels_df.filter("blocked")).collect()
    }
    unmatched_rows = (
        url_verdicts(spark, large_sample_dir).filter("rule IS NULL").collect()
    )
    assert {row.verdict for row in unmatched_rows} == {"allow", "block"}
    assert all(
        (row.verdict == "block") == (row.host in blocked_hosts)
        for row in unmatched_rows
    )
