"""Allow or block URLs by rule, falling back to gradient-boosted trees over lexical features.

The trees are trained with MLlib and compiled to SQL, so inference is a single projection over the URL
column, with no shuffle or Python UDF.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    exp,
    expr,
    from_json,
    get,
    lit,
    pmod,
    split,
    try_element_at,
    when,
    xxhash64,
)

from worksledger.llm.url_features import lexical_features, split_urls, suffix_features
from worksledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 20_000
# Training uses out-of-fold target encoding; otherwise a rare suffix would leak its URL's label.
FOLDS = 5
SUFFIXES_PER_BUCKET = 8
# Pseudo-count for smoothing a suffix's block rate towards the overall mean.
SMOOTHING_URLS = 20

# Hostname keywords that indicate gambling, pornography, drugs, spam, tracking or piracy.
BLOCKLIST_TERMS = (
    *("bets", "betting", "casino", "jackpot", "poker"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "tracker"),
    *("torrent", "warez"),
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & col(
            "path"
        ).startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier: the training block rate, total and blocked URL counts per suffix, and the trees as SQL."""

    blocked_share: float
    suffix_counts: Mapping[str, Mapping[str, tuple[int, int]]]
    trees: tuple[str, ...] = ()

    def features(self) -> dict[str, Column]:
        features = lexical_features()
        for kind, suffix in suffix_features().items():
            url_count, blocked_count = _lookup_counts(self.suffix_counts[kind], suffix)
            features |= {
                f"{kind}_urls": url_count,
                f"{kind}_blocked": self._smoothed(url_count, blocked_count),
            }
        return features

    def training_features(self, sample_df: DataFrame) -> dict[str, Column]:
        """Return ``features`` for the training set, excluding each URL from its own counts to avoid leakage."""
        features = lexical_features()
        fold = pmod(xxhash64("url"), lit(FOLDS))
        for kind, suffix in suffix_features().items():
            fold_key = concat_ws(":", fold, suffix)
            url_count, blocked_count = _lookup_counts(self.suffix_counts[kind], suffix)
            fold_url_count, fold_blocked_count = _lookup_counts(
                _count_urls_by_key(sample_df, fold_key), fold_key
            )
            block_rate = self._smoothed(
                url_count - fold_url_count, blocked_count - fold_blocked_count
            )
            features |= {f"{kind}_urls": url_count - 1, f"{kind}_blocked": block_rate}
        return features

    def score(self) -> Column:
        """Compute the probability that a URL is blocked from the feature columns."""
        if not self.trees:
            return lit(self.blocked_share)
        return 1 / (1 + exp(-2 * expr(" + ".join(self.trees))))

    def _smoothed(self, url_count: Column, blocked_count: Column) -> Column:
        return (blocked_count + SMOOTHING_URLS * self.blocked_share) / (
            url_count + SMOOTHING_URLS
        )


def label_by_terms(
    pages_df: DataFrame, terms: Sequence[str] = BLOCKLIST_TERMS
) -> DataFrame:
    """Generate weak labels when no reviewed ones exist: a ``url`` is ``blocked`` if its host has a listed word."""
    is_blocked = arrays_overlap(split("host", "[^a-z]+"), lit(list(terms)))
    return split_urls(pages_df).select("url", is_blocked.alias("blocked"))


def train_model(
    labelled_df: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = 42,
) -> UrlModel:
    """Train on rows of ``url`` and ``blocked``, hash-sampling at most half of ``max_urls`` from each class.

    Rows missing a URL or label are dropped, and a URL with conflicting labels counts as blocked. With a
    single class the model always predicts that class, and with no data it allows everything.
    """
    urls_df = (
        labelled_df.filter(col("url") != "")
        .groupBy("url")
        .agg(F.max(col("blocked").cast("int")).alias("label"))
    )
    class_dfs = (
        urls_df.filter(col("label") == label).orderBy(xxhash64("url", lit(seed)), "url")
        for label in (0, 1)
    )
    sample_df = materialize(
        split_urls(
            DataFrame.union(*(df.limit(max_urls // 2) for df in class_dfs)), "label"
        )
    )
    suffix_counts = {
        kind: _count_urls_by_key(sample_df, suffix)
        for kind, suffix in suffix_features().items()
    }
    model = UrlModel(sample_df.agg(avg("label")).first()[0] or 0.0, suffix_counts)
    if model.blocked_share in (0, 1):
        return model

    features = model.training_features(sample_df)
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(sample_df.withColumns(features))
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    ).fit(materialize(train_df.select("features", "label")))
    tree_exprs = (
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), list(features))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    return UrlModel(model.blocked_share, model.suffix_counts, tuple(tree_exprs))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and model ``score``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a score above
    the threshold blocks the URL. A null or malformed URL matches no rule and is scored as is.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_matches = (
        when(rule.fits(), lit([rule.name, rule.verdict])) for rule in sorted_rules
    )
    first_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    features_df = split_urls(pages_df, "page_id").withColumns(model.features())
    model_verdict = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    return features_df.withColumns(
        {"ruling": first_match, "score": model.score()}
    ).select(
        "page_id",
        "host",
        "path",
        col("ruling")[0].alias("rule"),
        coalesce(col("ruling")[1], model_verdict).alias("verdict"),
        "score",
    )


def _count_urls_by_key(sample_df: DataFrame, key: Column) -> dict[str, tuple[int, int]]:
    """Collect total and blocked URL counts per key. The number of keys is bounded by the sample's ``max_urls``."""
    counts_df = sample_df.groupBy(key.alias("key")).agg(count("*"), F.sum("label"))
    return {
        name: (url_count, blocked_count)
        for name, url_count, blocked_count in sorted(counts_df.collect())
    }


def _lookup_counts(
    counts: Mapping[str, tuple[int, int]], key: Column
) -> tuple[Column, Column]:
    """Look up a key's total and blocked counts, or zeros. Keys are hash-bucketed because Spark scans maps linearly."""
    buckets = [{} for _ in range(len(counts) // SUFFIXES_PER_BUCKET + 1)]
    for name, pair in counts.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = pair
    # A JSON literal sends the table to the JVM in one call, and the optimizer constant-folds it.
    lookup_table = from_json(lit(json.dumps(buckets)), "array<map<string, array<int>>>")
    bucket = get(lookup_table, (crc32(key) % len(buckets)).cast("int"))
    key_counts = coalesce(try_element_at(bucket, key), lit([0, 0]))
    return key_counts[0], key_counts[1]


def _tree_to_sql(lines: Iterator[str], features: Sequence[str]) -> str:
    """Consume one node of an MLlib tree's debug string (a leaf or an If/Else split) and convert it to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, features)
    next(lines)
    return f"if({features[int(feature_index)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, features)})"
