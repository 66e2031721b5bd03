"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Text is scanned once, and later stages use only an eight-byte fingerprint per document. Fingerprints are
deduplicated before linking, so heavily duplicated documents do not increase the linking cost.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct
from xxhash import xxh64_intdigest

from worksledger.llm.anchors import near_links
from worksledger.llm.components import build_star_forest
from worksledger.llm.documents import (
    DOCUMENT_KEY,
    materialise,
    key_columns,
    select_distinct_by_key,
    sanitise_text,
    exclude_by_key,
)
from worksledger.llm.workers import map_texts
from worksledger.operators.joins import join_lookup

SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes.

    Text is lowercased (ASCII only) and split on ASCII whitespace. Every occurrence of a shingle counts.
    Text shorter than a shingle is treated as a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_hamming_distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``fingerprint``, ``component_id``, ``group_size`` and ``is_kept`` for each row.

    Fingerprints within ``max_hamming_distance`` are linked. ``component_id`` is the minimum ``doc_id`` in
    the connected component and identifies the document to keep. Null and empty texts are duplicates of each
    other. Rows with a null id are linked normally, but are kept only if every id in the group is null.
    Ties between different texts with the same id are broken by text hash.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_col = map_texts(
        sanitise_text().cast("binary"),
        partial(fingerprint, shingle_words=shingle_words),
        pa.int64(),
    )
    fingerprints = materialise(
        docs.select(*key_columns(), fingerprint_col.alias("fingerprint")),
        "fingerprints",
    )
    distinct_fingerprints = materialise(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots = build_star_forest(
        near_links(distinct_fingerprints, max_hamming_distance)
    ).toDF("fingerprint", "root")
    with_roots = join_lookup(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_roots = materialise(with_roots, "rooted-fingerprints")

    sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    groups = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    canonical_key = coalesce("first", sort_key)
    return join_lookup(
        with_roots, groups.filter(col("group_size") > 1), ["root"]
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == sort_key).alias("is_kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_hamming_distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Keep one input row per group from ``near_duplicate_groups``, even if that row has exact duplicates."""
    groups = near_duplicate_groups(docs, shingle_words, max_hamming_distance)
    duplicate_counts = materialise(
        groups.filter(col("group_size") > 1).groupBy(*DOCUMENT_KEY, "is_kept").count(),
        "copies",
    )
    is_kept = col("is_kept")
    is_repeated = col("count") > 1
    unique_docs = exclude_by_key(docs, duplicate_counts.filter(~is_kept | is_repeated))
    repeated_keys = duplicate_counts.filter(is_kept & is_repeated)
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(select_distinct_by_key(docs, repeated_keys))
    )
