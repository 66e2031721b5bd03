"""Manifest validation and deduplication for landed files. Content is hashed on read, so only digests are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    max_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from worksledger.functions.hashing import aggregate_digests, sha256
from worksledger.functions.text import holds, strip
from worksledger.operators.joins import join_lookup
from worksledger.sources.listings import RUN_KEY_COLUMNS
from worksledger.sources.scratch import materialize

FILE_KEY = (*RUN_KEY_COLUMNS, "file_name")
RESPONSE_KEY = ("source_name", "cube_id")
CONTENT_KEY = ("source_name", "sha256")
STORED, UNCHANGED = "stored", "unchanged"


def with_digest(df: DataFrame, content_col: str = "content") -> DataFrame:
    """Add the ``size_bytes`` and ``sha256`` of the content column."""
    return df.withColumns(
        {
            "size_bytes": octet_length(content_col).cast("bigint"),
            "sha256": sha256(content_col),
        }
    )


def latest_runs(files_df: DataFrame) -> DataFrame:
    """Return each source's run count and its latest run's id, file count and size in bytes."""
    runs_df = files_df.groupBy(*RUN_KEY_COLUMNS).agg(
        count("*").alias("files"), F.sum(octet_length("content")).alias("size_bytes")
    )
    return (
        runs_df.groupBy("source_name")
        .agg(
            F.max(struct("run_id", "files", "size_bytes")).alias("latest"),
            count("*").alias("runs"),
        )
        .select(
            "source_name", "latest.run_id", "runs", "latest.files", "latest.size_bytes"
        )
        .withColumnRenamed("run_id", "latest_run_id")
    )


def check_file_integrity(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Compare checksums with the manifest and classify each file as 'ok', 'missing', 'modified' or 'unlisted'."""
    actual_df = files_df.select(*FILE_KEY, sha256("content").alias("found"))
    expected_df = manifest_df.groupBy(*FILE_KEY).agg(
        count("*").alias("lines"),
        F.min("sha256").alias("least"),
        F.max("sha256").alias("greatest"),
    )
    status = (
        when(col("lines").isNull(), "unlisted")
        .when(col("found").isNull(), "missing")
        .when((col("least") == col("found")) & (col("greatest") == col("found")), "ok")
        .otherwise("modified")
    )
    return actual_df.join(expected_df, list(FILE_KEY), "full").select(
        *FILE_KEY, status.alias("verdict"), zeroifnull("lines").alias("manifest_lines")
    )


def check_runs(file_checks_df: DataFrame) -> DataFrame:
    """Count intact and damaged files per run. ``run_verified`` requires at least one intact and none damaged."""
    intact_count = count_if(col("verdict") == "ok")
    damaged_count = count_if(col("verdict").isin("missing", "modified"))
    return file_checks_df.groupBy(*RUN_KEY_COLUMNS).agg(
        intact_count.alias("files_intact"),
        damaged_count.alias("files_damaged"),
        ((intact_count > 0) & (damaged_count == 0)).alias("run_verified"),
    )


def verify_manifest(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the results of ``check_file_integrity`` with a ``run_verified`` flag for each file's run."""
    file_checks_df = materialize(check_file_integrity(files_df, manifest_df))
    failed_runs_df = (
        check_runs(file_checks_df)
        .filter(~col("run_verified"))
        .select(*RUN_KEY_COLUMNS, "run_verified")
    )
    return join_lookup(file_checks_df, failed_runs_df, RUN_KEY_COLUMNS).fillna(
        {"run_verified": True}
    )


def check_latest_runs(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the ``check_runs`` result for each source's latest run across both tables."""
    return _latest_per_source(
        check_runs(check_file_integrity(files_df, manifest_df)), "run_id"
    )


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return the most recently fetched response for each source."""
    return _latest_per_source(responses_df, "fetched_at_utc", "cube_id")


def _latest_per_source(df: DataFrame, *order_by: str) -> DataFrame:
    return (
        df.groupBy("source_name")
        .agg(max_by(struct("*"), struct(*order_by)).alias("last"))
        .select("last.*")
    )


def with_intact_flag(entries_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Add ``is_intact``, true if a response with the entry's key has a body matching its ``sha256``."""
    checksums_df = responses_df.select(
        *RESPONSE_KEY, sha256("response_body").alias("found")
    )
    joined_df = entries_df.join(checksums_df, list(RESPONSE_KEY), "left")
    return joined_df.select(
        *entries_df.columns, holds(col("found") == col("sha256")).alias("is_intact")
    )


def run_fingerprints(files_df: DataFrame) -> DataFrame:
    """Fingerprint each run's file names and contents, and find the source's first run with that fingerprint."""
    file_digest = sha256(concat(sha256("content"), "file_name"))
    runs_df = materialize(
        files_df.select(*RUN_KEY_COLUMNS, file_digest.alias("digest"))
        .groupBy(*RUN_KEY_COLUMNS)
        .agg(
            count("*").alias("files"),
            aggregate_digests(col("digest")).alias("fingerprint"),
        )
    )
    fingerprint_key = ["source_name", "fingerprint"]
    duplicates_df = (
        runs_df.groupBy(*fingerprint_key)
        .agg(F.min("run_id").alias("first_run_id"), count("*").alias("runs"))
        .filter(col("runs") > 1)
    )
    first_run_id = coalesce("first_run_id", "run_id")
    return join_lookup(runs_df, duplicates_df, fingerprint_key).select(
        *RUN_KEY_COLUMNS,
        "files",
        "fingerprint",
        first_run_id.alias("first_run_id"),
        (first_run_id != col("run_id")).alias("is_repeat"),
    )


def check_deliveries(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return each file's size, digest and first fetch, with a ``refusal`` for a missing or mismatched checksum."""
    expected_checksum = lower(strip("sha256"))
    expected_df = manifest_df.groupBy(*FILE_KEY).agg(
        F.min(expected_checksum).alias("least"),
        F.max(expected_checksum).alias("greatest"),
        F.min(struct("fetched_at_utc", "url")).alias("fetch"),
    )
    reject_reason = when(col("least").isNull(), "no_checksum").when(
        (col("least") != col("sha256")) | (col("greatest") != col("sha256")),
        "checksum_mismatch",
    )
    digests_df = with_digest(files_df).select(*FILE_KEY, "size_bytes", "sha256")
    return digests_df.join(expected_df, list(FILE_KEY), "left").select(
        *digests_df.columns, "fetch.*", reject_reason.alias("refusal")
    )


def deduplicate_incoming_content(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    arrival: Sequence[str],
    keep_batch_duplicates: bool = False,
) -> DataFrame:
    """Add each incoming row's ``outcome`` and a ``holder`` identifying the canonical copy of its content.

    Rejected rows use their ``refusal`` as the outcome. The others are deduplicated by source and
    content hash: the first by the ``arrival`` columns is 'stored', unless the store's manifest
    already lists that content, and the rest are 'unchanged'. With ``keep_batch_duplicates``, rows are
    compared only with stored content. ``holder`` is a struct of ``is_new`` and the arrival columns.
    """
    is_accepted = col("refusal").isNull()

    def build_candidate(is_new: bool) -> Column:
        return struct(lit(is_new).alias("is_new"), *arrival)

    candidates_df = incoming_df.filter(is_accepted).select(
        *CONTENT_KEY, build_candidate(True).alias("claim")
    )
    duplicates_df = (
        candidates_df.unionByName(
            stored_df.select(*CONTENT_KEY, build_candidate(False).alias("claim"))
        )
        .groupBy(*CONTENT_KEY)
        .agg(F.min("claim").alias("holder"), F.max("claim").alias("last"))
        .filter(col("last.is_new") & (col("holder") != col("last")))
        .drop("last")
    )
    if keep_batch_duplicates:
        duplicates_df = duplicates_df.filter(~col("holder.is_new"))
    outcome = coalesce(
        "refusal", when(col("holder") == build_candidate(True), STORED), lit(UNCHANGED)
    )
    return (
        join_lookup(incoming_df, duplicates_df, CONTENT_KEY)
        .withColumn(
            "holder", when(is_accepted, coalesce("holder", build_candidate(True)))
        )
        .withColumn("outcome", outcome)
        .drop("refusal")
    )
