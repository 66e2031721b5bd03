"""Landing step: ingest source data into an append-only raw store.

Small files are stored as Parquet rows, sorted by source and run, because millions of files would
overwhelm the file system. Content and manifest entries are committed atomically. Data counts as
already stored only after its stored copy has been verified, and corrupt copies are never repaired.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    nvl2,
    when,
)

from worksledger.errors import ChecksumMismatchError, reconcile_row_counts
from worksledger.functions.hashing import SHA256_HEX_PATTERN
from worksledger.functions.text import holds, strip
from worksledger.operators import manifests
from worksledger.operators.joins import is_broadcastable, join_lookup
from worksledger.operators.listings import run_outcomes, replay_pagination
from worksledger.operators.manifests import FILE_KEY, RESPONSE_KEY, STORED, UNCHANGED
from worksledger.plans import layout
from worksledger.session import run_in_parallel
from worksledger.settings import DEFAULTS, JobRun, Settings
from worksledger.sources import jsonstat, pxweb
from worksledger.sources.layers import (
    Draft,
    ExternalTable,
    Report,
    Version,
    Warehouse,
    fingerprints,
)
from worksledger.sources.listings import RUN_KEY_COLUMNS, read_pages
from worksledger.sources.scratch import materialize

DIGEST_COLUMNS = ("size_bytes", "sha256")
FETCH_COLUMNS = ("fetched_at_utc", "url")
ORIGIN_COLUMNS = ("url", "revision", "licence")
# Source settings captured at fetch time. Missing columns are filled with nulls.
RESPONSE_SETTINGS = ("region_dimension", "region_match", *ORIGIN_COLUMNS)
STORE_DAMAGED = "store_damaged"


def land_release(
    warehouse: Warehouse,
    run_id: str,
    tables: Mapping[str, DataFrame],
    job: JobRun,
    rebuild: bool = False,
) -> Version:
    """Store a release and its lookup tables as is, reusing an identical copy unless ``rebuild`` is set."""
    spark = warehouse.spark
    layer = warehouse.layer(layout.RAW, run_id)
    current = layer.current()
    if current.exists and not rebuild:
        incoming_fingerprints = fingerprints(
            spark, {name: ExternalTable(table) for name, table in tables.items()}
        )
        if incoming_fingerprints == fingerprints(spark, current.tables):
            run_in_parallel(
                spark, *(table.verified for table in current.tables.values())
            )
            return current.as_reused()

    def write(draft: Draft) -> Report:
        row_counts = {
            name: table.rows for name, table in draft.write_all(tables).items()
        }
        return {
            "job_run_id": job.run_id,
            "ingested_at_utc": job.started_at,
            "rows": row_counts,
        }

    return layer.publish(write)


def _append_to_store(
    draft: Draft,
    incoming: DataFrame,
    entries: DataFrame,
    keys: tuple[str, ...],
    job: JobRun,
) -> Report:
    """Append ``entries`` to the manifest and the matching incoming rows to the content table.

    Usually either almost all rows are new or almost none are. Joining on the smaller key set avoids
    shuffling the content.
    """
    manifest = draft.append(
        "manifest", layout.with_job_metadata(entries, job, "landed_at_utc")
    )
    new_keys = manifest.read().select(*keys)
    if 2 * manifest.rows > incoming.count():
        excluded_keys = incoming.select(*keys).subtract(new_keys)
        content = join_lookup(incoming, excluded_keys, keys, "left_anti")
    else:
        content = join_lookup(incoming, new_keys, keys, "left_semi")
    stored = draft.append("content", content.sortWithinPartitions(*keys))
    reconcile_row_counts("landing", manifest.rows, stored=stored.rows)
    return {"job_run_id": job.run_id, "stored": stored.rows}


def _file_entries(file_metadata: DataFrame, settings: Settings) -> DataFrame:
    provenance_columns = (
        lit(getattr(settings, name)).cast("string").alias(name)
        for name in ("revision", "licence")
    )
    return file_metadata.select(
        *FILE_KEY, *DIGEST_COLUMNS, *FETCH_COLUMNS, *provenance_columns
    )


def bootstrap_file_store(
    warehouse: Warehouse, files: DataFrame, manifest: DataFrame, job: JobRun
) -> Version:
    """Initialize the file store by copying another without validation. No-op if the store already exists."""
    entries = layout.with_job_metadata(
        _file_entries(manifest, DEFAULTS), job, "landed_at_utc"
    )

    def write(draft: Draft) -> Report:
        copied = draft.write_all(
            {"content": files.select(*FILE_KEY, "content"), "manifest": entries}
        )
        return {"job_run_id": job.run_id, "stored": copied["content"].rows}

    return warehouse.layer(layout.DELIVERIES).create(write)


def ingest_files(
    warehouse: Warehouse,
    files: DataFrame,
    manifest: DataFrame,
    job: JobRun,
    settings: Settings = DEFAULTS,
    store_twins: bool = False,
) -> Version:
    """Store files that match their expected checksum, deduplicating by content within each source.

    The 'outcomes' table records each file's outcome, the run that stores its content, and that copy's
    URL and fetch time. Different content under an existing file key is rejected as 'name_taken'.
    A duplicate is marked 'store_damaged' instead of 'unchanged' if the run storing it no longer matches
    its manifest. With ``store_twins``, identical new files within this batch are all stored.
    """

    def write(draft: Draft) -> Report:
        incoming = manifests.check_deliveries(files, manifest)
        stored = (
            draft.base.tables["manifest"].verified()
            if draft.base.exists
            else incoming.limit(0)
        )
        stored_digests = stored.groupBy(*FILE_KEY).agg(
            F.min("sha256").alias("taken_by")
        )
        rejection_reason = coalesce(
            "refusal", when(col("taken_by") != col("sha256"), "name_taken")
        )
        incoming = materialize(
            incoming.join(stored_digests, list(FILE_KEY), "left").withColumn(
                "refusal", rejection_reason
            )
        )
        # Within a run, order incoming files by name and stored files by fetch time and URL.
        incoming = incoming.withColumn("turn", col("file_name"))
        stored = stored.withColumn("turn", lit(""))
        classified = manifests.deduplicate_incoming_content(
            incoming, stored, ["run_id", "turn", *FETCH_COLUMNS], store_twins
        )
        stored_copy_columns = (
            col("holder.run_id").alias("stored_run_id"),
            *(f"holder.{name}" for name in FETCH_COLUMNS),
        )
        validated = (
            _flag_corrupt_runs(classified, draft.base)
            if draft.base.exists
            else classified
        )
        outcomes = draft.write(
            "outcomes",
            validated.select(
                *FILE_KEY, "outcome", *stored_copy_columns, *DIGEST_COLUMNS
            ),
        )
        new_entries = _file_entries(
            outcomes.read().filter(col("outcome") == STORED), settings
        )
        return {
            "offered": outcomes.rows,
            **_append_to_store(draft, files, new_entries, FILE_KEY, job),
        }

    return warehouse.layer(layout.DELIVERIES).publish(write)


def _flag_corrupt_runs(incoming: DataFrame, store: Version) -> DataFrame:
    """Verify the runs that already store incoming content, and flag files whose stored run is corrupt."""
    join_keys = ["source_name", "holding_run"]
    incoming = materialize(
        incoming.withColumn(
            "holding_run", when(~col("holder.is_new"), col("holder.run_id"))
        )
    )
    runs = materialize(
        incoming.select(*join_keys).dropna().distinct().toDF(*RUN_KEY_COLUMNS)
    )
    tables = [store.tables["content"].salvage(), store.read("manifest")]
    if is_broadcastable(runs):
        tables = [
            table.join(broadcast(runs), list(RUN_KEY_COLUMNS), "left_semi")
            for table in tables
        ]
    run_checks = manifests.check_runs(
        manifests.check_file_integrity(*tables)
    ).withColumnRenamed("run_id", "holding_run")
    flagged = join_lookup(incoming, run_checks.filter(~col("run_verified")), join_keys)
    return flagged.withColumn(
        "outcome", nvl2("run_verified", lit(STORE_DAMAGED), "outcome")
    )


def land_files(
    warehouse: Warehouse,
    files: DataFrame,
    manifest: DataFrame,
    job: JobRun,
    settings: Settings = DEFAULTS,
) -> Version:
    """Run ``ingest_files``, then raise an error naming the run if a file duplicates content in a corrupt run."""
    version = ingest_files(warehouse, files, manifest, job, settings)
    corrupt_row = (
        version.read("outcomes").filter(col("outcome") == STORE_DAMAGED).first()
    )
    if corrupt_row is not None:
        raise ChecksumMismatchError(
            f"the stored run {corrupt_row.stored_run_id} of {corrupt_row.source_name} is damaged"
        )
    return version


def _validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response's size, digest and cell count, with any rejection reason in ``refusal``."""
    decoded = manifests.with_digest(
        pxweb.with_completeness_verdicts(jsonstat.decode_datasets(responses)),
        "response_body",
    )
    table_rows = when(col("verdict").isin("complete", "unchecked"), col("actual_rows"))
    expected_digest = lower(strip("expected_sha256"))
    rejection_reason = (
        when(col("cell_count").isNull(), "invalid")
        .when(~holds(expected_digest.rlike(SHA256_HEX_PATTERN)), "no_checksum")
        .when(expected_digest != col("sha256"), "checksum_mismatch")
    )
    return decoded.withColumn(
        "cell_count", coalesce("dataset_cells", table_rows)
    ).select(
        "cube_id",
        "source_name",
        "fetched_at_utc",
        "cell_count",
        *DIGEST_COLUMNS,
        *ORIGIN_COLUMNS,
        rejection_reason.alias("refusal"),
    )


def require_intact_responses(entries: DataFrame, responses: DataFrame) -> None:
    """Raise ``ChecksumMismatchError`` if any manifest entry lacks an intact stored response body."""
    corrupt_row = (
        manifests.with_intact_flag(entries, responses).filter(~col("is_intact")).first()
    )
    if corrupt_row is not None:
        raise ChecksumMismatchError(
            f"the stored response {corrupt_row.cube_id} of {corrupt_row.source_name} is damaged"
        )


def land_statistics(warehouse: Warehouse, responses: DataFrame, job: JobRun) -> Version:
    """Store statistics responses that decode successfully, match their checksum and are new to their source.

    The 'sources' table records the expected digest of each source's latest response, stored or not.
    """
    missing_columns = [
        name for name in RESPONSE_SETTINGS if name not in responses.columns
    ]
    responses = responses.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("string"))
    )

    def write(draft: Draft) -> Report:
        incoming = materialize(_validate_responses(responses))
        stored = (
            draft.base.tables["manifest"].verified()
            if draft.base.exists
            else incoming.limit(0)
        )
        classified = manifests.deduplicate_incoming_content(
            incoming, stored, arrival=["fetched_at_utc", "cube_id"]
        )
        if draft.base.exists:
            already_stored = classified.filter(
                (col("outcome") == UNCHANGED) & ~col("holder.is_new")
            )
            stored_entries = already_stored.select(
                "source_name", "holder.cube_id", "sha256"
            ).distinct()
            require_intact_responses(
                stored_entries, draft.base.tables["content"].salvage()
            )
        expected = responses.select(*RESPONSE_KEY, "fetched_at_utc", "expected_sha256")
        previous = draft.base.read_or_empty("sources", like=expected).join(
            expected, list(RESPONSE_KEY), "left_anti"
        )
        outcomes, _ = draft.write_all(
            {
                "outcomes": classified.withColumn(
                    "stored_cube_id", col("holder.cube_id")
                ).drop("holder"),
                "sources": manifests.get_latest_responses(expected.union(previous)),
            }
        ).values()
        new_entries = (
            outcomes.read()
            .filter(col("outcome") == STORED)
            .drop("outcome", "stored_cube_id")
        )
        return {
            "offered": outcomes.rows,
            **_append_to_store(draft, responses, new_entries, RESPONSE_KEY, job),
        }

    return warehouse.layer(layout.STATISTICS).publish(write)


def _verified_manifest(store: Version) -> DataFrame:
    """Return a raw store's manifest after verifying every stored file against it."""
    manifest = store.tables["manifest"].verified()
    file_checks = manifests.check_file_integrity(
        store.tables["content"].salvage(), manifest
    )
    corrupt_row = file_checks.filter(col("verdict") != "ok").first()
    if corrupt_row is not None:
        raise ChecksumMismatchError(
            "{file_name} of {source_name}, run {run_id}, is {verdict}".format(
                **corrupt_row.asDict()
            )
        )
    return manifest


def land_pages(warehouse: Warehouse, files: DataFrame, job: JobRun) -> Version:
    """Store each run's consecutive non-empty pages, starting at page 1.

    The 'runs' table records how each run ended and where to resume. Previously stored pages
    are verified and take precedence over incoming files with the same key.
    """

    def write(draft: Draft) -> Report:
        runs = files.select(*RUN_KEY_COLUMNS)
        stored = _verified_manifest(draft.base) if draft.base.exists else None
        new_files = (
            files if stored is None else files.join(stored, list(FILE_KEY), "left_anti")
        )
        page_columns = [
            "page",
            array_size("records").alias("record_count"),
            "is_empty",
            "total_pages",
        ]
        pages = manifests.with_digest(read_pages(new_files)).select(
            *FILE_KEY, *DIGEST_COLUMNS, *page_columns, lit(True).alias("is_new")
        )
        if stored is not None:
            pages = pages.union(
                stored.withColumn("is_new", lit(False)).select(pages.columns)
            )
            runs = runs.union(draft.base.read("runs").select(*RUN_KEY_COLUMNS))
        visited_pages = materialize(replay_pagination(pages))
        new_entries = visited_pages.filter(
            col("is_new") & col("record_count").isNotNull()
        ).drop("is_new")
        report, outcomes = run_in_parallel(
            warehouse.spark,
            lambda: _append_to_store(draft, files, new_entries, FILE_KEY, job),
            lambda: draft.write("runs", run_outcomes(runs.distinct(), visited_pages)),
        )
        return {"runs": outcomes.rows, **report}

    return warehouse.layer(layout.LISTINGS).publish(write)
