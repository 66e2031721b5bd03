"""Upsert into the target table: full batches, audited partition loads and retries of failed partitions.

A load writes only new rows and rows whose record hash has changed; it never deletes. Rejected rows
are appended to the target's 'quarantine' table, which accumulates across all loads.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from worksledger.errors import reconcile_row_counts
from worksledger.functions.parsing import timestamp_literal
from worksledger.operators import loading
from worksledger.operators.loading import (
    INSERTED,
    KEY,
    LOAD_COLUMNS,
    UNCHANGED,
    UPDATED,
    VALUE_COLUMNS,
)
from worksledger.operators.ordering import with_rank
from worksledger.plans import layout
from worksledger.session import run_in_parallel
from worksledger.settings import JobRun, utc_now
from worksledger.sources.keyed import KeyedTable
from worksledger.sources.layers import (
    Draft,
    ExternalTable,
    Report,
    Table,
    Version,
    Warehouse,
    checking,
)
from worksledger.sources.partitions import Slice, read_slice
from worksledger.sources.scratch import materialize
from worksledger.sources.tables import create_summary_table

TARGET = KeyedTable("contracts", (KEY,))
SUCCESS, FAILED = "success", "failed"
AUDIT_COUNTS = (
    "rows_read",
    "records_inserted",
    "records_updated",
    "records_quarantined",
)
AUDIT_SCHEMA = """
    load_id bigint, load_run_id string, curated_run_id string, partition_path string, load_year int,
    load_month int, rows_read bigint, records_inserted bigint, records_updated bigint,
    records_quarantined bigint, status string, error_message string, started_at_utc timestamp_ntz,
    finished_at_utc timestamp_ntz"""


class LoadResult(NamedTuple):
    """The target version committed by a load and the action taken for each accepted row."""

    version: Version
    actions: DataFrame


def read_target(warehouse: Warehouse) -> DataFrame:
    """Read the latest committed version of the target table."""
    return TARGET.read(warehouse.layer(layout.TARGET).require())


def read_audit_log(warehouse: Warehouse) -> DataFrame:
    """Read the audit log, which has one row per partition load attempt."""
    return warehouse.layer(layout.AUDIT).require().read("attempts")


def bootstrap_target(warehouse: Warehouse, contracts: DataFrame) -> Version:
    """Initialize the target from an existing table. No-op if the target already exists."""
    layer = warehouse.layer(layout.TARGET)
    return layer.create(lambda draft: {"target_rows": TARGET.upsert(draft, contracts)})


def bootstrap_audit_log(warehouse: Warehouse, attempts: DataFrame) -> Version:
    """Initialize the audit log from existing load attempts. No-op if the log already exists."""
    widened = attempts.withColumns(
        {name: col(name).cast("bigint") for name in AUDIT_COUNTS}
    )
    return warehouse.layer(layout.AUDIT).create(
        lambda draft: _append_attempts(draft, widened)
    )


def _append_attempts(draft: Draft, attempts: DataFrame) -> Report:
    observation = Observation()
    draft.append(
        "attempts", attempts.observe(observation, F.max("load_id").alias("last"))
    )
    return {
        "last_load_id": max(_last_load_id(draft.base), observation.get["last"] or 0)
    }


def _last_load_id(audit_log: Version) -> int:
    return audit_log.report.get("last_load_id", 0)


def _upsert(
    draft: Draft, rows: DataFrame, job: JobRun, count: int | None = None
) -> None:
    """Upsert changed rows with load metadata, casting them to the target's existing column types."""
    schema = draft.base.tables.get(TARGET.name, rows).schema
    data_columns = (col(name).cast(schema[name].dataType) for name in LOAD_COLUMNS)
    metadata_columns = lit(job.run_id).alias("load_run_id"), timestamp_literal(
        job.started_at
    ).alias("loaded_at_utc")
    TARGET.upsert(draft, rows.select(*data_columns, *metadata_columns), count)


def _write_quarantine(draft: Draft, rejected: DataFrame, job: JobRun) -> Report:
    """Append rejected rows, which must include ``load_scope`` and ``load_id``, to 'quarantine'.

    Values are serialized as JSON because column types vary between batches.
    """
    entries = rejected.select(
        KEY,
        "error_codes",
        to_json(struct(*LOAD_COLUMNS), {"ignoreNullFields": "false"}).alias("offered"),
        "load_scope",
        col("load_id").cast("bigint"),
        lit(draft.base.number + 1).alias("target_version"),
    )
    error_counts = Observation()
    count_exprs = (
        count_if(col("error_codes").contains(rule.code)).alias(rule.code)
        for rule in loading.load_rules()
    )
    rows = draft.append(
        "quarantine",
        layout.quarantined(entries, job).observe(error_counts, *count_exprs),
    ).rows
    return {
        "rows_quarantined": rows,
        "rejections": {
            code: count for code, count in error_counts.get.items() if count
        },
    }


def load(
    warehouse: Warehouse,
    batch: DataFrame | Table,
    job: JobRun,
    inputs: Mapping[str, str] | None = None,
    validate: Callable[[DataFrame], DataFrame] = loading.with_load_errors,
    load_id: int | None = None,
) -> LoadResult:
    """Upsert a batch in a single commit, along with its report, 'actions' and the rows ``validate`` rejects.

    The batch is compared with the target once. If nothing changed, the target's files are not rewritten.
    """
    table = ExternalTable(batch) if isinstance(batch, DataFrame) else batch

    def write_actions(draft: Draft, valid_rows: DataFrame) -> Report:
        compared = loading.with_action(
            valid_rows,
            TARGET.read_or_empty(draft.base, table.read(), against=table.rows),
        )
        change = when(col("action") != UNCHANGED, struct(*VALUE_COLUMNS)).alias(
            "change"
        )
        action_counts = Observation()
        count_exprs = (
            count_if(col("action") == action).alias(action)
            for action in (INSERTED, UPDATED, UNCHANGED)
        )
        draft.write(
            "actions",
            compared.select(KEY, "action", change).observe(action_counts, *count_exprs),
            ["action"],
        )
        return action_counts.get

    def write(draft: Draft) -> Report:
        load_metadata = {
            "load_scope": lit(draft.inputs.get("scope", "full")),
            "load_id": lit(load_id),
        }
        with checking(table) as observe_input:
            validated = validate(table.read())
            action_counts, quarantine = run_in_parallel(
                warehouse.spark,
                lambda: write_actions(
                    draft, loading.filter_valid_rows(observe_input(validated))
                ),
                lambda: _write_quarantine(
                    draft, loading.rejected(validated).withColumns(load_metadata), job
                ),
            )
        reconcile_row_counts(
            "load",
            table.rows,
            quarantined=quarantine["rows_quarantined"],
            **action_counts,
        )
        changes = (
            draft.tables["actions"]
            .read()
            .filter(col("action") != UNCHANGED)
            .select(KEY, "change.*")
        )
        _upsert(draft, changes, job, action_counts[INSERTED] + action_counts[UPDATED])
        return {
            "job_run_id": job.run_id,
            "rows_read": table.rows,
            "rows_loadable": sum(action_counts.values()),
            **quarantine,
            **action_counts,
            "target_rows": draft.tables[TARGET.name].rows,
        }

    version = warehouse.layer(layout.TARGET).publish(write, inputs)
    return LoadResult(version, version.read("actions").select(KEY, "action"))


def load_slice(
    warehouse: Warehouse, run_id: str, partition: Slice, job: JobRun
) -> Report:
    """Load one year or month partition of a release and return its audit row.

    The attempt is logged on both success and failure. A failure leaves the target unchanged and is
    reported in ``status`` and ``error_message``, so the caller can continue with other partitions.
    """
    audit = warehouse.layer(layout.AUDIT)
    audit_base = audit.current()
    load_id = _last_load_id(audit_base) + 1
    attempt = {
        "load_id": load_id,
        "load_run_id": job.run_id,
        "curated_run_id": run_id,
        "partition_path": partition.path,
        "load_year": partition.year,
        "load_month": partition.month,
        "started_at_utc": utc_now(),
    }
    try:
        partitioned = warehouse.layer(layout.PARTITIONED, run_id).require()
        inputs = {**partitioned.inputs, "run_id": run_id, "scope": str(partition)}
        report = load(
            warehouse, read_slice(partitioned, partition), job, inputs, load_id=load_id
        ).version.report
        counts = (
            report[name]
            for name in ("rows_read", INSERTED, UPDATED, "rows_quarantined")
        )
        attempt.update(zip(AUDIT_COUNTS, counts), status=SUCCESS, error_message=None)
    except Exception as error:
        attempt.update(
            dict.fromkeys(AUDIT_COUNTS, 0),
            status=FAILED,
            error_message=f"{type(error).__name__}: {error}",
        )

    attempt["finished_at_utc"] = utc_now()
    audit_entry = create_summary_table(warehouse.spark, [attempt], AUDIT_SCHEMA)
    audit.publish(lambda draft: _append_attempts(draft, audit_entry), base=audit_base)
    return attempt


def retry_failed_slices(
    warehouse: Warehouse, run_id: str, batch: DataFrame, job: JobRun
) -> DataFrame:
    """Reload from ``batch`` every partition whose latest attempt failed, and return each outcome.

    Equivalent to loading the partitions sequentially by year and month, with each full-year load after
    that year's months, but uses one pass over the batch and one commit regardless of partition count.
    """
    audit = warehouse.layer(layout.AUDIT)
    audit_base = audit.require()
    failed = loading.get_failed_partitions(audit_base.read("attempts"))
    load_order = ["load_year", asc_nulls_last("load_month")]
    slices = materialize(with_rank(failed, load_order, "turn", ranges=col("load_year")))
    load_id = col("turn") + _last_load_id(audit_base)

    def write(draft: Draft) -> Report:
        validated = loading.with_load_errors(
            loading.select_partition_rows(batch.select(*LOAD_COLUMNS), slices), "turn"
        )
        target = TARGET.read_or_empty(draft.base, like=batch, against=batch.count())
        accepted = materialize(
            loading.with_sequential_action(loading.filter_valid_rows(validated), target)
        )
        rejected = loading.rejected(validated)
        _, quarantine, outcomes = run_in_parallel(
            warehouse.spark,
            lambda: _upsert(draft, loading.get_latest_changes(accepted), job),
            lambda: _write_quarantine(
                draft, rejected.withColumn("load_id", load_id), job
            ),
            lambda: draft.write(
                "slices", _partition_outcomes(slices, accepted, rejected)
            ),
        )
        target_rows = draft.tables[TARGET.name].rows
        return {
            "job_run_id": job.run_id,
            "slices": outcomes.rows,
            **quarantine,
            "target_rows": target_rows,
        }

    retried = (
        warehouse.layer(layout.TARGET)
        .publish(write, {"run_id": run_id, "scope": "retry"})
        .read("slices")
    )

    def write_audit_log(draft: Draft) -> Report:
        attempts = retried.withColumns(
            {
                "load_id": load_id,
                "load_run_id": lit(job.run_id),
                "curated_run_id": lit(run_id),
                "error_message": when(
                    col("status") == FAILED, "the batch has no rows in this slice"
                ),
                "started_at_utc": timestamp_literal(job.started_at),
                "finished_at_utc": timestamp_literal(utc_now()),
            }
        )
        return _append_attempts(
            draft, attempts.select(draft.base.tables["attempts"].schema.names)
        )

    audit.publish(write_audit_log, base=audit_base)
    return retried


def _partition_outcomes(
    slices: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    action = col("action")
    counts = (
        accepted.select("turn", "action")
        .unionByName(rejected.select("turn"), allowMissingColumns=True)
        .groupBy("turn")
        .agg(
            F.count("*"),
            count_if(action == INSERTED),
            count_if(action == UPDATED),
            count_if(action.isNull()),
        )
        .toDF("turn", *AUDIT_COUNTS)
    )
    outcomes = slices.join(counts, "turn", "left").fillna(0, list(AUDIT_COUNTS))
    return outcomes.withColumn(
        "status", when(col("rows_read") > 0, SUCCESS).otherwise(FAILED)
    )
