"""Validate a batch against the target table's constraints and determine each row's upsert action."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from worksledger.functions.contracts import is_progress_out_of_range
from worksledger.functions.hashing import SHA256_HEX_PATTERN
from worksledger.functions.text import holds, is_blank, strip
from worksledger.operators.joins import join_lookup, with_duplicate_flag
from worksledger.operators.rules import Rule, codes_in_order
from worksledger.sources.partitions import Slice

KEY = "contract_id"
VALUE_COLUMNS = (
    "project_cost",
    "physical_accomplishment",
    "start_date",
    "infra_year",
    "is_delayed",
    "status_name",
    "record_hash",
)
LOAD_COLUMNS = (KEY, *VALUE_COLUMNS)
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def missing_id_rule() -> Rule:
    """Return the required-id rule, the only one that applies to every row and event, including deletes."""
    return Rule("Q_LOAD_MISSING_CONTRACT_ID", is_blank(KEY))


def constraint_rules() -> list[Rule]:
    """Return the target's value constraints. Null cost and progress values are allowed."""
    return [
        Rule("Q_LOAD_NEGATIVE_PROJECT_COST", col("project_cost") < 0),
        Rule(
            "Q_LOAD_PROGRESS_OUT_OF_RANGE",
            is_progress_out_of_range(col("physical_accomplishment")),
        ),
        Rule("Q_LOAD_MISSING_STATUS", is_blank("status_name")),
        Rule(
            "Q_LOAD_BAD_RECORD_HASH",
            ~holds(col("record_hash").rlike(SHA256_HEX_PATTERN)),
        ),
    ]


def load_rules() -> list[Rule]:
    """Return all validation rules for a batch row, in reporting order."""
    return [
        missing_id_rule(),
        Rule("Q_LOAD_DUPLICATE_CONTRACT_ID", col("is_repeated")),
        *constraint_rules(),
    ]


def with_load_errors(batch: DataFrame, *within: str) -> DataFrame:
    """Add ``error_codes`` to each row. Duplicates are detected on the trimmed id plus the ``within`` columns."""
    flagged_df = with_duplicate_flag(
        batch.withColumn("trimmed_id", strip(KEY)), [*within, "trimmed_id"]
    )
    return flagged_df.select(
        *batch.columns, codes_in_order(load_rules()).alias("error_codes")
    )


def with_value_errors(curated: DataFrame) -> DataFrame:
    """Add ``error_codes`` for value constraints only, since curated contracts are deduplicated in staging."""
    return curated.withColumn("error_codes", codes_in_order(constraint_rules()))


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows without ``error_codes``."""
    return validated_df.filter(col("error_codes").isNull()).drop("error_codes")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with ``error_codes``."""
    return validated_df.filter(col("error_codes").isNotNull())


def _stored_hashes(target_df: DataFrame) -> DataFrame:
    return target_df.select(KEY, col("record_hash").alias("stored_hash"))


def _upsert_action(previous_hash: Column) -> Column:
    has_changed = previous_hash != col("record_hash")
    return (
        when(previous_hash.isNull(), INSERTED)
        .when(has_changed, UPDATED)
        .otherwise(UNCHANGED)
    )


def with_action(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add the upsert ``action`` for each valid row. Only the target's ids and hashes are read."""
    joined_df = source_df.join(_stored_hashes(target_df), KEY, "left")
    return joined_df.withColumn("action", _upsert_action(col("stored_hash"))).drop(
        "stored_hash"
    )


def get_failed_partitions(audit_log_df: DataFrame) -> DataFrame:
    """Return the partitions whose latest load attempt failed, with that attempt's load id and path."""
    last_attempts_df = audit_log_df.groupBy("load_year", "load_month").agg(
        F.max(struct("load_id", "status", "partition_path")).alias("last")
    )
    return last_attempts_df.filter(col("last.status") == "failed").select(
        col("last.load_id").alias("failed_load_id"),
        "load_year",
        "load_month",
        "last.partition_path",
    )


def summarise_partition_loads(audit_log_df: DataFrame) -> DataFrame:
    """Summarise each partition's attempts, failures, latest status, last success time and record counts."""
    succeeded = col("status") == "success"
    return audit_log_df.groupBy("load_year", "load_month").agg(
        count("*").alias("attempts"),
        count_if(col("status") == "failed").alias("failures"),
        max_by("status", "load_id").alias("last_status"),
        F.max(when(succeeded, col("finished_at_utc"))).alias("last_success_at_utc"),
        *(
            F.sum(name).alias(name)
            for name in ("records_inserted", "records_updated", "records_quarantined")
        ),
    )


def select_partition_rows(batch: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Return each batch row once per matching ``load_scope``: its month, its year, both or neither.

    ``partitions_df`` has ``load_year``, ``load_month`` (null for a full year) and the load order in ``turn``.
    """
    year = F.year("start_date")
    month = F.month("start_date")
    candidates_df = batch.filter(col("start_date").isNotNull()).withColumn(
        "load_scope", explode(array(concat_ws("-", year, month), concat_ws("-", year)))
    )
    scopes_df = partitions_df.select(
        concat_ws("-", "load_year", "load_month").alias("load_scope"), "turn"
    )
    return join_lookup(candidates_df, scopes_df, ["load_scope"], "inner")


def with_sequential_action(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add each row's upsert ``action`` as if the partitions were loaded sequentially in ``turn`` order.

    After any upsert action, the target's hash equals the row's hash. Each row therefore only needs
    comparing with the previous row for the same id, so one pass handles any number of partitions.
    An id has at most one valid row per load partition, which bounds the window size.
    """
    previous_hash = coalesce(
        lag("record_hash").over(Window.partitionBy(KEY).orderBy("turn")), "stored_hash"
    )
    joined_df = source_df.join(_stored_hashes(target_df), KEY, "left").withColumn(
        "stored_hash", previous_hash
    )
    return joined_df.withColumn("action", _upsert_action(col("stored_hash"))).drop(
        "stored_hash"
    )


def get_latest_changes(actions_df: DataFrame) -> DataFrame:
    """Return the load columns of the latest insert or update for each id."""
    changes_df = actions_df.filter(col("action") != UNCHANGED)
    return (
        changes_df.groupBy(KEY)
        .agg(max_by(struct(*VALUE_COLUMNS), "turn").alias("row"))
        .select(KEY, "row.*")
    )


def compare_with_target(
    expected_df: DataFrame, target_df: DataFrame, scope: Slice | None = None
) -> DataFrame:
    """Return each id with its reconciliation ``problem``: 'missing', 'hash_differs', 'extra' or null.

    If given, ``scope`` filters the expected rows. They are still compared with the whole target,
    and no rows are reported as extra.
    """
    if scope is not None:
        expected_df = expected_df.filter(scope.holds(col("start_date")))
    joined_df = expected_df.select(KEY, "record_hash").join(
        _stored_hashes(target_df), KEY, "left" if scope else "full"
    )
    mismatch_type = (
        when(col("record_hash").isNull(), "extra")
        .when(col("stored_hash").isNull(), "missing")
        .when(col("stored_hash") != col("record_hash"), "hash_differs")
    )
    return joined_df.select(KEY, mismatch_type.alias("problem"))


def find_target_mismatches(
    expected_df: DataFrame, target_df: DataFrame, scope: Slice | None = None
) -> DataFrame:
    """Return contracts that are missing, extra or have a different hash in the target."""
    mismatches_df = compare_with_target(expected_df, target_df, scope).filter(
        col("problem").isNotNull()
    )
    severity = when(col("problem") == "extra", "WARN").otherwise("FAIL")
    return mismatches_df.select(
        lit(str(scope or "full")).alias("check_scope"), "*", severity.alias("severity")
    )
