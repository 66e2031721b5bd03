"""Stage one release into typed contracts, their members, a quarantine table and a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from worksledger.errors import reconcile_row_counts
from worksledger.operators.children import member_rows
from worksledger.operators.staging import Staging, staging_report
from worksledger.plans import layout
from worksledger.settings import DEFAULTS, JobRun, Settings
from worksledger.sources.layers import (
    QUARANTINE,
    Draft,
    Report,
    Table,
    Version,
    Warehouse,
    checking,
)
from worksledger.sources.tables import require_columns, schema_of

MEMBER_LINEAGE_COLUMNS = ("source_name", "raw_run_id", "job_run_id", "staged_at_utc")


def quarantine_rows(
    rejected: DataFrame, job: JobRun, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add lineage columns to rejected rows and format them for the quarantine table."""
    return layout.quarantined(
        rejected.withColumn("source_name", lit(settings.source_name)), job
    )


def stage(
    warehouse: Warehouse,
    run_id: str,
    release: Table,
    job: JobRun,
    settings: Settings = DEFAULTS,
    rebuild: bool = False,
    ingested_at: str | None = None,
) -> Version:
    """Publish the 'contracts', 'members', 'quarantine' and 'report' tables for one release."""

    def write(draft: Draft) -> Report:
        require_columns(release.schema.names, schema_of("raw_contracts").names)
        lineage = {
            "source_name": lit(settings.source_name),
            "source_revision": lit(run_id),
            "ingested_at_utc": lit(ingested_at).cast("timestamp_ntz"),
        }
        with checking(release) as observe_checksum:
            parsed = (
                Staging(release.read(), observe_checksum)
                .both(rejected_as=QUARANTINE)
                .withColumns(lineage)
            )
            parsed = layout.with_job_metadata(parsed, job, "staged_at_utc")
            contracts, rejected = draft.sieve(
                "contracts", parsed, order=["contract_id"]
            )
        quarantine = draft.write("quarantine", quarantine_rows(rejected, job, settings))
        reconcile_row_counts(
            "staging", release.rows, staged=contracts.rows, quarantined=quarantine.rows
        )

        staged = contracts.read()
        outcomes = staged.unionByName(
            quarantine.read().select("raw_run_id", "error_codes"),
            allowMissingColumns=True,
        )
        members, _ = draft.write_all(
            {
                "members": member_rows(staged, "contract_id", *MEMBER_LINEAGE_COLUMNS),
                "report": staging_report(outcomes),
            }
        ).values()
        return {
            "job_run_id": job.run_id,
            "rows_in": release.rows,
            "rows_out": contracts.rows,
            "rows_quarantined": quarantine.rows,
            "member_rows": members.rows,
        }

    def fingerprint_inputs() -> dict[str, str]:
        return {
            "contracts": str(release.fingerprint),
            "source_name": settings.source_name,
        }

    return warehouse.layer(layout.STAGED, run_id).build(
        write, fingerprint_inputs, rebuild
    )
