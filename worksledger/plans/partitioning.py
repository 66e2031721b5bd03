"""Partitioning step: partition contracts by year and month so each partition can be read independently."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from worksledger.errors import ChecksumMismatchError, reconcile_row_counts
from worksledger.plans import layout
from worksledger.settings import JobRun
from worksledger.sources.layers import (
    Draft,
    Report,
    Table,
    Version,
    Warehouse,
    checking,
)
from worksledger.sources.partitions import (
    MONTH,
    YEAR,
    repartition_for_write,
    build_partition_manifest,
)


def partition(
    warehouse: Warehouse,
    run_id: str,
    contracts: Table,
    job: JobRun,
    rebuild: bool = False,
) -> Version:
    """Publish the partitions and their 'manifest' if the written row count and checksum match the input."""

    def write(draft: Draft) -> Report:
        with checking(contracts) as observe_input:
            partitioned = draft.write(
                "contracts",
                observe_input(repartition_for_write(contracts.read(), contracts.rows)),
                (YEAR, MONTH),
            )
        expected_rows, expected_checksum = contracts.fingerprint
        totals = Observation()
        total_exprs = (
            zeroifnull(F.sum("row_count")).alias("rows"),
            zeroifnull(F.sum(col("checksum").cast("decimal(38,0)"))).alias("checksum"),
        )
        manifest = draft.write(
            "manifest",
            build_partition_manifest(partitioned.read()).observe(totals, *total_exprs),
        )
        reconcile_row_counts(
            "partitioning", expected_rows, in_folders=totals.get["rows"]
        )
        if totals.get["checksum"] != expected_checksum:
            raise ChecksumMismatchError(
                "the folders do not hold the values that were given"
            )
        return {
            "job_run_id": job.run_id,
            "rows_in": expected_rows,
            "rows_out": partitioned.rows,
            "rows_quarantined": 0,
            "folders": manifest.rows,
        }

    layer = warehouse.layer(layout.PARTITIONED, run_id)
    return layer.build(
        write, lambda: {"contracts": str(contracts.fingerprint)}, rebuild
    )
