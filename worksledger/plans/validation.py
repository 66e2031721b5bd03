"""Validate a release by reading its layers back from storage and reconciling them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Observation, Row
from pyspark.sql.functions import col, count, count_if

from worksledger.errors import ChecksumMismatchError, ValidationFailedError
from worksledger.operators import loading
from worksledger.operators.invariants import violation_counts
from worksledger.operators.regions import official_regions
from worksledger.plans import layout
from worksledger.plans.loading import TARGET
from worksledger.plans.raw_stores import (
    DAMAGED,
    OK,
    RAW_SOURCES_SCHEMA,
    check_raw_stores,
)
from worksledger.session import run_in_parallel
from worksledger.settings import JobRun
from worksledger.sources.layers import (
    Draft,
    Report,
    StoredTable,
    Version,
    Warehouse,
    checking,
)
from worksledger.sources.partitions import Slice
from worksledger.sources.tables import create_summary_table

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"
SKIP = "SKIP"
CHECKS_SCHEMA = "check_name string, status string, expected bigint, actual bigint"
# Each of these layers is built from the one before it.
PIPELINE_LAYERS = (layout.RAW, layout.STAGED, layout.CURATED, layout.PARTITIONED)

RECONCILIATION_CHECKS = (
    "raw_to_staging",
    "staging_to_curated",
    "curated_to_partitions",
)
CALCULATION_CHECKS = (
    "unique_ids",
    "progress_range",
    "record_hash",
    "award_metrics",
    "delay_rule",
    "region_flag",
)
TARGET_CHECKS = ("curated_to_target", "target_hashes", "target_extra_rows")
CHECKS = (
    "output_checksums",
    "lineage",
    *RECONCILIATION_CHECKS,
    "population_coverage",
    *CALCULATION_CHECKS,
    *TARGET_CHECKS,
)
# These checks only warn, because their counts can differ in a healthy warehouse.
ADVISORY_CHECKS = ("population_coverage", "target_extra_rows")


class CheckCounts(NamedTuple):
    """The expected and actual counts of a check, which passes if they are equal."""

    expected: int
    actual: int


CheckResults = dict[str, CheckCounts]


@dataclass(frozen=True)
class _StoredRelease:
    """A release's layers, the integrity status of each table, and the curated contracts' violation counts."""

    layers: dict[str, Version]
    intact: dict[tuple[str, str], bool]
    violations: Row | None

    @classmethod
    def read_back(
        cls, warehouse: Warehouse, run_id: str, include_target: bool
    ) -> _StoredRelease:
        layers = {
            name: warehouse.layer(name, run_id).current() for name in PIPELINE_LAYERS
        }
        if include_target:
            layers[layout.TARGET] = warehouse.layer(layout.TARGET).current()
        tables = {
            (layer, name): table
            for layer, version in layers.items()
            for name, table in version.tables.items()
        }
        curated = tables.pop((layout.CURATED, "contracts"), None)
        violations, *intact_flags = run_in_parallel(
            warehouse.spark,
            lambda: curated and _compute_violations(curated),
            *(table.is_intact for table in tables.values()),
        )
        intact = dict(zip(tables, intact_flags))
        if curated:
            intact[layout.CURATED, "contracts"] = violations is not None
        return cls(layers, intact, violations)

    def has(self, layer: str, table: str = "contracts") -> bool:
        return self.intact.get((layer, table), False)

    def integrity(self) -> CheckResults:
        return {
            "output_checksums": CheckCounts(0, list(self.intact.values()).count(False))
        }

    def lineage(self, warehouse: Warehouse, run_id: str) -> CheckResults:
        """Count stale layers: those not built from the latest release and the current upstream tables."""
        latest_run_id = (
            warehouse.latest_run_id(layout.RAW)
            if self.layers[layout.RAW].exists
            else run_id
        )
        populations = warehouse.layer(layout.POPULATION).current()
        upstream = (
            {"populations": str(populations.tables["population"].fingerprint)}
            if populations.exists
            else {}
        )
        stale_count = 0
        for upstream_layer, layer in zip(PIPELINE_LAYERS, PIPELINE_LAYERS[1:]):
            upstream |= {
                name: str(table.fingerprint)
                for name, table in self.layers[upstream_layer].tables.items()
            }
            version = self.layers[layer]
            if version.exists:
                shared_inputs = version.inputs.keys() & upstream.keys()
                stale_count += run_id != latest_run_id or any(
                    version.inputs[name] != upstream[name] for name in shared_inputs
                )
            else:
                stale_count += layer != layout.PARTITIONED
        if "populations" in self.layers[layout.CURATED].inputs:
            responses = warehouse.layer(layout.STATISTICS).require().tables["manifest"]
            stale_count += populations.inputs["responses"] != str(responses.fingerprint)
        if layout.TARGET in self.layers:
            stale_count += (
                self.layers[layout.TARGET].inputs.get("run_id", latest_run_id)
                != latest_run_id
            )
        return {"lineage": CheckCounts(0, stale_count)}

    def as_raw_source(self, run_id: str) -> Report:
        """Return the release's row for the 'raw_sources' table, counting each raw table as one file."""
        intact_flags = [
            is_intact
            for (layer, _), is_intact in self.intact.items()
            if layer == layout.RAW
        ]
        return {
            "store": "releases",
            "source_name": self.layers[layout.STAGED].inputs.get("source_name"),
            "run_id": run_id,
            "files_intact": intact_flags.count(True),
            "files_damaged": intact_flags.count(False),
            "verdict": (
                "no_run" if not intact_flags else OK if all(intact_flags) else DAMAGED
            ),
        }

    def accounting(self) -> CheckResults:
        """Reconcile row counts between consecutive layers. The integrity check has already verified the stored counts."""
        results = {}
        for check, upstream_layer, layer in zip(
            RECONCILIATION_CHECKS, PIPELINE_LAYERS, PIPELINE_LAYERS[1:]
        ):
            tables = self.layers[layer].tables
            outputs = tables.keys() & {"contracts", "quarantine"}
            if (
                self.has(upstream_layer)
                and outputs
                and all(self.has(layer, name) for name in outputs)
            ):
                rows_in = self.layers[upstream_layer].tables["contracts"].rows
                results[check] = CheckCounts(
                    rows_in, sum(tables[name].rows for name in outputs)
                )
        return results

    def population(self) -> CheckResults:
        if not (self.has(layout.RAW, "geo_codes") and self.has(layout.CURATED)):
            return {}
        region_count = official_regions(
            self.layers[layout.RAW].read("geo_codes")
        ).count()
        covered_count = 0
        if self.has(layout.CURATED, "population"):
            covered_count = (
                self.layers[layout.CURATED]
                .read("population")
                .filter(col("population").isNotNull())
                .count()
            )
        return {"population_coverage": CheckCounts(region_count, covered_count)}

    def calculations(self) -> CheckResults:
        if self.violations is None:
            return {}
        return {
            check: CheckCounts(0, self.violations[check])
            for check in CALCULATION_CHECKS
        }

    def target(self, scope: Slice | None) -> CheckResults:
        target = self.layers.get(layout.TARGET)
        if (
            target is None
            or not self.has(layout.CURATED)
            or (target.exists and not self.has(layout.TARGET))
        ):
            return {}
        curated = self.layers[layout.CURATED].read("contracts")
        expected = loading.filter_valid_rows(loading.with_value_errors(curated))
        comparison = loading.compare_with_target(
            expected, TARGET.read_or_empty(target, like=curated), scope
        )
        problem_counts = (
            count_if(col("problem") == problem)
            for problem in ("missing", "hash_differs", "extra")
        )
        total, missing, mismatched, extra = comparison.agg(
            count("*"), *problem_counts
        ).first()
        loadable = total - extra
        results = {
            "curated_to_target": CheckCounts(loadable, loadable - missing),
            "target_hashes": CheckCounts(0, mismatched),
        }
        return (
            results
            if scope
            else {**results, "target_extra_rows": CheckCounts(0, extra)}
        )


def _compute_violations(curated: StoredTable) -> Row | None:
    """Count a curated table's violations and verify its checksum in one pass; return None on a checksum mismatch."""
    try:
        with checking(curated) as observe_checksum:
            return violation_counts(curated.read(), observe_checksum).first()
    except ChecksumMismatchError:
        return None


def _check_status(check: str, counts: CheckCounts | None) -> str:
    if counts is None:
        return SKIP
    if counts.expected == counts.actual:
        return PASS
    return WARN if check in ADVISORY_CHECKS else FAIL


def validate(
    warehouse: Warehouse,
    run_id: str,
    job: JobRun,
    scope: Slice | None = None,
    check_target: bool = True,
) -> Version:
    """Publish validation results for one release ('checks') and for all raw sources ('raw_sources').

    A ``scope`` limits the target checks to that slice. A check is skipped if its input is missing or
    fails checksum verification, since the result would be meaningless.
    """
    release = _StoredRelease.read_back(warehouse, run_id, check_target)
    validators = [
        release.integrity,
        release.accounting,
        release.population,
        release.calculations,
    ]
    validators += [
        partial(release.lineage, warehouse, run_id),
        partial(release.target, scope),
    ]
    results: CheckResults = {}
    for validator_results in run_in_parallel(warehouse.spark, *validators):
        results |= validator_results
    statuses = {check: _check_status(check, results.get(check)) for check in CHECKS}
    rows = [
        {
            "check_name": check,
            "status": status,
            **(results[check]._asdict() if check in results else {}),
        }
        for check, status in statuses.items()
    ]

    def write(draft: Draft) -> Report:
        release_summary = create_summary_table(
            warehouse.spark, [release.as_raw_source(run_id)], RAW_SOURCES_SCHEMA
        )
        sources = release_summary.union(check_raw_stores(warehouse))
        failures = Observation()
        sources = sources.observe(
            failures, count_if(col("verdict") != OK).alias("sources")
        )
        draft.write_all(
            {
                "checks": create_summary_table(warehouse.spark, rows, CHECKS_SCHEMA),
                "raw_sources": sources,
            }
        )
        statuses["raw_sources"] = FAIL if failures.get["sources"] else PASS
        return {
            "job_run_id": job.run_id,
            "run_id": run_id,
            "scope": str(scope or "full"),
            "statuses": statuses,
        }

    return warehouse.layer(layout.VALIDATION).publish(write)


def require_passed(validation: Version) -> Version:
    """Raise ``ValidationFailedError`` if any check failed. Warnings do not count as failures."""
    failed = [
        check
        for check, status in validation.report["statuses"].items()
        if status == FAIL
    ]
    if failed:
        raise ValidationFailedError(f"failed checks: {', '.join(failed)}")
    return validation
