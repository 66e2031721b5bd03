"""Curation step: build the curated contract, member and population tables from staged data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, isnull, struct, when

from worksledger.errors import MissingInputError, reconcile_row_counts
from worksledger.operators import curation
from worksledger.operators.population import (
    USABLE_VERDICTS,
    match_cells,
    validate_census_runs,
    region_population,
)
from worksledger.operators.regions import official_regions
from worksledger.plans import layout
from worksledger.plans.population import PROVENANCE_COLUMNS
from worksledger.session import run_in_parallel
from worksledger.settings import DEFAULTS, JobRun, Settings
from worksledger.sources.layers import (
    QUARANTINE,
    Draft,
    Report,
    Table,
    Version,
    Warehouse,
    checking,
    fingerprints,
)


@dataclass(frozen=True)
class Curated:
    """Curated contracts with optional regional population data and lineage metadata."""

    contracts: DataFrame
    population: DataFrame | None
    run_id: str
    as_of: date
    checksum: str | None = None

    @classmethod
    def stored(cls, warehouse: Warehouse, run_id: str) -> Curated:
        """Read and verify the tables in a release's curated layer."""
        version = warehouse.layer(layout.CURATED, run_id).require()
        contracts = version.tables["contracts"]
        as_of = date.fromisoformat(version.report["delay_as_of_date"])
        population = (
            version.tables["population"].verified()
            if "population" in version.tables
            else None
        )
        return cls(
            contracts.verified(), population, run_id, as_of, str(contracts.fingerprint)
        )

    @cached_property
    def lineage(self) -> Report:
        """Source metadata for analyses and exports. All population rows share the same provenance."""
        first_row = None if self.population is None else self.population.first()
        census = first_row.asDict() if first_row else {}
        return {
            "curated_run_id": self.run_id,
            "curated_checksum": self.checksum,
            "as_of": self.as_of.isoformat(),
            "census_period": census.get("census_period"),
            **{
                f"population_{name}": census.get(name)
                for name in PROVENANCE_COLUMNS
                if name != "fetched_at_utc"
            },
        }


def curate(
    warehouse: Warehouse,
    run_id: str,
    inputs: Mapping[str, Table],
    job: JobRun,
    settings: Settings = DEFAULTS,
    rebuild: bool = False,
) -> Version:
    """Publish the curated layer for one release.

    ``inputs`` must contain the staged 'contracts' (one row per ID) and 'geo_codes'. It may also contain
    staged 'members', and either 'census_cells' from one census run or 'populations' built from landed
    responses, with the source selected by ``settings``. Raises ``MissingInputError`` if 'geo_codes'
    has no regions.
    """
    spark = warehouse.spark

    def write(draft: Draft) -> Report:
        staged = inputs["contracts"]
        regions = official_regions(inputs["geo_codes"].verified())
        if regions.isEmpty():
            raise MissingInputError("the classification of areas has no region")
        tasks = [lambda: write_contracts(draft, staged, regions, job, settings)]
        if "members" in inputs:
            tasks.append(
                lambda: write_members(draft, inputs["members"], staged.read(), job)
            )
        if "populations" in inputs:
            tasks.append(
                lambda: _choose_population(
                    draft, inputs["populations"].verified(), settings
                )
            )
        elif "census_cells" in inputs:
            tasks.append(
                lambda: write_population(
                    draft, inputs["census_cells"].verified(), regions, settings
                )
            )
        report = {"job_run_id": job.run_id}
        for task_report in run_in_parallel(spark, *tasks):
            report |= task_report
        return report

    def fingerprint_inputs() -> dict[str, str]:
        curation_settings = (
            settings.as_of,
            settings.region_aliases,
            settings.population_match,
            settings.population_source,
        )
        return {**fingerprints(spark, inputs), "settings": repr(curation_settings)}

    return warehouse.layer(layout.CURATED, run_id).build(
        write, fingerprint_inputs, rebuild
    )


def write_contracts(
    draft: Draft, table: Table, regions: DataFrame, job: JobRun, settings: Settings
) -> Report:
    """Write 'region_matches' and the curated 'contracts', routing rejected rows to 'quarantine'."""
    counts = Observation()
    with checking(table) as observe_input:
        staged = table.read()
        matches = draft.write(
            "region_matches", curation.region_matches(staged, regions, settings)
        )
        validated = curation.curate_or_reject(
            observe_input(staged), matches.read(), settings.as_of, QUARANTINE
        )
        observed = layout.with_job_metadata(validated, job, "processed_at_utc").observe(
            counts,
            count_if(isnull(QUARANTINE) & col("region_matched")).alias(
                "contracts_matched"
            ),
            count_if(isnull(QUARANTINE) & col("is_delayed")).alias("delayed_contracts"),
        )
        contracts, rejected = draft.sieve("contracts", observed, order=["contract_id"])
    quarantine = draft.write("quarantine", layout.quarantined(rejected, job))
    reconcile_row_counts(
        "curation", table.rows, curated=contracts.rows, quarantined=quarantine.rows
    )
    return {
        "rows_in": table.rows,
        "rows_out": contracts.rows,
        "rows_quarantined": quarantine.rows,
        **counts.get,
        "delay_as_of_date": settings.as_of,
        "record_hash_columns": curation.BUSINESS_COLUMNS,
    }


def write_members(
    draft: Draft, table: Table, staged_contracts: DataFrame, job: JobRun
) -> Report:
    """Split staged members into the curated 'members' and 'member_quarantine' tables.

    Members of quarantined contracts are quarantined along with orphan records, so row counts reconcile.
    """
    with checking(table) as observe_input:
        members = observe_input(
            curation.with_parent_status(table.read(), staged_contracts)
        )
        flagged = members.withColumn(
            QUARANTINE, when(col("disposition") != "curated", struct("*"))
        )
        flagged = layout.with_job_metadata(
            flagged.drop("disposition", "error_codes"), job, "processed_at_utc"
        )
        curated, rejected = draft.sieve(
            "members", flagged, order=["contract_id", "member_position"]
        )
    quarantine = draft.write("member_quarantine", layout.quarantined(rejected, job))
    reconcile_row_counts(
        "member curation", table.rows, curated=curated.rows, quarantined=quarantine.rows
    )
    return {"member_rows": {"curated": curated.rows, "quarantined": quarantine.rows}}


def _choose_population(
    draft: Draft, populations: DataFrame, settings: Settings
) -> Report:
    """Write 'population' from the configured source, unless that source was rejected or never landed."""
    selected = populations.filter(col("source_name") == settings.population_source)
    region_count = 0 if selected.isEmpty() else draft.write("population", selected).rows
    return {
        "population": {
            "source_name": settings.population_source,
            "regions_matched": region_count,
        }
    }


def write_population(
    draft: Draft,
    census_run: DataFrame,
    regions: DataFrame,
    settings: Settings = DEFAULTS,
) -> Report:
    """Write 'population' if the census run is usable; report the validation result and uncovered regions."""
    cells = match_cells(
        census_run, regions, settings.population_match, settings.region_aliases
    )
    validation_row = validate_census_runs(cells, regions).first()
    validation = (
        {"verdict": "no_region"} if validation_row is None else validation_row.asDict()
    )
    if validation["verdict"] in USABLE_VERDICTS:
        draft.write("population", region_population(cells))
    return {"population": validation}
