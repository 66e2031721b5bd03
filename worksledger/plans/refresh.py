"""The daily pipeline from a published release to the validated target, and its backfill.

Each step reads the previous step's stored output and is skipped if it is up to date, so the
steps can run in one process or as separate tasks, and a restart resumes where a run stopped.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from worksledger.operators.loading import with_value_errors
from worksledger.plans import (
    analysis,
    curation,
    export,
    landing,
    layout,
    loading,
    partitioning,
    staging,
    validation,
)
from worksledger.plans.population import build_population
from worksledger.session import run_in_parallel
from worksledger.settings import DEFAULTS, JobRun, Settings
from worksledger.sources.layers import Report, Version, Warehouse
from worksledger.sources.partitions import Slice
from worksledger.sources.scratch import create_scratch_folder

# Number of releases that a backfill stages and curates concurrently.
BACKFILL_PARALLELISM = 4

Lookups = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Refresh:
    """The pipeline steps for one release, all executed under the same job run."""

    warehouse: Warehouse
    run_id: str
    job: JobRun
    settings: Settings = DEFAULTS

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        run_id: str,
        settings: Settings = DEFAULTS,
        job: JobRun | None = None,
    ) -> Refresh:
        """Create a refresh. The default job run is named after the release, so its ID is stable across restarts."""
        return cls(warehouse, run_id, job or JobRun(f"refresh__{run_id}"), settings)

    def stored(self, layer: str) -> Version:
        return self.warehouse.layer(layer, self.run_id).require()

    def land(
        self, releases: DataFrame, lookups: Lookups, rebuild: bool = False
    ) -> Version:
        """Store this release with its ``lookups``: 'geo_codes' and, optionally, 'census_cells'."""
        tables = {"contracts": releases.filter(col("run_id") == self.run_id), **lookups}
        return landing.land_release(
            self.warehouse, self.run_id, tables, self.job, rebuild
        )

    def stage(self, rebuild: bool = False) -> Version:
        raw = self.stored(layout.RAW)
        release = raw.tables["contracts"]
        ingested_at = raw.report["ingested_at_utc"]
        return staging.stage(
            self.warehouse,
            self.run_id,
            release,
            self.job,
            self.settings,
            rebuild,
            ingested_at,
        )

    def curate(self, rebuild: bool = False) -> Version:
        staged = self.stored(layout.STAGED).tables
        inputs = {
            **self.stored(layout.RAW).tables,
            "contracts": staged["contracts"],
            "members": staged["members"],
        }
        if self.settings.population_source is not None:
            populations = build_population(
                self.warehouse, inputs["geo_codes"], self.settings, rebuild
            )
            inputs["populations"] = populations.tables["population"]
        return curation.curate(
            self.warehouse, self.run_id, inputs, self.job, self.settings, rebuild
        )

    def partition(self, rebuild: bool = False) -> Version:
        curated = self.stored(layout.CURATED).tables["contracts"]
        return partitioning.partition(
            self.warehouse, self.run_id, curated, self.job, rebuild
        )

    def load(self) -> Version:
        """Upsert all curated contracts. Rerunning commits a load that changes no rows."""
        curated = self.stored(layout.CURATED).tables["contracts"]
        target_version = loading.load(
            self.warehouse,
            curated,
            self.job,
            self._load_inputs(None),
            with_value_errors,
        ).version
        load_record = {
            "run_id": self.run_id,
            "target_version": target_version.number,
            **target_version.report,
        }
        self.warehouse.layer(layout.LOADED, self.run_id).publish(lambda _: load_record)
        return target_version

    def load_slice(self, scope: Slice) -> Report:
        return loading.load_slice(self.warehouse, self.run_id, scope, self.job)

    def validate(
        self, scope: Slice | None = None, check_target: bool = True
    ) -> Version:
        return validation.validate(
            self.warehouse, self.run_id, self.job, scope, check_target
        )

    def analyze(self, tune: bool = False) -> Version:
        curated = curation.Curated.stored(self.warehouse, self.run_id)
        return analysis.analyze(self.warehouse, curated, self.settings.study, tune)

    def export_sample(self, size: int = export.SAMPLE_ROWS) -> Version:
        return export.export_sample(
            self.warehouse, curation.Curated.stored(self.warehouse, self.run_id), size
        )

    def publish_product(
        self, releases: DataFrame, geo_codes: DataFrame, responses: DataFrame
    ) -> Version:
        """Land the three sources, then stage, curate, analyse and sample the release without loading the target."""
        run_in_parallel(
            self.warehouse.spark,
            partial(landing.land_statistics, self.warehouse, responses, self.job),
            partial(self.land, releases, {"geo_codes": geo_codes}),
        )
        for step in (self.stage, self.curate, self.analyze):
            step()
        return self.export_sample()

    def prepare(self, releases: DataFrame, lookups: Lookups) -> list[Version]:
        """Land, stage and curate this release, independently of other releases."""
        return [self.land(releases, lookups), self.stage(), self.curate()]

    def run(
        self, releases: DataFrame, lookups: Lookups, scope: Slice | None = None
    ) -> list[Report]:
        """Run the full pipeline and return each step's row counts; raise if validation fails.

        With a ``scope``, everything is still staged, curated and partitioned, but only that slice is
        loaded and validated in the target.
        """
        _, staged, curated = self.prepare(releases, lookups)
        step_reports = {
            "stage": staged.report,
            "curate": curated.report,
            "partition": self.partition().report,
        }
        step_reports["load"] = self._load_unless_done(scope)
        validation.require_passed(self.validate(scope))
        return [
            {"step": step, "status": loading.SUCCESS, **report}
            for step, report in step_reports.items()
        ]

    def _load_inputs(self, scope: Slice | None) -> dict[str, str]:
        curated = self.stored(layout.CURATED).tables["contracts"]
        return {
            "contracts": str(curated.fingerprint),
            "run_id": self.run_id,
            "scope": str(scope or "full"),
        }

    def _load_unless_done(self, scope: Slice | None) -> Report:
        target = self.warehouse.layer(layout.TARGET)
        if target.current().inputs != self._load_inputs(scope):
            if scope is None:
                self.load()
            elif (slice_report := self.load_slice(scope))["status"] == loading.FAILED:
                return {
                    "rows_in": 0,
                    "rows_out": 0,
                    "rows_quarantined": 0,
                    **slice_report,
                }
        report = target.current().report
        return {
            "rows_in": report["rows_read"],
            "rows_out": report["rows_loadable"],
            **report,
        }


def _submission_report(refresh: Refresh, is_reused: bool) -> Report:
    return {
        "outcome": "unchanged" if is_reused else "built",
        **refresh.stored(layout.LOADED).report,
    }


def submit(refresh: Refresh, layers: list[Version]) -> Report:
    """Load a prepared release and report whether its layers were built or reused."""
    refresh.load()
    return _submission_report(refresh, all(layer.reused for layer in layers))


def backfill(
    warehouse: Warehouse,
    releases: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULTS,
    job: JobRun | None = None,
) -> Iterator[Report]:
    """Load every release into the target, oldest first, and yield a report as each one completes.

    Each load writes a load record for its release. The backfill resumes at the first release without one
    and also loads all later releases, so the latest always takes precedence. Without a ``job``, each
    release gets its own job run.
    """
    run_id_rows = (
        releases.select("run_id").distinct().orderBy("run_id").toLocalIterator()
    )
    refreshes = (
        Refresh.of(warehouse, row.run_id, settings, job) for row in run_id_rows
    )
    high_water_mark = 0
    for refresh in refreshes:
        target_version = (
            warehouse.layer(layout.LOADED, refresh.run_id)
            .current()
            .report.get("target_version", 0)
        )
        if target_version > high_water_mark:
            high_water_mark = target_version
            yield _submission_report(refresh, is_reused=True)
        else:
            pending_releases = releases.filter(col("run_id") >= refresh.run_id)
            yield from _backfill_releases(
                chain([refresh], refreshes), pending_releases, lookups
            )


def _backfill_releases(
    refreshes: Iterator[Refresh], releases: DataFrame, lookups: Lookups
) -> Iterator[Report]:
    """Backfill in batches, partitioning the input by release once so that each refresh scans only its own rows."""
    spark = releases.sparkSession
    scratch_folder = create_scratch_folder(releases.sparkSession, "releases")
    keyed = releases.withColumn("release", xxhash64("run_id"))
    keyed.write.partitionBy("release").parquet(scratch_folder.path)
    partitioned = spark.read.schema(keyed.schema).parquet(scratch_folder.path)

    def prepare(refresh: Refresh) -> list[Version]:
        release_df = partitioned.filter(col("release") == xxhash64(lit(refresh.run_id)))
        return refresh.prepare(release_df.drop("release"), lookups)

    while batch := list(islice(refreshes, BACKFILL_PARALLELISM)):
        yield from map(
            submit,
            batch,
            run_in_parallel(spark, *(partial(prepare, refresh) for refresh in batch)),
        )
    scratch_folder.discard()
