"""CLI entry point: ``python -m worksledger <command>`` or ``spark-submit worksledger/__main__.py <command>``.

Each command is a restartable task that a scheduler can run. It prints its report as JSON, and exits with
status 1 if the job raises a ``LedgerError``.
"""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from worksledger.errors import LedgerError, MissingInputError
from worksledger.functions.contracts import ONGOING
from worksledger.operators.population import MATCH_MODES
from worksledger.plans import export, formats, landing, layout, loading
from worksledger.plans.curation import Curated
from worksledger.plans.refresh import Refresh, backfill
from worksledger.plans.validation import require_passed
from worksledger.queries.catalog import discover_queries
from worksledger.queries.inputs import read_lookups
from worksledger.session import build_session, local_session
from worksledger.settings import DEFAULTS, JobRun, Settings, ModelSettings
from worksledger.sources import deliveries
from worksledger.sources.layers import Report, Version, Warehouse
from worksledger.sources.partitions import Slice
from worksledger.sources.tables import latest_run_id, read_validated_table, read_table
from worksledger.streaming.jobs import STREAMS


def positive(text: str) -> int:
    """Parse an option value as a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


OPTIONS: dict[str, dict[str, Any]] = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {"required": True, "help": "folder of the stored layers"},
    "--deliveries": {
        "required": True,
        "help": "folder of downloaded files, as source=<name>/run_id=<id>/...",
    },
    "--run-id": {"help": "the release to work on (default: the newest)"},
    "--rebuild": {
        "action": "store_true",
        "help": "write the layer again even if it is up to date",
    },
    "--mode": {
        "choices": ("full", "slice"),
        "default": "full",
        "help": "load everything, or only --year",
    },
    "--year": {"type": int, "help": "start year of the slice"},
    "--month": {
        "type": int,
        "choices": range(1, 13),
        "metavar": "1..12",
        "help": "start month (default: all)",
    },
    "--skip-target": {"action": "store_true", "help": "do not check the keyed target"},
    "--tune": {
        "action": "store_true",
        "help": "choose the model's settings by cross-validation",
    },
    "--rows": {
        "type": positive,
        "default": export.SAMPLE_ROWS,
        "help": "size of the sample",
    },
    "--runs": {
        "type": positive,
        "default": formats.RUNS,
        "help": "timings per format and task",
    },
    "--every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "--out": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
    "--local-cores": {
        "type": positive,
        "help": "run on this machine with so many cores",
    },
    "--job-run-id": {
        "help": "the id to stamp on what is written, such as the scheduler's"
    },
    "--table": {
        "choices": ("stat_cubes", "census_responses"),
        "default": "stat_cubes",
        "help": "the responses",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": f"snapshot date for judging delay (default: {DEFAULTS.as_of})",
    },
    "--source-name": {"help": "name of the register in lineage columns"},
    "--region-alias": {
        "nargs": 2,
        "action": "append",
        "metavar": ("LABEL", "NAME_PART"),
        "help": "may be repeated",
    },
    "--population-match": {
        "choices": MATCH_MODES,
        "help": "how census cells find their region (default: code)",
    },
    "--population-source": {
        "help": "take the population from this source of landed statistics"
    },
    "--area-dimension": {"help": "the dimension of a cube that holds the areas"},
    "--revision": {"help": "the source's revision, recorded with landed files"},
    "--licence": {"help": "the source's licence, recorded with landed files"},
    "--test-share": {
        "type": float,
        "help": f"held-out share of each class (default: {DEFAULTS.study.test_share})",
    },
    "--folds": {
        "type": int,
        "help": f"folds of cross-validation (default: {DEFAULTS.study.folds})",
    },
    "--kept-categories": {
        "type": int,
        "help": f"slots of a category (default: {DEFAULTS.study.kept_categories})",
    },
    "--rounds": {
        "type": int,
        "help": f"trees of each fit (default: {DEFAULTS.study.rounds})",
    },
    "stream": {"choices": sorted(STREAMS)},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
# Each command accepts only the options it uses.
WRITE_OPTIONS = ("--warehouse", "--job-run-id")
MATCH_OPTIONS = ("--as-of", "--region-alias", "--population-match")
CURATION_OPTIONS = (*MATCH_OPTIONS, "--population-source")
MODEL_OPTIONS = ("--test-share", "--folds", "--kept-categories", "--rounds")
COMMANDS: dict[str, tuple[Callable[[Invocation], Any], tuple[str, ...]]] = {}


def build_settings(args: Namespace) -> Settings:
    """Return the default settings with command-line overrides applied."""
    overrides = {name: value for name, value in vars(args).items() if value is not None}
    if "region_alias" in overrides:
        overrides["region_aliases"] = tuple(map(tuple, overrides["region_alias"]))

    def get_overrides(settings_cls: type) -> dict[str, Any]:
        return {
            field.name: overrides[field.name]
            for field in fields(settings_cls)
            if field.name in overrides
        }

    return Settings(
        **get_overrides(Settings), study=ModelSettings(**get_overrides(ModelSettings))
    )


class Invocation:
    """Execution context for a command: Spark session, parsed arguments, settings and job run."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.arguments = args
        self.settings = build_settings(args)
        self.named_job = (
            JobRun(args.job_run_id) if getattr(args, "job_run_id", None) else None
        )
        self.job = self.named_job or JobRun.manual()

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.arguments.warehouse)

    @property
    def scope(self) -> Slice | None:
        return (
            None
            if self.arguments.year is None
            else Slice(self.arguments.year, self.arguments.month)
        )

    def table(self, name: str, run_id: str | None = None) -> DataFrame:
        return read_validated_table(
            self.spark, self.arguments.data, name, spread=True, run_id=run_id
        )

    def release_inputs(
        self, run_id: str | None = None
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        return self.table("raw_contracts", run_id), read_lookups(
            self.spark, self.arguments.data
        )

    def refresh(self, after: str | None = None) -> Refresh:
        """Return a ``Refresh`` for ``--run-id``, defaulting to the latest release in layer ``after`` or the input."""
        if after is None:
            releases_df = read_table(self.spark, self.arguments.data, "raw_contracts")
            requested_id = self.arguments.run_id
            run_id = latest_run_id(
                releases_df.filter(col("run_id") == requested_id)
                if requested_id
                else releases_df
            )
            if run_id is None:
                raise MissingInputError(
                    f"{self.arguments.data} does not hold the release"
                )
        else:
            run_id = self.arguments.run_id or self.warehouse.latest_run_id(after)
        return Refresh.of(self.warehouse, run_id, self.settings, self.named_job)

    def curated(self) -> Curated:
        return Curated.stored(self.warehouse, self.refresh(after=layout.CURATED).run_id)


def command(
    name: str, *options: str
) -> Callable[[Callable[[Invocation], Any]], Callable[[Invocation], Any]]:
    """Register a function as a subcommand with the given ``OPTIONS``. Its docstring is used as the help text."""

    def register(handler: Callable[[Invocation], Any]) -> Callable[[Invocation], Any]:
        COMMANDS[name] = handler, options
        return handler

    return register


def _require_successful_load(report: Report) -> Report:
    if report["status"] == loading.FAILED:
        raise LedgerError(report["error_message"])
    return report


@command(
    "refresh",
    "--data",
    *WRITE_OPTIONS,
    "--run-id",
    "--mode",
    "--year",
    "--month",
    "--source-name",
    *CURATION_OPTIONS,
)
def _refresh(call: Invocation) -> list[Report]:
    """Land, stage, curate, partition, load and validate a release."""
    refresh = call.refresh()
    return [
        _require_successful_load(report)
        for report in refresh.run(*call.release_inputs(refresh.run_id), call.scope)
    ]


@command("backfill", "--data", *WRITE_OPTIONS, "--source-name", *CURATION_OPTIONS)
def _backfill(call: Invocation) -> list[Report]:
    """Backfill all releases into the target, oldest first."""
    return list(
        backfill(call.warehouse, *call.release_inputs(), call.settings, call.named_job)
    )


@command(
    "publish",
    "--data",
    *WRITE_OPTIONS,
    "--run-id",
    "--as-of",
    "--region-alias",
    "--population-source",
    *MODEL_OPTIONS,
)
def _publish(call: Invocation) -> Version:
    """Land a release and the census responses, then stage, curate, analyse and sample it."""
    refresh = call.refresh()
    releases_df = call.table("raw_contracts", refresh.run_id)
    return refresh.publish_product(
        releases_df, call.table("geo_codes"), call.table("census_responses")
    )


@command("land", "--data", *WRITE_OPTIONS, "--run-id", "--rebuild")
def _land(call: Invocation) -> Version:
    """Land a release unchanged, with the area codes and the latest census."""
    refresh = call.refresh()
    return refresh.land(*call.release_inputs(refresh.run_id), call.arguments.rebuild)


@command("stage", *WRITE_OPTIONS, "--run-id", "--rebuild", "--source-name")
def _stage(call: Invocation) -> Version:
    """Cast a landed release to typed columns and quarantine invalid rows."""
    return call.refresh(after=layout.RAW).stage(call.arguments.rebuild)


@command("curate", *WRITE_OPTIONS, "--run-id", "--rebuild", *CURATION_OPTIONS)
def _curate(call: Invocation) -> Version:
    """Match regions, derive metrics and hash the staged contracts."""
    return call.refresh(after=layout.STAGED).curate(call.arguments.rebuild)


@command("partition", *WRITE_OPTIONS, "--run-id", "--rebuild")
def _partition(call: Invocation) -> Version:
    """Write the curated contracts partitioned by start year and month."""
    return call.refresh(after=layout.CURATED).partition(call.arguments.rebuild)


@command("adopt", "--data", "--warehouse")
def _adopt(call: Invocation) -> Version:
    """Bootstrap the target and its audit log from existing tables."""
    loading.bootstrap_audit_log(call.warehouse, call.table("partition_loads"))
    return loading.bootstrap_target(call.warehouse, call.table("loaded_contracts"))


@command("load", *WRITE_OPTIONS, "--run-id")
def _load(call: Invocation) -> Version:
    """Upsert all curated contracts into the target."""
    return call.refresh(after=layout.CURATED).load()


@command("load-slice", *WRITE_OPTIONS, "--run-id", "--year", "--month")
def _load_slice(call: Invocation) -> Report:
    """Upsert one month or year, and log the attempt."""
    return _require_successful_load(
        call.refresh(after=layout.CURATED).load_slice(call.scope)
    )


@command("retry", *WRITE_OPTIONS, "--run-id")
def _retry(call: Invocation) -> Version:
    """Retry the slices whose latest load attempt failed."""
    curated = call.curated()
    loading.retry_failed_slices(
        call.warehouse, curated.run_id, curated.contracts, call.job
    )
    return call.warehouse.layer(layout.TARGET).require()


@command("validate", *WRITE_OPTIONS, "--run-id", "--year", "--month", "--skip-target")
def _validate(call: Invocation) -> Version:
    """Reconcile the stored layers of a release and verify every raw store against its manifest."""
    return require_passed(
        call.refresh(after=layout.RAW).validate(
            call.scope, not call.arguments.skip_target
        )
    )


@command("analyze", "--warehouse", "--run-id", "--tune", *MODEL_OPTIONS)
def _analyze(call: Invocation) -> Version:
    """Publish the delay analysis of the curated contracts."""
    return call.refresh(after=layout.CURATED).analyze(call.arguments.tune)


@command("export-sample", "--warehouse", "--run-id", "--rows")
def _export_sample(call: Invocation) -> Version:
    """Export a deterministic sample of the analysed contracts with checksums."""
    return call.refresh(after=layout.CURATED).export_sample(call.arguments.rows)


@command("benchmark", "--warehouse", "--run-id", "--runs")
def _benchmark(call: Invocation) -> Version:
    """Benchmark four storage formats on the curated contracts."""
    contracts_df = call.curated().contracts
    return formats.benchmark_formats(
        call.warehouse, contracts_df, col("status_name") == ONGOING, call.arguments.runs
    )


@command("land-files", "--deliveries", *WRITE_OPTIONS, "--revision", "--licence")
def _land_files(call: Invocation) -> Version:
    """Land new downloaded files that match their manifest."""
    files_df = deliveries.read_delivered_files(call.spark, call.arguments.deliveries)
    manifest_df = deliveries.read_delivery_manifests(
        call.spark, call.arguments.deliveries
    )
    return landing.land_files(
        call.warehouse, files_df, manifest_df, call.job, call.settings
    )


@command("land-pages", "--deliveries", *WRITE_OPTIONS)
def _land_pages(call: Invocation) -> Version:
    """Land downloaded listing pages and record the resume point for each run."""
    files_df = deliveries.read_delivered_files(call.spark, call.arguments.deliveries)
    return landing.land_pages(call.warehouse, files_df, call.job)


@command("land-statistics", "--data", *WRITE_OPTIONS, "--table")
def _land_statistics(call: Invocation) -> Version:
    """Land new, valid statistics responses."""
    return landing.land_statistics(
        call.warehouse, call.table(call.arguments.table), call.job
    )


@command("stream", "stream", "--data", "--warehouse", "--every")
def _stream(call: Invocation) -> Version:
    """Run a streaming job from its checkpoint."""
    return STREAMS[call.arguments.stream].run(
        call.warehouse, call.arguments.data, call.arguments.every
    )


@command(
    "query",
    "query",
    "--data",
    "--out",
    *MATCH_OPTIONS,
    "--area-dimension",
    *MODEL_OPTIONS,
)
def _query(call: Invocation) -> Report:
    """Run a built-in query."""
    query_kwargs = {} if call.settings == DEFAULTS else {"settings": call.settings}
    result_df = discover_queries()[call.arguments.query](
        call.spark, call.arguments.data, **query_kwargs
    )
    if call.arguments.out:
        result_df.write.parquet(call.arguments.out)
    else:
        result_df.show()
    return {"query": call.arguments.query, "written_to": call.arguments.out}


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse and validate command-line arguments, exiting with status 2 if they are invalid."""
    parser = ArgumentParser(
        prog="worksledger",
        description="Jobs over a register of public-works contracts.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, "--local-cores"):
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    year, month, mode = (
        getattr(args, name, None) for name in ("year", "month", "mode")
    )
    if year is None and (month or mode == "slice" or args.command == "load-slice"):
        parser.error("a slice needs --year")
    if year is not None and mode == "full":
        parser.error("--year needs --mode slice")
    try:
        settings = build_settings(args)
    except ValueError as error:
        parser.error(str(error))
    query = discover_queries().get(getattr(args, "query", None))
    if (
        query
        and settings != DEFAULTS
        and "settings" not in inspect.signature(query).parameters
    ):
        parser.error(f"{args.query} depends on no setting")
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a Spark session if none is provided."""
    args = parse_arguments(argv)
    if spark is None:
        spark = local_session(args.local_cores) if args.local_cores else build_session()
    handler, _ = COMMANDS[args.command]
    try:
        result = handler(Invocation(spark, args))
    except LedgerError as error:
        print(f"{args.command} stopped: {error}", file=sys.stderr)
        return 1
    if isinstance(result, Version):
        table_paths = {name: table.paths for name, table in result.tables.items()}
        result = {
            "version": result.number,
            "reused": result.reused,
            **result.report,
            "tables": table_paths,
        }
    print(json.dumps(result, indent=2, default=str))
    return 0
