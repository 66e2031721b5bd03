"""Delay analysis jobs that publish dashboard tables, a metrics file and a written findings report."""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from worksledger.errors import MissingInputError
from worksledger.models.importance import permutation_importance
from worksledger.models.study import MIN_CONTRACTS, DelayExperiment, select_best_params
from worksledger.operators import delays
from worksledger.operators.population import POPULATION_SCHEMA
from worksledger.plans import layout
from worksledger.plans.curation import Curated
from worksledger.plans.narrative import render_findings
from worksledger.session import run_in_parallel
from worksledger.settings import DEFAULTS, ModelSettings
from worksledger.sources.layers import Draft, Report, Version, Warehouse
from worksledger.sources.tables import create_summary_table

METRICS, FINDINGS = "metrics.jsonl", "findings.md"
SKIPPED = {
    "skipped": f"fewer than {MIN_CONTRACTS} ongoing contracts, or all of one class"
}
TUNING_SCHEMA = """
    learning_rate decimal(3,2), max_depth int, population bigint, positive_rate_pct double, cv_roc_auc double,
    is_best boolean, test_roc_auc double, test_balanced_accuracy double, auc_band string"""


def analyze(
    warehouse: Warehouse,
    curated: Curated,
    design: ModelSettings = DEFAULTS.study,
    tune: bool = False,
) -> Version:
    """Publish the analysis of curated contracts, tuning hyperparameters first if ``tune`` is set.

    The folder named in the report contains one table per section, the ``FINDINGS`` report and
    ``METRICS``: JSON Lines written by Spark, with the 'lineage', the 'model' and every row of every
    table, each line tagged with its ``section``. Without population data the per-capita table is empty.
    """
    spark = warehouse.spark
    contracts = curated.contracts
    population = curated.population
    if population is None:
        population = create_summary_table(spark, [], POPULATION_SCHEMA)
    sections: dict[str, Callable[[], DataFrame]] = {
        "summary": partial(delays.delay_summary, contracts, curated.as_of),
        "regional_delay_rates": partial(delays.ranked_delay_rates, contracts),
        "per_capita": partial(delays.per_capita, contracts, population),
        "status_counts": partial(delays.status_counts, contracts),
        "cost_histogram": partial(delays.cost_histogram, contracts),
    }

    def write_sections(draft: Draft) -> None:
        run_in_parallel(
            spark,
            *(
                lambda name=name: draft.write(name, sections[name]())
                for name in sections
            ),
        )
        rankings = (
            draft.tables[name].read() for name in ("regional_delay_rates", "per_capita")
        )
        draft.write("regional_findings", delays.regional_findings(*rankings))

    def write_analysis(draft: Draft) -> Report:
        model_report, _ = run_in_parallel(
            spark,
            partial(_write_model, draft, contracts, design, tune),
            partial(write_sections, draft),
        )
        # Safe to collect: these tables have at most one row overall, per official region or per feature.
        summary_tables = draft.tables.keys() & {
            "summary",
            "regional_findings",
            "feature_importance",
        }
        rows_by_table = {
            name: [row.asDict() for row in draft.tables[name].read().collect()]
            for name in summary_tables
        }
        findings = render_findings(
            {
                **rows_by_table,
                "summary": rows_by_table["summary"][0],
                "model": model_report,
            }
        )
        metrics = draft.write(
            "metrics",
            _metric_lines(draft, {"lineage": curated.lineage, "model": model_report}),
        )
        _write_analysis_reports(draft, metrics.read(), findings)
        return {
            "folder": draft.folder.name,
            "lineage": curated.lineage,
            "findings": findings,
        }

    return warehouse.layer(layout.ANALYSIS).publish(write_analysis)


def require_analysis(warehouse: Warehouse, curated: Curated) -> Version:
    """Return the latest analysis, raising if its lineage does not match the curated contracts and population."""
    analysis = warehouse.layer(layout.ANALYSIS).current()
    if analysis.report.get("lineage") != curated.lineage:
        raise MissingInputError(
            f"the curated run {curated.run_id} has not been analysed as it is now"
        )
    return analysis


def copy_analysis_reports(analysis: Version, draft: Draft) -> None:
    """Copy the verified metrics and the findings of an analysis into another layer's draft."""
    _write_analysis_reports(
        draft, analysis.tables["metrics"].verified(), analysis.report["findings"]
    )


def _write_analysis_reports(
    draft: Draft, metric_lines: DataFrame, findings: str
) -> None:
    metric_lines.write.text(f"{draft.folder.path}/{METRICS}")
    draft.write_text(FINDINGS, findings)


def _metric_lines(draft: Draft, reports: dict[str, Report]) -> DataFrame:
    report_lines = [
        {"line": json.dumps({"section": name, **report})}
        for name, report in reports.items()
    ]
    table_lines = (
        table.read().select(
            to_json(
                struct(lit(name).alias("section"), "*"), {"ignoreNullFields": "false"}
            )
        )
        for name, table in draft.tables.items()
    )
    lines = reduce(
        DataFrame.union,
        table_lines,
        create_summary_table(draft.layer.spark, report_lines, "line string"),
    )
    return lines.hint("rebalance").sortWithinPartitions("line")


def _write_model(
    draft: Draft, contracts: DataFrame, design: ModelSettings, tune: bool
) -> Report:
    experiment = DelayExperiment.of(contracts, design)
    if experiment is None:
        return SKIPPED
    cv_scores = experiment.cross_validate() if tune else {}
    params = select_best_params(cv_scores) if tune else experiment.untuned
    model = experiment.fit(params)
    metrics, _ = run_in_parallel(
        contracts.sparkSession,
        lambda: experiment.metrics(model, params),
        lambda: draft.write(
            "feature_importance", permutation_importance(model, experiment.held_out)
        ),
    )
    return {**metrics, "cv_roc_auc": cv_scores.get(params)}


def tune_delay_model(
    warehouse: Warehouse, contracts: DataFrame, design: ModelSettings = DEFAULTS.study
) -> Version:
    """Tune hyperparameters by cross-validation, publish all candidates as 'settings' and report on the best."""

    def write_tuning_results(draft: Draft) -> Report:
        experiment, rows, report = DelayExperiment.of(contracts, design), [], SKIPPED
        if experiment is not None:
            cv_scores = experiment.cross_validate()
            best_params = select_best_params(cv_scores)
            report = {
                **experiment.metrics(experiment.fit(best_params), best_params),
                "cv_roc_auc": cv_scores[best_params],
            }
            shared_metrics = {
                name: report[name] for name in ("population", "positive_rate_pct")
            }
            rows = [
                {
                    **(report if params == best_params else shared_metrics),
                    "learning_rate": Decimal(str(params.learning_rate)),
                    "max_depth": params.max_depth,
                    "cv_roc_auc": cv_roc_auc,
                    "is_best": params == best_params,
                }
                for params, cv_roc_auc in cv_scores.items()
            ]
        draft.write(
            "settings", create_summary_table(warehouse.spark, rows, TUNING_SCHEMA)
        )
        return report

    return warehouse.layer(layout.TUNING).publish(write_tuning_results)
