"""Forecast which ongoing contracts will be delayed in the next release.

The model is trained on one pair of consecutive releases and evaluated on the following pair, so
the evaluation labels cannot leak into training.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    regexp_extract,
    regexp_replace,
    try_divide,
)

from worksledger.functions.contracts import FULL_PROGRESS, ONGOING, is_delayed
from worksledger.functions.parsing import date_literal
from worksledger.models.boosting import (
    PROBABILITY_COLUMN,
    BoostedTrees,
    BoostingParams,
    FeatureEncoder,
)
from worksledger.operators.staging import Staging
from worksledger.sources.scratch import materialize
from worksledger.sources.tables import create_summary_table

OUTCOME_COLUMN = "delayed_next"
FORECAST_SCHEMA = (
    f"contract_id string, {OUTCOME_COLUMN} boolean, {PROBABILITY_COLUMN} double"
)
FORECAST_PARAMS = BoostingParams(max_depth=3)
CONTRACT_COLUMNS = (
    "contract_id",
    "status",
    "progress_pct",
    "start_date",
    "expiry_date",
    "budget_php",
    "bidder_count",
)


class Release(NamedTuple):
    """A release's run ID and publication date."""

    run_id: str
    day: date

    def contracts(self, staged: DataFrame) -> DataFrame:
        return staged.filter(col("raw_run_id") == self.run_id)


def _latest_dated_releases(releases: DataFrame) -> list[Release]:
    """Return the three latest releases, oldest first, dropping any whose run ID has no date prefix."""
    date_prefix = regexp_extract("run_id", r"\A[0-9]{8}", 0)
    run_date = regexp_replace(
        date_prefix, r"(?!0000)(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
    ).try_cast("date")
    latest = (
        releases.select("run_id")
        .distinct()
        .withColumn("day", run_date)
        .orderBy(desc("run_id"))
        .take(3)
    )
    return [Release(*row) for row in reversed(latest) if row.day is not None]


def _forecast_features(current: Release, target: Release) -> dict[str, Column]:
    """Build feature expressions for the current release, with time features relative to both release dates."""
    age = datediff(date_literal(current.day), "start_date")
    progress = col("progress_pct")
    return {
        "days_left_then": datediff("expiry_date", date_literal(target.day)),
        "is_due_by_then": col("expiry_date") < date_literal(target.day),
        "days_left_now": datediff("expiry_date", date_literal(current.day)),
        "age_in_days": age,
        "work_left": FULL_PROGRESS - progress,
        "projected_progress": progress
        + try_divide(progress, age) * (target.day - current.day).days,
        "budget": col("budget_php"),
        "bidders": col("bidder_count"),
    }


def _build_examples(staged: DataFrame, current: Release, target: Release) -> DataFrame:
    features = (
        expr.cast("double").alias(name)
        for name, expr in _forecast_features(current, target).items()
    )
    ongoing = (
        current.contracts(staged)
        .filter(col("status") == ONGOING)
        .select("contract_id", *features)
    )
    delayed = is_delayed(
        col("status"), col("expiry_date"), col("progress_pct"), date_literal(target.day)
    )
    return ongoing.join(
        target.contracts(staged).select("contract_id", delayed.alias(OUTCOME_COLUMN)),
        "contract_id",
    )


def forecast_delays(releases: DataFrame) -> DataFrame:
    """Score contracts ongoing in the second-to-last release, with their actual outcome in the latest one.

    Returns an empty DataFrame unless there are three dated releases and both classes in the training data.
    """
    empty_forecast = create_summary_table(releases.sparkSession, [], FORECAST_SCHEMA)
    dated = _latest_dated_releases(releases)
    if len(dated) < 3:
        return empty_forecast
    recent_releases = releases.filter(
        col("run_id").isin([release.run_id for release in dated])
    )
    staged = materialize(
        Staging(recent_releases).contracts().select("raw_run_id", *CONTRACT_COLUMNS)
    )
    training = materialize(_build_examples(staged, *dated[:2]))
    if training.select(OUTCOME_COLUMN).distinct().count() < 2:
        return empty_forecast
    encoder = FeatureEncoder.fit(
        training,
        numbers=training.drop("contract_id", OUTCOME_COLUMN).columns,
        categories=(),
    )
    model = BoostedTrees.fit(training, encoder, FORECAST_PARAMS, OUTCOME_COLUMN)
    return model.score(_build_examples(staged, *dated[1:])).select(
        "contract_id", OUTCOME_COLUMN, PROBABILITY_COLUMN
    )
