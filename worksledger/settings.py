"""Deployment settings and job run metadata."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class ModelSettings:
    """Training and evaluation settings for the delay model.

    test_share: fraction of each class held out for the test set.
    folds: number of cross-validation folds used for tuning.
    kept_categories: maximum cardinality of a categorical feature; rare values share the last index.
    rounds: number of boosting iterations (trees) per fit, regardless of row count.
    """

    test_share: float = 0.2
    folds: int = 3
    kept_categories: int = 10
    rounds: int = 50

    def __post_init__(self) -> None:
        if (
            not 0 < self.test_share < 1
            or min(self.folds, self.kept_categories) < 2
            or self.rounds < 1
        ):
            raise ValueError(
                "a study needs a test share between 0 and 1, two folds, two categories and a round"
            )


@dataclass(frozen=True)
class Settings:
    """Business settings shared by all jobs.

    as_of: snapshot date used to calculate delays. It is fixed rather than the current date, so
        that reruns are reproducible.
    source_name: name of the register in lineage columns.
    region_aliases: pairs of a label and a substring of the official region name it maps to, used
        as a fallback only when the label itself matches no region.
    population_match: whether census rows are matched to regions by ``code`` or by ``label``.
    population_source: landed statistics source whose latest response provides the population.
        If unset, curation uses the census cells landed with the release.
    area_dimension: geographic dimension to use for responses that do not declare one.
    revision, licence: source metadata recorded with newly landed files.
    """

    as_of: date = date(2026, 1, 22)
    source_name: str = "contract_register"
    region_aliases: tuple[tuple[str, str], ...] = (("Region IV-B", "SOLVETRA"),)
    population_match: str = "code"
    population_source: str | None = None
    area_dimension: str = "Geographic Location"
    revision: str | None = None
    licence: str | None = None
    study: ModelSettings = ModelSettings()


DEFAULTS = Settings()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in all ``*_utc`` columns."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class JobRun:
    """A single job run. Its ID and start time are recorded on the rows it writes."""

    run_id: str
    started_at: datetime = field(default_factory=utc_now)

    @classmethod
    def manual(cls) -> JobRun:
        """Create a manual run with an ID derived from the current UTC timestamp."""
        now = utc_now()
        return cls(f"manual__{now:%Y%m%dT%H%M%SZ}", now)
