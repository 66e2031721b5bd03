"""Build the population of each official region from landed census responses, per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from worksledger.operators import manifests, population
from worksledger.operators.joins import join_lookup
from worksledger.operators.manifests import RESPONSE_KEY
from worksledger.operators.regions import official_regions
from worksledger.plans import layout
from worksledger.plans.landing import require_intact_responses
from worksledger.settings import DEFAULTS, Settings
from worksledger.sources import jsonstat, pxweb
from worksledger.sources.layers import (
    Draft,
    Report,
    Table,
    Version,
    Warehouse,
    fingerprints,
)
from worksledger.sources.scratch import materialize

# Columns that trace each population row back to its source response.
PROVENANCE_COLUMNS = (
    "source_name",
    "cube_id",
    "sha256",
    "url",
    "revision",
    "licence",
    "fetched_at_utc",
)


def build_population(
    warehouse: Warehouse,
    geo_codes: Table,
    settings: Settings = DEFAULTS,
    rebuild: bool = False,
) -> Version:
    """Publish the 'population' table from each source's latest stored response, and a per-source 'report'.

    A rejected source produces no population rows and does not block the others. A corrupt stored
    response fails the job.
    """
    store = warehouse.layer(layout.STATISTICS).require()

    def write(draft: Draft) -> Report:
        regions = official_regions(geo_codes.verified())
        latest = materialize(
            manifests.get_latest_responses(store.tables["manifest"].verified()).select(
                *PROVENANCE_COLUMNS
            )
        )
        responses = join_lookup(
            store.tables["content"].salvage(),
            latest.select(*RESPONSE_KEY),
            RESPONSE_KEY,
            "left_semi",
        )
        responses = materialize(responses)
        require_intact_responses(latest, responses)
        cells = materialize(_matched_cells(responses, regions, settings))
        sources = (
            store.tables["sources"]
            .verified()
            .select("source_name")
            .join(latest, "source_name", "left")
        )
        report = draft.write(
            "report", population.source_report(sources, cells, regions)
        ).read()
        accepted = report.filter(col("verdict") == population.ACCEPTED).select(
            *PROVENANCE_COLUMNS
        )
        region_cells = cells.filter(col("region_code").isNotNull()).withColumnRenamed(
            "run_id", "source_name"
        )
        population_df = region_cells.join(accepted, "source_name").select(
            *population.POPULATION_COLUMNS, *PROVENANCE_COLUMNS
        )
        return {
            "sources": draft.tables["report"].rows,
            "rows": draft.write("population", population_df).rows,
        }

    def fingerprint_inputs() -> dict[str, str]:
        tables = {
            "responses": store.tables["manifest"],
            "sources": store.tables["sources"],
            "geo_codes": geo_codes,
        }
        return {
            **fingerprints(warehouse.spark, tables),
            "aliases": repr(settings.region_aliases),
        }

    return warehouse.layer(layout.POPULATION).build(write, fingerprint_inputs, rebuild)


def _matched_cells(
    responses: DataFrame, regions: DataFrame, settings: Settings
) -> DataFrame:
    """Decode one response per source and match its cells to regions by code or label, as the source specifies."""
    passthrough_columns = ("source_name", "region_dimension", "region_match", "titles")
    decoded = jsonstat.read_cells(responses, *passthrough_columns).unionByName(
        pxweb.read_cells(responses, *passthrough_columns)
    )
    cells = population.census_from_cubes(
        decoded, "source_name", col("region_dimension"), "region_match"
    )
    cells = materialize(cells)
    match_by_code = col("region_match").eqNullSafe("code")
    return population.match_cells(
        cells.filter(match_by_code), regions, "code"
    ).unionByName(
        population.match_cells(
            cells.filter(~match_by_code), regions, "label", settings.region_aliases
        )
    )
