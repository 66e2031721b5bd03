"""Export a small, reproducible sample of the curated contracts that can be checked without Spark."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from worksledger.functions.hashing import sha256
from worksledger.operators.joins import combine_summaries
from worksledger.operators.sampling import seeded_sample
from worksledger.plans import layout
from worksledger.plans.analysis import METRICS, copy_analysis_reports, require_analysis
from worksledger.plans.curation import Curated
from worksledger.plans.formats import read_data_files
from worksledger.session import run_in_parallel
from worksledger.sources.layers import Draft, Report, Version, Warehouse
from worksledger.sources.text_formats import CSV

SAMPLE_ROWS = 1000
SAMPLE_SEED = 42
# Manifest and metrics fields used in the export summary.
MANIFEST_SUMMARY_SCHEMA = """
    curated_run_id string, curated_checksum string, as_of date, sample_rows bigint, population_cube_id bigint,
    census_period string, population_revision string, population_licence string, population_sha256 string,
    regions_with_population bigint"""
METRICS_SUMMARY_SCHEMA = """
    section string, contracts bigint, ongoing bigint, delayed bigint, fact string, region string, fact_value double"""


def export_sample(
    warehouse: Warehouse,
    curated: Curated,
    sample_size: int = SAMPLE_ROWS,
    seed: int = SAMPLE_SEED,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    with_analysis: bool = True,
) -> Version:
    """Publish a self-contained folder for reviewing the data, and record its name in the report.

    The folder contains the sample as Parquet and CSV, regional population, the analysis reports, a
    'manifest.json' with lineage, and a 'SHA256SUMS' file compatible with ``sha256sum -c``. Nothing is
    published if ``with_analysis`` is set but these contracts have no analysis. ``enrich`` runs after
    sampling to avoid processing rows that are not exported.
    """
    spark = warehouse.spark
    contracts = curated.contracts
    population = curated.population
    analysis = require_analysis(warehouse, curated) if with_analysis else None

    def sort_by_id(df: DataFrame) -> DataFrame:
        # orderBy followed by limit yields a single partition, so the output is one file sorted by ID.
        return df.orderBy("contract_id").limit(sample_size)

    def write(draft: Draft) -> Report:
        sampled_contracts = sort_by_id(
            enrich(seeded_sample(contracts, "contract_id", sample_size, seed))
        )
        sample, curated_rows = run_in_parallel(
            spark, partial(draft.write, "contracts", sampled_contracts), contracts.count
        )
        csv_tables = {"contracts_csv": sort_by_id(sample.read())}
        if population is not None:
            csv_tables["population_csv"] = population.orderBy("region_code")
        run_in_parallel(
            spark,
            *(
                partial(CSV.write, df, f"{draft.folder.path}/{name}")
                for name, df in csv_tables.items()
            ),
        )
        if analysis is not None:
            copy_analysis_reports(analysis, draft)

        digests = _file_digests(draft)
        manifest = {
            **curated.lineage,
            "curated_rows": curated_rows,
            "regions_with_population": (
                0
                if population is None
                else population.dropna(subset="population").count()
            ),
            "sample_rows": sample.rows,
            "seed": seed,
            "columns": sample.schema.names,
            "files": sorted(digests),
        }
        manifest_json = json.dumps(manifest, indent=2)
        draft.write_text("manifest.json", manifest_json)
        digests["manifest.json"] = hashlib.sha256(manifest_json.encode()).hexdigest()
        draft.write_text(
            "SHA256SUMS",
            "".join(f"{digests[name]}  {name}\n" for name in sorted(digests)),
        )
        return {"folder": draft.folder.name, **manifest}

    return warehouse.layer(layout.SAMPLE).publish(write)


def summarise_export(warehouse: Warehouse) -> DataFrame:
    """Return one row of lineage and key metrics, read from the latest export's files."""
    spark = warehouse.spark
    layer = warehouse.layer(layout.SAMPLE)
    folder = f"{layer.path}/{layer.require().report['folder']}"
    metrics = spark.read.schema(METRICS_SUMMARY_SCHEMA).json(f"{folder}/{METRICS}")
    most_delayed = metrics.filter(col("fact") == "most_delayed_per_100k").select(
        "region", "fact_value"
    )
    return combine_summaries(
        spark.read.schema(MANIFEST_SUMMARY_SCHEMA).json(
            f"{folder}/manifest.json", multiLine=True
        ),
        metrics.filter(col("section") == "summary").select(
            "contracts", "ongoing", "delayed"
        ),
        most_delayed.toDF("most_delayed_region", "most_delayed_per_100k"),
    )


def _file_digests(draft: Draft) -> dict[str, str]:
    """Collect the SHA-256 of each file in a draft, keyed by relative path. Assumes only a few files."""
    relative_path = substring_index("path", f"/{draft.folder.name}/", -1)
    return dict(
        read_data_files(draft.layer.spark, draft.folder.path)
        .select(relative_path, sha256("content"))
        .collect()
    )
