"""Queries that write curated contracts as monthly partitions, interchange formats and a review sample."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from worksledger.errors import MissingInputError
from worksledger.functions.contracts import ONGOING
from worksledger.operators.curation import accepted, curate, region_matches
from worksledger.plans import formats
from worksledger.plans.curation import Curated
from worksledger.plans.export import export_sample
from worksledger.plans.partitioning import partition
from worksledger.queries import inputs
from worksledger.queries.loading import HIGH_VOLUME_MONTH
from worksledger.session import run_in_parallel
from worksledger.settings import DEFAULTS, JobRun, Settings
from worksledger.sources.layers import ExternalTable, Version, Warehouse
from worksledger.sources.partitions import MONTH, YEAR, Slice, read_slice
from worksledger.sources.scratch import create_scratch_folder
from worksledger.sources.tables import read_table
from worksledger.sources.text_formats import TEXT_FORMATS, FileFormat

log = logging.getLogger(__name__)

DEFAULT_SLICES = (HIGH_VOLUME_MONTH, Slice(HIGH_VOLUME_MONTH.year))
SLICE_OVERVIEW_COLUMNS = (
    "contract_id",
    YEAR,
    MONTH,
    "start_date",
    "status_name",
    "project_cost",
)
ROUNDTRIP_OVERVIEW_COLUMNS = """
    contract_id description status infra_year budget_php latitude start_date date_of_award is_joint_venture
    warning_codes
    """.split()


def _write_partitioned_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Version:
    contracts = ExternalTable(inputs.contract_metrics(spark, data_dir, settings))
    return partition(
        Warehouse.scratch(spark),
        inputs.get_staged_run_id(spark, data_dir),
        contracts,
        JobRun.manual(),
    )


def partition_by_start_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the curated contracts partitioned by start year and month, and return the partition manifest."""
    return _write_partitioned_contracts(spark, data_dir, settings).read("manifest")


def partition_slice_read(
    spark: SparkSession, data_dir: str, slices: tuple[Slice, ...] = DEFAULT_SLICES
) -> DataFrame:
    """Write the partitioned contracts, then scan only the given partitions (a month and a year by default)."""
    partitioned_version = _write_partitioned_contracts(spark, data_dir)

    def read_partition(partition_slice: Slice) -> DataFrame:
        try:
            partition_df = read_slice(partitioned_version, partition_slice)
        except MissingInputError as exc:
            log.warning("%s", exc)
            partition_df = spark.createDataFrame(
                [], partitioned_version.tables["contracts"].schema
            )
        return partition_df.select(
            lit(partition_slice.path).alias("slice_path"), *SLICE_OVERVIEW_COLUMNS
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark,
            *(partial(read_partition, partition_slice) for partition_slice in slices),
        ),
    )


def text_format_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged contracts as CSV and JSON Lines, and return the rows read back from each format."""
    staged_df = read_table(spark, data_dir, "staged_contracts", spread=True)

    def run_roundtrip(file_format: FileFormat) -> DataFrame:
        roundtrip_df = formats.export_and_verify(
            staged_df, file_format, create_scratch_folder(spark, file_format.name).path
        )
        return roundtrip_df.select(
            lit(file_format.name).alias("storage_format"), *ROUNDTRIP_OVERVIEW_COLUMNS
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark,
            *(partial(run_roundtrip, file_format) for file_format in TEXT_FORMATS),
        ),
    )


def benchmark_storage_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark CSV, JSON Lines and two Parquet codecs on size and on write, full scan and filtered scan time."""
    contracts_df = accepted(
        read_table(spark, data_dir, "staged_contracts", spread=True)
    )
    return formats.benchmark_formats(
        Warehouse.scratch(spark), contracts_df, col("status") == ONGOING
    ).read("summary")


def export_review_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export a deterministic sample of 1,000 curated contracts with a manifest and checksums."""
    staged_df = read_table(spark, data_dir, "staged_contracts")
    matches = region_matches(staged_df, inputs.read_regions(spark, data_dir), settings)
    population = inputs.get_latest_population(spark, data_dir, settings)
    curated = Curated(
        accepted(staged_df),
        population,
        inputs.get_staged_run_id(spark, data_dir),
        settings.as_of,
    )
    enrich = partial(curate, matches=matches, as_of=settings.as_of)
    sample_df = export_sample(
        Warehouse.scratch(spark), curated, enrich=enrich, with_analysis=False
    ).read("contracts")
    return sample_df.select(
        "contract_id",
        "status_name",
        "region",
        "infra_year",
        "project_cost",
        "start_date",
    )
