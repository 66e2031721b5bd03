"""Expected schemas and batch and streaming readers for the input tables.

A table called ``name`` is the Parquet file or folder ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worksledger.errors import MissingInputError, SchemaMismatchError
from worksledger.session import get_conf_bytes
from worksledger.sources.files import HadoopFileSystem

LOAD_SCHEMA = """
    contract_id string, project_cost decimal(18,2), physical_accomplishment decimal(7,2),
    start_date date, infra_year int, is_delayed boolean, status_name string, record_hash string"""

RESPONSE_SCHEMA = """
    cube_id bigint, source_name string, fetched_at_utc timestamp_ntz, response_format string,
    response_body string, table_metadata string, request_query string, expected_sha256 string"""

# The columns of each input table, in source order.
SCHEMAS = {
    "raw_contracts": """
        contract_id string, description string, category string, status string, budget double,
        amount_paid bigint, progress double, region string, province string, infra_type string,
        latitude double, longitude double, verified string, infra_type_1 string, contractor string,
        start_date string, completion_date string, infra_year string,
        contract_effectivity_date string, expiry_date string, nys_reason string,
        program_name string, source_of_funds string, is_verified_by_agency boolean,
        is_verified_by_public boolean, is_live boolean, livestream_url string,
        livestream_video_id string, livestream_detected_at string,
        components array<struct<component_id: string, work_type: string, description: string>>,
        winner_names string,
        bidders array<struct<name: string, registration_id: string, is_winner: boolean>>,
        contract_name string, abc string, status_1 string, funding_instrument string,
        advertisement_date string, bid_submission_deadline string, date_of_award string,
        award_amount string, advertisement string, contract_agreement string,
        notice_of_award string, notice_to_proceed string, program_of_work string,
        engineering_design string, latitude_1 double, longitude_1 double,
        coordinates array<struct<component_id: string, longitude: double, latitude: double>>,
        total_images bigint, latest_image_date string, has_images boolean, run_id string""",
    "landed_files": "source_name string, run_id string, file_name string, content string",
    "landing_manifest": """
        source_name string, run_id string, file_name string, url string, status_code int,
        size_bytes bigint, sha256 string, fetched_at_utc timestamp_ntz""",
    "staged_contracts": """
        contract_id string, contract_name string, description string, category string,
        infra_type string, status string, procurement_status_code string, region string,
        implementing_office string, infra_year bigint, program_name string, source_of_funds string,
        funding_instrument string, budget_php decimal(18,2), abc_php decimal(18,2),
        award_amount_php decimal(18,2), progress_pct decimal(7,2), start_date date,
        completion_date date, contract_effectivity_date date, expiry_date date,
        date_of_award timestamp_ntz, latitude decimal(9,6), longitude decimal(9,6),
        contractor_count bigint, is_joint_venture boolean, bidder_count bigint,
        warning_codes string, source_name string, source_revision string, raw_run_id string""",
    "staged_members": """
        contract_id string, member_position bigint, contractor_name string, former_name string,
        contractor_source_id bigint, has_revoked_marker boolean, name_truncated boolean""",
    "load_batch": LOAD_SCHEMA,
    "loaded_contracts": f"{LOAD_SCHEMA}, load_run_id string, loaded_at_utc timestamp_ntz",
    "partition_loads": """
        load_id bigint, load_run_id string, curated_run_id string, partition_path string,
        load_year int, load_month int, rows_read int, records_inserted int, records_updated int,
        records_quarantined int, status string, error_message string,
        started_at_utc timestamp_ntz, finished_at_utc timestamp_ntz""",
    "contract_changes": f"""
        change_id bigint, shard_id bigint, shard_offset bigint, changed_at_utc timestamp_ntz,
        logged_at_utc timestamp_ntz, is_deleted boolean, {LOAD_SCHEMA}""",
    "stat_cubes": RESPONSE_SCHEMA,
    "census_responses": f"""
        {RESPONSE_SCHEMA}, region_dimension string, region_match string, url string, revision string,
        licence string""",
    "geo_codes": "geo_code string, area_name string, geo_level string",
    "census_cells": "run_id string, geo_code string, geo_label string, measure_name string, figure double",
}

# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 32 * 1024
FOOTERS_PER_TASK = 200


@cache
def schema_of(name: str) -> StructType:
    """Return the expected schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under the input folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its expected schema. Set ``spread`` to repartition small inputs before costly per-row work."""
    path = table_path(data_dir, name)
    df = _read_parquet(spark.read.schema(SCHEMAS[name]), path)
    return _repartition_if_small(df, df, path) if spread else df


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Like ``read_table``, but infer the schema from the files."""
    path = table_path(data_dir, name)
    df = _read_parquet(spark.read, path)
    return _repartition_if_small(df, df, path) if spread else df


def read_validated_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    spread: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Like ``read_table``, but raise if any file has missing or unexpected columns.

    If ``run_id`` is given, files that contain only other runs are exempt.
    """
    expected_columns = schema_of(name).names
    path = table_path(data_dir, name)
    df = _read_parquet(spark.read, path)
    files = df.inputFiles()
    candidate_dfs = (
        (
            _read_file(spark, uri, path)
            for uri in _find_schema_mismatches(spark, files, expected_columns)
        )
        if files[1:]
        else [df]
    )
    for file_df in candidate_dfs:
        can_filter_by_run = run_id is not None and "run_id" in file_df.columns
        if set(file_df.columns) != set(expected_columns) and not (
            can_filter_by_run and file_df.where(col("run_id") == run_id).isEmpty()
        ):
            require_columns(file_df.columns, expected_columns)
    return read_table(spark, data_dir, name, spread=spread)


def _find_schema_mismatches(
    spark: SparkSession, files: list[str], expected_columns: list[str]
) -> Iterator[str]:
    """Read Parquet footers on the executors and return the files with missing or unexpected columns.

    Spark either reads a single footer or merges them all, which hides missing columns. Files that
    Arrow cannot read are also returned, so the caller can check them with Spark.
    """

    def has_schema_mismatch(uri: str) -> bool:
        try:
            filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            partition_columns = {
                name for name in expected_columns if f"/{name}=" in path
            }
            return partition_columns.union(
                pq.read_schema(path, filesystem=filesystem).names
            ) != set(expected_columns)
        except (OSError, pa.ArrowException):
            return True

    def check_footers(uris: pa.Array) -> pa.Array:
        return pa.array(
            [has_schema_mismatch(uri) for uri in uris.to_pylist()], pa.bool_()
        )

    uris_df = create_summary_table(spark, [{"uri": uri} for uri in files], "uri string")
    uris_df = uris_df.repartition(len(files) // FOOTERS_PER_TASK + 1)
    return (
        row.uri
        for row in uris_df.where(
            arrow_udf(check_footers, "boolean")("uri")
        ).toLocalIterator()
    )


def _read_file(spark: SparkSession, uri: str, base_path: str) -> DataFrame:
    # Spark lists files as percent-encoded URIs but reads paths as globs, so decode and then escape.
    return spark.read.option("basePath", base_path).parquet(
        re.sub(r"([][*?{}\\])", r"\\\1", unquote(uri))
    )


def require_columns(actual: Iterable[str], expected: Iterable[str]) -> None:
    """Raise ``SchemaMismatchError`` unless the actual and expected column names match, ignoring order."""
    actual, expected = set(actual), set(expected)
    if actual != expected:
        raise SchemaMismatchError(
            f"missing columns {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )


def _read_parquet(reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"there is no table at {path}") from error
        raise


def _repartition_if_small(df: DataFrame, source_df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` only if the source table's input splits would leave most cores idle."""
    spark = source_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(source_df.inputFiles())
    if num_files * 2 >= num_cores:
        return df
    size_bytes = HadoopFileSystem(spark, path).size(path)
    num_splits = max(
        num_files,
        size_bytes // get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"),
    )
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return df.repartition(num_partitions) if num_partitions > num_splits * 2 else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    spread: bool = False,
    **options: Any,
) -> DataFrame:
    """Read a table as a file stream, passing ``options`` to the file source."""
    path = table_path(data_dir, name)
    # The file source accepts only folders and globs, so match a single file with a glob.
    source_path = (
        table_path(data_dir, f"{{{name}}}")
        if HadoopFileSystem(spark, path).is_file(path)
        else path
    )
    stream_df = (
        spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(source_path)
    )
    return (
        _repartition_if_small(stream_df, read_table(spark, data_dir, name), path)
        if spread
        else stream_df
    )


def latest_run_id(df: DataFrame, column: str = "run_id") -> str | None:
    """Collect the maximum run id so later filters can push it down to the scan as a literal."""
    return df.agg(F.max(column)).first()[0]


def filter_latest_run(df: DataFrame, column: str = "run_id") -> DataFrame:
    """Return the rows of the latest run. Run ids sort chronologically as strings."""
    return df.where(col(column) == lit(latest_run_id(df, column)))


def create_summary_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as job metrics. Keys outside the schema are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
