"""Contracts partitioned by start year and month, with a manifest of the partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    spark_partition_id,
)

from worksledger.errors import ChecksumMismatchError, MissingInputError
from worksledger.functions.hashing import checksum, row_hash
from worksledger.sources.layers import Version

YEAR, MONTH = "start_year", "start_month"
# The folder name that Spark and Hive use for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class Slice:
    """A partition filter for one month, or a whole year if ``month`` is None. Null start dates never match."""

    year: int
    month: int | None = None

    def __post_init__(self) -> None:
        if self.month is not None and not 1 <= self.month <= 12:
            raise ValueError(f"{self.month} is not a month")

    def __str__(self) -> str:
        return str(self.year) if self.month is None else f"{self.year}-{self.month}"

    @property
    def path(self) -> str:
        return f"{YEAR}={self.year}" + (
            "" if self.month is None else f"/{MONTH}={self.month}"
        )

    def covers(self, year: Column, month: Column) -> Column:
        in_year = year == self.year
        return in_year if self.month is None else in_year & (month == self.month)

    def holds(self, date: Column) -> Column:
        return self.covers(F.year(date), F.month(date))


def repartition_for_write(contracts_df: DataFrame, num_rows: int) -> DataFrame:
    """Add year and month columns, then range-partition and sort the contracts for a partitioned write.

    Tasks get equal-sized ranges of month and ID, so a small month gets one file and a large one is split.
    The input partition ID acts as a salt, so even duplicates of a single ID can be split across tasks.
    """
    num_partitions = max(
        contracts_df.sparkSession.sparkContext.defaultParallelism,
        num_rows // ROWS_PER_FILE,
    )
    df = contracts_df.withColumns(
        {YEAR: F.year("start_date"), MONTH: F.month("start_date")}
    )
    sort_columns = [YEAR, MONTH, "contract_id"]
    partitioned_df = df.withColumn("_split", spark_partition_id()).repartitionByRange(
        num_partitions, *sort_columns, "_split"
    )
    return partitioned_df.drop("_split").sortWithinPartitions(*sort_columns)


def build_partition_manifest(stored_df: DataFrame) -> DataFrame:
    """Return one row per stored partition, with its path, row count, contract ID range and checksum."""
    year, month = (
        coalesce(col(name).cast("string"), lit(NULL_PARTITION))
        for name in (YEAR, MONTH)
    )
    return (
        stored_df.select(
            YEAR,
            MONTH,
            "contract_id",
            row_hash(stored_df.drop(YEAR, MONTH).schema).alias("row_hash"),
        )
        .groupBy(YEAR, MONTH)
        .agg(
            count("*").alias("row_count"),
            F.min("contract_id").alias("first_contract_id"),
            F.max("contract_id").alias("last_contract_id"),
            checksum(col("row_hash")).cast("string").alias("checksum"),
        )
        .select(
            format_string(f"{YEAR}=%s/{MONTH}=%s", year, month).alias("partition_path"),
            "*",
        )
    )


def read_slice(version: Version, partition_slice: Slice) -> DataFrame:
    """Read a slice after validating its partitions against the manifest.

    No other partitions are listed or read. A slice has at most twelve partitions to compare.
    """
    manifest_rows = (
        version.read("manifest")
        .filter(partition_slice.covers(col(YEAR), col(MONTH)))
        .collect()
    )
    if not manifest_rows:
        raise MissingInputError(f"no folder holds contracts of {partition_slice.path}")
    table = version.tables["contracts"]
    (root,) = table.paths
    folder = f"{root}/{partition_slice.path}"
    if not table.layer.files.exists(folder):
        raise ChecksumMismatchError(f"{folder} is in the manifest but is gone")
    slice_df = (
        table.layer.spark.read.schema(table.schema)
        .option("basePath", root)
        .parquet(folder)
    )
    if set(build_partition_manifest(slice_df).take(len(manifest_rows) + 1)) != set(
        manifest_rows
    ):
        raise ChecksumMismatchError(f"{folder} does not match the manifest")
    return slice_df
