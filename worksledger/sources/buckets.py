"""Read and write bucketed Parquet directories.

Spark only gets bucketing metadata from its catalog, so a directory is registered as an external table
just long enough to write it or resolve a scan. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from worksledger.functions.text import quoted
from worksledger.sources.files import HadoopFileSystem


class BucketSpec(NamedTuple):
    """The number of buckets and the key columns used to hash rows into them."""

    count: int
    keys: tuple[str, ...]

    def write(self, rows: DataFrame, path: str) -> None:
        """Write a new bucketed directory with each file sorted by key. Each task writes one file per bucket in its data."""
        path = HadoopFileSystem(rows.sparkSession, path).absolute(path)
        with _temp_table_name(rows.sparkSession) as table_name:
            rows.write.bucketBy(self.count, *self.keys).sortBy(*self.keys).saveAsTable(
                table_name, "parquet", path=path
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        schema_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        bucket_columns = ", ".join(map(quoted, self.keys))
        path = HadoopFileSystem(spark, path).absolute(path)
        with _temp_table_name(spark) as table_name:
            bucket_clause = f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.count} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION :path",
                {"path": path},
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"worksledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
