"""File formats for exchanging tables, configured for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ISO_TEXT_OPTIONS = {
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Quotes are escaped by doubling and whitespace is preserved. A null is an empty field; an empty string is "".
CSV_DIALECT = {
    **ISO_TEXT_OPTIONS,
    "header": "true",
    "escape": '"',
    # The default is the NUL character, which the reader would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so cap the rows per file to bound each read task.
MAX_CSV_ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its write and read options."""

    name: str
    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, table: DataFrame, path: str) -> None:
        """Write the table to ``path``, which must not already exist."""
        table.write.format(self.source).options(**self.write_options).save(path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        return (
            spark.read.format(self.source)
            .schema(schema)
            .options(**self.read_options)
            .load(path)
        )


CSV = FileFormat(
    "csv",
    "csv",
    {**CSV_DIALECT, "maxRecordsPerFile": str(MAX_CSV_ROWS_PER_FILE)},
    # Spark reads both empty fields and strings equal to nullValue as null. A random sentinel that
    # appears in no file preserves quoted empty strings.
    {
        **CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)
JSON_LINES = FileFormat(
    "jsonl",
    "json",
    {**ISO_TEXT_OPTIONS, "ignoreNullFields": "false"},
    {**ISO_TEXT_OPTIONS, "mode": "FAILFAST"},
)
PARQUET_SNAPPY = FileFormat("parquet_snappy", "parquet", {"compression": "snappy"})
PARQUET_ZSTD = FileFormat("parquet_zstd", "parquet", {"compression": "zstd"})

TEXT_FORMATS = (CSV, JSON_LINES)
FORMATS = (*TEXT_FORMATS, PARQUET_SNAPPY, PARQUET_ZSTD)
