"""Read downloaded files as the ``landed_files`` and ``landing_manifest`` tables.

Each delivery is stored in ``<root>/source=<name>/run_id=<id>/``. Its files may be nested at any depth,
and ``manifest.jsonl`` has one line per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace, url_decode

from worksledger.functions.parsing import parse_datetime

MANIFEST_FILE = "manifest.jsonl"
MANIFEST_SCHEMA = "file string, url string, status_code int, bytes bigint, sha256 string, fetched_at_utc string"
DELIVERY_PATH_PATTERN = r"/source=([^/]+)/run_id=([^/]+)/(.+)\z"


def _parse_delivery_path(path: Column) -> list[Column]:
    # File paths are URIs, where "+" is literal. Escape it so url_decode does not turn it into a space.
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    names = ("source_name", "run_id", "file_name")
    return [
        regexp_extract(decoded, DELIVERY_PATH_PATTERN, group).alias(name)
        for group, name in enumerate(names, start=1)
    ]


def read_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per delivered file, with its unmodified bytes in ``content``."""
    raw_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{root}/source=*/run_id=*")
    )
    files_df = raw_df.select(
        *_parse_delivery_path(col("_metadata.file_path")), col("content").cast("string")
    )
    return files_df.filter(col("file_name") != MANIFEST_FILE)


def read_delivery_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Read all delivery manifests, returning one row per line."""
    reader = spark.read.schema(MANIFEST_SCHEMA).option("mode", "FAILFAST")
    source_name, run_id, _ = _parse_delivery_path(col("_metadata.file_path"))
    return reader.json(f"{root}/source=*/run_id=*/{MANIFEST_FILE}").select(
        source_name,
        run_id,
        col("file").alias("file_name"),
        "url",
        "status_code",
        col("bytes").alias("size_bytes"),
        "sha256",
        parse_datetime(col("fetched_at_utc")).alias("fetched_at_utc"),
    )
