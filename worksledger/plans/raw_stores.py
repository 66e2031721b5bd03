"""Read-only validation of each raw source's latest run against its manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, when, zeroifnull

from worksledger.functions.text import holds, strip
from worksledger.operators import manifests
from worksledger.plans import layout
from worksledger.sources.layers import Version, Warehouse
from worksledger.sources.tables import create_summary_table

OK, DAMAGED = "ok", "damaged"
RAW_SOURCES_SCHEMA = """
    store string, source_name string, run_id string, files_intact bigint, files_damaged bigint, verdict string"""


def check_raw_stores(warehouse: Warehouse) -> DataFrame:
    """Check the content of the 'files', 'listings' and 'statistics' stores and return a ``verdict`` per source.

    The verdict is 'no_run' if the source has no stored run, 'damaged' or 'no_files' if its latest run is
    corrupt or empty, 'unexpected_digest' if the checksum differs from the one last configured for the
    source, and 'ok' otherwise. A store with corrupt metadata tables gets an extra row with a null source.
    """
    stores = {
        "files": (layout.DELIVERIES, _check_latest_files),
        "listings": (layout.LISTINGS, _check_latest_files),
        "statistics": (layout.STATISTICS, _check_latest_responses),
    }
    results, damaged_stores = [], []
    for name, (layer, check_latest) in stores.items():
        store = warehouse.layer(layer).current()
        if not store.exists:
            continue
        counts = (
            zeroifnull(column).cast("bigint")
            for column in ("files_intact", "files_damaged")
        )
        results.append(
            check_latest(store).select(
                lit(name), "source_name", "run_id", *counts, _source_verdict()
            )
        )
        if not all(
            store.tables[table].is_intact()
            for table in store.tables.keys() & {"manifest", "sources"}
        ):
            damaged_stores.append({"store": name, "verdict": DAMAGED})
    return reduce(
        DataFrame.union,
        results,
        create_summary_table(warehouse.spark, damaged_stores, RAW_SOURCES_SCHEMA),
    )


def _check_latest_files(store: Version) -> DataFrame:
    runs = manifests.check_latest_runs(
        store.tables["content"].salvage(), store.tables["manifest"].salvage()
    )
    return runs.withColumn("is_expected", lit(True))


def _check_latest_responses(store: Version) -> DataFrame:
    sources, manifest, content = (
        store.tables[name].salvage() for name in ("sources", "manifest", "content")
    )
    latest_responses = manifests.with_intact_flag(
        manifests.get_latest_responses(manifest), content
    )
    expected_checksums = sources.select(
        "source_name", lower(strip("expected_sha256")).alias("expected")
    )
    return expected_checksums.join(latest_responses, "source_name", "left").select(
        "source_name",
        col("cube_id").cast("string").alias("run_id"),
        col("is_intact").cast("int").alias("files_intact"),
        (~col("is_intact")).cast("int").alias("files_damaged"),
        holds(col("expected") == col("sha256")).alias("is_expected"),
    )


def _source_verdict() -> Column:
    return (
        when(col("run_id").isNull(), "no_run")
        .when(col("files_damaged") > 0, DAMAGED)
        .when(col("files_intact") == 0, "no_files")
        .when(~col("is_expected"), "unexpected_digest")
        .otherwise(OK)
    )
