"""Data profiling for published releases and arbitrary tables. Each profile scans its input columns once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    equal_null,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    sort_array,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from worksledger import register
from worksledger.functions.contracts import COMPLETED, FULL_PROGRESS
from worksledger.functions.hashing import checksum, row_hash
from worksledger.functions.nested import record
from worksledger.functions.numeric import percent, nan_to_null
from worksledger.functions.text import clean_text
from worksledger.operators.joins import join_lookup
from worksledger.operators.releases import with_previous_release

DRIFT_THRESHOLD_POINTS = 5
TOP_NULL_COLUMNS = 10
ALL_RUNS = "*"
# 2^15 HyperLogLog registers keep the standard error of a distinct count below 0.6 percent.
SKETCH_SIZE_BITS = 15

TYPE_FAMILIES = (
    (StringType, "text"),
    (IntegralType, "integer"),
    (FractionalType, "decimal"),
    (DateType, "date"),
    ((TimestampType, TimestampNTZType), "timestamp"),
    (BooleanType, "boolean"),
)


def _source_fields(releases: DataFrame) -> list[StructField]:
    return [field for field in releases.schema if field.name != "run_id"]


def release_profile(releases: DataFrame) -> DataFrame:
    """Profile each release's size, key uniqueness and match rates between redundant columns."""
    original_columns = register.DUPLICATE_COLUMNS.values()
    counts_by_id = releases.groupBy(
        "run_id", clean_text("contract_id").alias("id")
    ).agg(
        count("*").alias("rows"),
        *(
            count_if(equal_null(copy, original)).alias(original)
            for copy, original in register.DUPLICATE_COLUMNS.items()
        ),
    )
    row_count = F.sum("rows")
    return counts_by_id.groupBy("run_id").agg(
        row_count.alias("row_count"),
        lit(len(_source_fields(releases))).alias("column_count"),
        F.sum(when(col("id").isNull(), col("rows")).otherwise(0)).alias("missing_ids"),
        count("id").alias("distinct_ids"),
        (count("id") == row_count).alias("key_is_unique"),
        *(
            percent(F.sum(original), row_count).alias(f"{original}_equal_pct")
            for original in original_columns
        ),
    )


def release_fingerprints(releases: DataFrame) -> DataFrame:
    """Return each release's row count and checksum, and whether both match the previous release."""
    content_hash = row_hash(StructType(_source_fields(releases)))
    fingerprints = releases.groupBy("run_id").agg(
        count("*").alias("row_count"),
        checksum(content_hash).cast("string").alias("checksum"),
    )
    is_unchanged = equal_null("checksum", "previous.checksum") & equal_null(
        "row_count", "previous.row_count"
    )
    return with_previous_release(fingerprints).select(
        *fingerprints.columns, is_unchanged.alias("repeats_previous")
    )


def find_duplicate_ids(releases: DataFrame) -> DataFrame:
    """Return the IDs duplicated within a release, with their total and distinct row counts.

    A first pass over the key columns finds the duplicates, so full rows are compared only for those IDs.
    """
    keys = ["run_id", "contract_id"]
    cleaned_df = releases.withColumn("contract_id", clean_text("contract_id"))
    duplicate_keys = (
        cleaned_df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    )
    version_counts = (
        join_lookup(cleaned_df, duplicate_keys, keys, "left_semi")
        .groupBy(*cleaned_df.columns)
        .count()
    )
    return version_counts.groupBy(*keys).agg(
        F.sum("count").alias("copies"), count("*").alias("versions")
    )


def source_expectations(releases: DataFrame) -> DataFrame:
    """Count each release's violations of the non-blocking data quality expectations."""
    progress = nan_to_null("progress")
    # Each expectation evaluates to null for rows it does not apply to.
    expectations = {
        "id_pattern": clean_text("contract_id").rlike(register.CONTRACT_ID_PATTERN),
        "amount_paid_zero": nan_to_null("amount_paid") == 0,
        "completed_is_100": when(
            clean_text("status") == COMPLETED, progress == FULL_PROGRESS
        ),
    }
    results = (
        record(
            rule_name=lit(name),
            rows_checked=count(name),
            violations=count_if(~col(name)),
        )
        for name in expectations
    )
    return (
        releases.withColumns(expectations)
        .groupBy("run_id")
        .agg(array(*results).alias("results"))
        .select("run_id", inline("results"))
        .withColumn("status", when(col("violations") > 0, "WARN").otherwise("PASS"))
    )


def _null_if_empty(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return clean_text(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return nan_to_null(field.name)
    return col(field.name)


def detect_empty_rate_drift(
    releases: DataFrame, threshold_points: int = DRIFT_THRESHOLD_POINTS
) -> DataFrame:
    """Compare each column's empty rate with the previous release and flag changes above the threshold."""
    fields = _source_fields(releases)
    non_empty_counts = array(*(count(_null_if_empty(field)) for field in fields))
    counts_by_run = releases.groupBy("run_id").agg(
        count("*").alias("rows"), non_empty_counts.alias("filled")
    )
    column_counts = arrays_zip(
        lit([field.name for field in fields]), "filled", "previous.filled"
    )
    comparison_df = (
        with_previous_release(counts_by_run)
        .filter(col("previous").isNotNull())
        .select(
            "run_id", "previous.run_id", "rows", "previous.rows", inline(column_counts)
        )
        .toDF(
            "run_id",
            "previous_run_id",
            "rows",
            "previous_rows",
            "column_name",
            "filled",
            "previous_filled",
        )
    )

    rows, previous_rows = (
        col(name).cast("decimal(17,0)") for name in ("rows", "previous_rows")
    )
    empty = col("rows") - col("filled")
    previous_empty = col("previous_rows") - col("previous_filled")
    # Cross-multiply so that rounding cannot flag a change exactly equal to the threshold.
    has_drifted = (
        F.abs(empty * previous_rows - previous_empty * rows) * 100
        > rows * previous_rows * threshold_points
    )
    return comparison_df.select(
        "run_id",
        "column_name",
        "previous_run_id",
        percent(empty, col("rows")).alias("empty_pct"),
        percent(previous_empty, col("previous_rows")).alias("previous_empty_pct"),
        has_drifted.alias("drifted"),
    )


def distinct_text_profile(releases: DataFrame) -> DataFrame:
    """Return non-empty and approximate distinct counts for each string column, per release and overall.

    The overall estimates merge the per-release HyperLogLog sketches to avoid a second scan.
    """
    string_columns = [
        field.name
        for field in _source_fields(releases)
        if isinstance(field.dataType, StringType)
    ]
    sketches = (
        record(
            column_name=lit(name),
            filled=count(name),
            sketch=hll_sketch_agg(name, SKETCH_SIZE_BITS),
        )
        for name in string_columns
    )
    grouped_by_run = releases.withColumns(
        {name: clean_text(name) for name in string_columns}
    ).groupBy("run_id")
    return (
        grouped_by_run.agg(array(*sketches).alias("sketches"))
        .select("run_id", inline("sketches"))
        .withColumn("run_id", explode(array("run_id", lit(ALL_RUNS))))
        .groupBy("run_id", "column_name")
        .agg(
            F.sum("filled").alias("filled_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def _type_family(field: StructField) -> str:
    families = (
        family for types, family in TYPE_FAMILIES if isinstance(field.dataType, types)
    )
    return next(families, field.dataType.typeName())


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's type family and null count, ranked by descending null count."""
    column_stats = (
        record(
            filled=count(field.name),
            column_name=lit(field.name),
            type_family=lit(_type_family(field)),
        )
        for field in df.schema
    )
    stats_df = df.agg(
        count("*").alias("row_count"), sort_array(array(*column_stats)).alias("columns")
    )
    null_count = col("row_count") - col("column.filled")
    rank = col("index") + 1
    return stats_df.select(
        "row_count", posexplode("columns").alias("index", "column")
    ).select(
        "column.column_name",
        "column.type_family",
        "row_count",
        null_count.alias("null_count"),
        rank.alias("null_rank"),
        ((rank <= TOP_NULL_COLUMNS) & (null_count > 0)).alias("in_top_ten"),
    )
