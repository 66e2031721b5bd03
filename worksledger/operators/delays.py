"""Descriptive statistics for curated contracts: delay counts, regional rates and cost distributions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log10,
    min_by,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from worksledger.functions.contracts import ONGOING
from worksledger.functions.nested import record
from worksledger.functions.numeric import is_finite, percent, rounded_ratio
from worksledger.functions.parsing import date_literal
from worksledger.operators.joins import combine_summaries
from worksledger.operators.ordering import exact_medians, with_rank
from worksledger.operators.staging import MISSING_STATUS

UNKNOWN = "Unknown"
MIN_GROUP_SIZE = 30
HISTOGRAM_BINS = 40
PER_CAPITA_SCALE = 100_000
SIMILAR_COST_MARGIN = Decimal("0.05")
COST_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def ongoing(contracts: DataFrame) -> DataFrame:
    """Return the ongoing curated contracts, the only ones that can be delayed."""
    return contracts.filter(col("status_name") == ONGOING)


def or_unknown(name: str) -> Column:
    """Replace nulls in a string column with ``UNKNOWN`` so they form a labelled group."""
    return coalesce(name, lit(UNKNOWN)).alias(name)


def _contract_counts() -> list[Column]:
    return [
        count("*").alias("contracts"),
        count_if(col("status_name") == ONGOING).alias("ongoing"),
        count_if("is_delayed").alias("delayed"),
    ]


def overdue_contracts(contracts: DataFrame) -> DataFrame:
    """Return delayed contracts with the number of days overdue as of the snapshot date."""
    return (
        ongoing(contracts)
        .filter("is_delayed")
        .select(
            "contract_id",
            "region",
            "implementing_office",
            "expiry_date",
            datediff("delay_as_of_date", "expiry_date").alias("days_overdue"),
            "project_cost",
            "physical_accomplishment",
        )
    )


def status_counts(contracts: DataFrame) -> DataFrame:
    """Return the count and percentage of contracts in each status."""
    status = coalesce("status_name", lit(MISSING_STATUS)).alias("status_name")
    counts = contracts.groupBy(status).agg(count("*").alias("contracts"))
    return counts.withColumn(
        "share_pct", percent(col("contracts"), counts.agg(F.sum("contracts")).scalar())
    )


def delay_rates(contracts: DataFrame, min_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Compute the delay rate for each region label with at least ``min_size`` ongoing contracts."""
    counts = (
        ongoing(contracts)
        .groupBy(or_unknown("region"))
        .agg(*_contract_counts())
        .drop("ongoing")
    )
    return counts.filter(col("contracts") >= min_size).withColumn(
        "delay_rate_pct", percent(col("delayed"), col("contracts"))
    )


def _exact_rate() -> Column:
    """Return the delay rate with enough precision to order any two distinct rates correctly."""
    return col("delayed").cast("decimal(25,12)") / col("contracts").cast(
        "decimal(13,0)"
    )


def ranked_delay_rates(
    contracts: DataFrame, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return ``delay_rates`` ranked by descending rate."""
    ranked = with_rank(
        delay_rates(contracts, min_size), [_exact_rate().desc(), "region"], "rate_rank"
    )
    return ranked.withColumn("rate_rank", col("rate_rank").cast("int"))


def per_capita(contracts: DataFrame, population: DataFrame) -> DataFrame:
    """Compute total, ongoing and delayed contracts per 100,000 people for each populated region."""
    count_cols = ("contracts", "ongoing", "delayed")
    populated_regions = population.filter(col("population") > 0).select(
        "region_code", "region_name", "population"
    )
    counts = contracts.groupBy("region_code").agg(*_contract_counts())
    rates = {
        f"{name}_per_100k": rounded_ratio(
            col(name), col("population"), 2, PER_CAPITA_SCALE
        ).cast("double")
        for name in count_cols
    }
    return (
        populated_regions.join(counts, "region_code", "left")
        .fillna(0, list(count_cols))
        .withColumns(rates)
    )


def _min_max_findings(
    candidates: DataFrame,
    metric: Column,
    tiebreakers: list[str],
    finding: Column,
    top: str,
    bottom: str,
) -> DataFrame:
    """Return the findings for the highest and lowest ``metric`` as two rows, or none if there are no candidates."""
    extremes = (
        record(
            fact=lit(fact),
            finding=min_by(finding, struct(sort_key.alias("order"), *tiebreakers)),
        )
        for fact, sort_key in ((top, -metric), (bottom, metric))
    )
    facts = candidates.agg(array(*extremes).alias("ends")).select(inline("ends"))
    return facts.filter(col("finding").isNotNull()).select("fact", "finding.*")


def regional_findings(rates: DataFrame, per_capita_rates: DataFrame) -> DataFrame:
    """Return the top and bottom regions by delay rate and by delays per capita, plus regions with no contracts.

    A region without contracts is treated as missing data, not as the region with the fewest delays.
    """
    has_contracts = col("contracts") > 0
    name = col("region_name")
    delayed_per_100k = col("delayed_per_100k")
    by_rate = _min_max_findings(
        rates,
        _exact_rate(),
        ["region"],
        record(
            region=col("region"),
            fact_value=col("delay_rate_pct"),
            contracts=col("contracts"),
        ),
        top="highest_delay_rate",
        bottom="lowest_delay_rate",
    )
    by_per_capita = _min_max_findings(
        per_capita_rates.filter(has_contracts),
        delayed_per_100k,
        ["region_name", "region_code"],
        record(region=name, fact_value=delayed_per_100k, contracts=col("delayed")),
        top="most_delayed_per_100k",
        bottom="fewest_delayed_per_100k",
    )
    empty_regions = per_capita_rates.filter(~has_contracts).select(
        lit("no_contracts"), name, lit(None), "contracts"
    )
    return by_rate.union(by_per_capita).union(empty_regions)


def cost_histogram(contracts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram of log10 cost over each ``is_delayed`` class's range, including empty bins."""
    cost = col("project_cost").cast("double")
    x = col("x")
    log_cost = log10(greatest(cost, lit(1.0)))
    values = (
        ongoing(contracts)
        .filter(is_finite(cost))
        .select("is_delayed", log_cost.alias("x"))
    )
    margin = when(F.min(x) == F.max(x), 0.5).otherwise(0.0)
    ranges = values.groupBy("is_delayed").agg(
        (F.min(x) - margin).alias("low"), (F.max(x) + margin).alias("high")
    )
    low, high = col("low"), col("high")

    def edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(index * ((high - low) / bins) + low)

    # Floating-point division can be off by one bin near an edge, so correct the index against the edges.
    approx_bin = floor(try_divide(x - low, high - low) * bins).cast("int")
    bin_index = least(
        approx_bin
        - (x < edge(approx_bin)).cast("int")
        + (x >= edge(approx_bin + 1)).cast("int"),
        lit(bins - 1),
    )
    # There is one range per is_delayed value, so at most two rows are broadcast.
    counts = (
        values.join(broadcast(ranges), "is_delayed")
        .groupBy("is_delayed", bin_index.alias("bin_index"))
        .count()
    )
    return (
        ranges.withColumn("bin_index", explode(sequence(lit(0), lit(bins - 1))))
        .join(counts, ["is_delayed", "bin_index"], "left")
        .select(
            "is_delayed",
            "bin_index",
            edge(col("bin_index")).alias("lower_edge"),
            edge(col("bin_index") + 1).alias("upper_edge"),
            zeroifnull("count").alias("contracts"),
        )
    )


def cost_quantiles(contracts: DataFrame) -> DataFrame:
    """Compute approximate cost quantiles by region label and ``is_delayed``, using sketches merged across tasks."""
    quantiles = percentile_approx(
        col("project_cost").cast("double"),
        [*COST_QUANTILES.values()],
        QUANTILE_ACCURACY,
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(COST_QUANTILES)
    )
    return (
        ongoing(contracts)
        .filter(col("project_cost").isNotNull())
        .groupBy(or_unknown("region"), "is_delayed")
        .agg(count("*").alias("contracts"), *quantile_cols)
    )


def delay_summary(contracts: DataFrame, as_of: date) -> DataFrame:
    """Summarize ongoing contracts in one row: the delay rate and the delayed versus on-schedule median cost."""
    delayed_median = col("median_cost_delayed")
    on_schedule_median = col("median_cost_on_schedule")
    medians = exact_medians(ongoing(contracts), "project_cost", ["is_delayed"]).agg(
        F.max(when(col("is_delayed"), col("median"))).alias("median_cost_delayed"),
        F.max(when(~col("is_delayed"), col("median"))).alias("median_cost_on_schedule"),
    )
    exact_ratio = rounded_ratio(
        delayed_median.try_cast("decimal(22,4)"),
        on_schedule_median.try_cast("decimal(22,4)"),
        4,
    )
    delay_rate = rounded_ratio(col("delayed"), col("ongoing"), places=2, per=100)
    ratio = col("ratio")
    comparison = (
        when(ratio >= 1 + SIMILAR_COST_MARGIN, "higher")
        .when(ratio <= 1 - SIMILAR_COST_MARGIN, "lower")
        .when(ratio.isNotNull(), "about the same")
    )
    return (
        combine_summaries(contracts.agg(*_contract_counts()), medians)
        .withColumn("ratio", when(delayed_median != 0, exact_ratio))
        .select(
            date_literal(as_of).alias("as_of"),
            "contracts",
            "ongoing",
            "delayed",
            zeroifnull(delay_rate.cast("double")).alias("delay_rate_pct"),
            delayed_median.cast("double"),
            on_schedule_median.cast("double"),
            ratio.cast("double").alias("median_cost_ratio"),
            comparison.alias("cost_comparison"),
        )
    )
