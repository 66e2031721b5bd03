"""Aggregate spending and compare the published budget with the approved and awarded amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, when, zeroifnull

MONEY = "decimal(38,2)"


def money_total(amount_col: str) -> Column:
    """Sum a monetary column to two decimal places, returning 0 if there are no non-null values."""
    return zeroifnull(F.sum(amount_col)).try_cast(MONEY)


def spending_rollup(contracts: DataFrame) -> DataFrame:
    """Roll up contract counts, delays, cost and award savings by official region and year, region, and overall."""
    grain = (
        when(grouping("region_code") == 1, "total")
        .when(grouping("infra_year") == 1, "region")
        .otherwise("region_year")
    )
    # Pre-aggregate at the finest grain so the rollup does not expand every contract once per grain.
    region_year_totals = contracts.groupBy("region_code", "infra_year").agg(
        count("*").alias("contracts"),
        count_if("is_delayed").alias("delayed"),
        F.sum("project_cost").alias("cost"),
        F.sum("award_savings_php").alias("savings"),
    )
    totals = region_year_totals.rollup("region_code", "infra_year").agg(
        grain.alias("grain"),
        F.sum("contracts").alias("contracts"),
        F.sum("delayed").alias("delayed"),
        money_total("cost").alias("total_cost"),
        money_total("savings").alias("total_award_savings"),
    )
    return totals.select("grain", *(name for name in totals.columns if name != "grain"))


def budget_basis(staged_contracts: DataFrame) -> DataFrame:
    """Count contracts per programme year whose budget equals the approved budget, the award, both or neither."""
    budget = col("budget_php")
    equals_abc = budget.eqNullSafe(col("abc_php"))
    equals_award = budget.eqNullSafe(col("award_amount_php"))
    conditions = {
        "equals_both": equals_abc & equals_award,
        "equals_abc_only": equals_abc & ~equals_award,
        "equals_award_only": ~equals_abc & equals_award,
        "equals_neither": ~equals_abc & ~equals_award,
    }
    return staged_contracts.groupBy("infra_year").agg(
        count("*").alias("contracts"),
        count_if(budget.isNull()).alias("no_budget"),
        *(
            count_if(budget.isNotNull() & condition).alias(name)
            for name, condition in conditions.items()
        ),
    )
