"""Stage source rows as typed contracts with warning codes, or reject them with error codes.

Values are never corrected. A row is rejected only if its ID is missing or duplicated, or a value
cannot be parsed. Rows with any other issue are kept and flagged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from worksledger import register
from worksledger.functions.nested import to_canonical_json
from worksledger.functions.reuse import built_once
from worksledger.functions.text import clean_text
from worksledger.operators import warnings
from worksledger.operators.children import with_members
from worksledger.operators.fields import FieldParser, restore_source_columns, raw
from worksledger.operators.joins import with_duplicate_flag
from worksledger.operators.rules import (
    Rule,
    sorted_codes,
    split_codes,
    filter_without_pushdown,
)

MISSING_STATUS = "Missing"


class Staging:
    """Stage any number of releases, validating each independently.

    The constructor finds duplicate IDs. After that, each output is a single pass that reads only the
    columns it needs, with no shuffle as long as the duplicate IDs are few enough to broadcast.
    ``observer`` is a hook for observing the source rows within that pass.
    """

    def __init__(
        self,
        releases: DataFrame,
        observer: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._releases = releases
        self._typing = FieldParser.of(releases, register.FIELDS)
        keyed_df = releases.withColumn("trimmed_id", clean_text("contract_id"))
        flagged_df = observer(with_duplicate_flag(keyed_df, ["run_id", "trimmed_id"]))
        errors = sorted_codes(
            [
                Rule("Q_MISSING_CONTRACT_ID", raw("trimmed_id").isNull()),
                Rule("Q_DUPLICATE_CONTRACT_ID", raw("is_repeated")),
                *self._typing.errors,
            ]
        )
        self._judged = self._typing.apply(flagged_df).withColumns(
            {"error_codes": errors, "raw_run_id": raw("run_id")}
        )

    def contracts(self) -> DataFrame:
        """Return one row per valid contract, with typed fields, member and list counts, JSON and warnings."""
        valid_df = self._with_warnings(
            filter_without_pushdown(self._judged, col("error_codes").isNull())
        )
        return valid_df.select(*self._contract_columns())

    def rejected(self) -> DataFrame:
        """Return invalid rows exactly as published, with ``error_codes``. All rows with a duplicate ID are rejected."""
        return filter_without_pushdown(
            self._judged, col("error_codes").isNotNull()
        ).select(*self._rejected_columns())

    def both(self, rejected_as: str) -> DataFrame:
        """Return all rows with the ``contracts`` columns, plus a struct of the ``rejected`` columns if invalid."""
        rejected_row = when(
            col("error_codes").isNotNull(), struct(*self._rejected_columns())
        )
        return self._with_warnings(self._judged).select(
            *self._contract_columns(), rejected_row.alias(rejected_as)
        )

    def report(self) -> DataFrame:
        """Compute ``staging_report`` directly from the source rows in one pass."""
        return staging_report(self._with_warnings(self._judged))

    def _contract_columns(self) -> list[Column | str]:
        schema = self._releases.schema
        return [
            *(field.name for field in register.FIELDS),
            "contractor_count",
            "is_joint_venture",
            "revoked_member_count",
            *(
                column
                for name in register.LIST_COUNT_COLUMNS
                for column in _list_columns(name, schema[name].dataType)
            ),
            "warning_codes",
            "raw_run_id",
        ]

    def _rejected_columns(self) -> list[Column | str]:
        return [
            "error_codes",
            *restore_source_columns(self._releases.columns),
            "raw_run_id",
        ]

    def _with_warnings(self, parsed_df: DataFrame) -> DataFrame:
        rules = [
            *self._typing.warnings,
            *warnings.value_rules(),
            *warnings.contractor_rules(),
            *warnings.redundant_column_rules(self._releases),
        ]
        member_count = _array_length(col("members"))
        return with_members(parsed_df).withColumns(
            {
                "contractor_count": member_count,
                "is_joint_venture": member_count > 1,
                "revoked_member_count": _array_length(
                    array_remove("members.has_revoked_marker", False)
                ),
                "warning_codes": sorted_codes(rules),
            }
        )


def _array_length(items: Column) -> Column:
    return coalesce(array_size(items), lit(0)).cast("bigint")


@built_once
def _list_columns(name: str, data_type: DataType) -> Sequence[Column]:
    return list_summary(raw(name), name, data_type)


def list_summary(items: Column, name: str, data_type: DataType) -> Sequence[Column]:
    """Return the length and lossless JSON serialisation of one of the register's array columns."""
    return (
        array_size(items).cast("bigint").alias(register.LIST_COUNT_COLUMNS[name]),
        to_canonical_json(items, data_type).alias(f"{name}_json"),
    )


def staging_report(df: DataFrame) -> DataFrame:
    """Aggregate staged and rejected rows into per-release counts as (run_id, section, item, n).

    Rows are pre-aggregated by codes and status, so only the distinct combinations are exploded
    into report items.
    """
    aggregated_df = df.groupBy(
        "raw_run_id", "error_codes", "warning_codes", "status"
    ).agg(
        F.count("*").alias("rows"),
        F.sum("contractor_count").alias("members"),
        count_if("is_joint_venture").alias("joint_ventures"),
        F.sum("revoked_member_count").alias("revoked"),
    )
    is_staged = col("error_codes").isNull()
    row_count = col("rows")

    def build_item(section: str, name: Column | str, count: Column) -> Column:
        return struct(
            lit(section).alias("section"), lit(name).alias("item"), count.alias("n")
        )

    def count_if_staged(count_col: str) -> Column:
        return when(is_staged, col(count_col)).otherwise(0)

    def build_items(section: str, names: Column) -> Column:
        return transform(
            coalesce(names, array()), lambda name: build_item(section, name, row_count)
        )

    items = concat(
        array(
            build_item("total", "rows_in", row_count),
            build_item("total", "rows_staged", count_if_staged("rows")),
            build_item(
                "total", "rows_quarantined", row_count - count_if_staged("rows")
            ),
            build_item("total", "contractor_member_rows", count_if_staged("members")),
            build_item("total", "joint_ventures", count_if_staged("joint_ventures")),
            build_item(
                "total", "members_with_revoked_marker", count_if_staged("revoked")
            ),
        ),
        build_items("quarantine", split_codes("error_codes")),
        build_items("warning", when(is_staged, split_codes("warning_codes"))),
        build_items(
            "status", when(is_staged, array(coalesce("status", lit(MISSING_STATUS))))
        ),
    )
    exploded_df = aggregated_df.select(col("raw_run_id").alias("run_id"), inline(items))
    return exploded_df.groupBy("run_id", "section", "item").agg(F.sum("n").alias("n"))
