"""Data quality rules that flag valid but suspicious contracts without modifying or rejecting rows.

They expect a DataFrame parsed with ``register.FIELDS``. Rules hold no data, so they are built once and reused.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, exists, explode, isnull, when

from worksledger import register
from worksledger.functions import contractors
from worksledger.functions.contracts import (
    FOR_PROCUREMENT,
    STATUSES,
    is_progress_out_of_range,
)
from worksledger.functions.numeric import nan_to_null
from worksledger.functions.parsing import parse_plain_number
from worksledger.functions.reuse import built_once
from worksledger.functions.text import clean_text, holds
from worksledger.operators.fields import raw
from worksledger.operators.rules import Rule, codes_in_order, split_codes


@built_once
def value_rules() -> tuple[Rule, ...]:
    """Return rules for invalid status, progress or coordinates, negative amounts and out-of-order dates."""
    status = col("status")
    latitude = col("latitude")
    longitude = col("longitude")
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    in_country = latitude.between(*register.LATITUDE_RANGE) & longitude.between(
        *register.LONGITUDE_RANGE
    )
    return (
        Rule("W_STATUS_MISSING", status.isNull()),
        Rule("W_STATUS_UNKNOWN", ~status.isin(*STATUSES)),
        Rule("W_PROGRESS_RANGE", is_progress_out_of_range(col("progress_pct"))),
        *(
            Rule(f"W_NEGATIVE_AMOUNT:{amount_col}", col(amount_col) < 0)
            for amount_col in register.AMOUNT_COLUMNS
        ),
        Rule("W_COORDINATES_PARTIAL", latitude.isNull() != longitude.isNull()),
        Rule("W_COORDINATES_OUTSIDE_PH", has_coordinates & ~in_country),
        Rule(
            "W_DATE_ORDER:completion_date", col("completion_date") < col("start_date")
        ),
        Rule(
            "W_DATE_ORDER:expiry_date",
            col("expiry_date") < col("contract_effectivity_date"),
        ),
    )


@built_once
def contractor_rules() -> tuple[Rule, ...]:
    """Return rules for contractors that are missing, incomplete, truncated or inconsistent with the winner names.

    These rules require the columns added by ``children.with_members``.
    """
    members = col("members")
    winner_names = col("winner_names_raw")
    has_contractor = col("contractor_raw").isNotNull()
    return (
        Rule(
            "W_CONTRACTOR_MISSING",
            ~has_contractor & ~col("status").eqNullSafe(FOR_PROCUREMENT),
        ),
        Rule(
            "W_WINNER_NAMES_WITHOUT_CONTRACTOR",
            ~has_contractor & winner_names.isNotNull(),
        ),
        Rule("W_WINNER_NAMES_MISSING", has_contractor & winner_names.isNull()),
        Rule(
            "W_WINNER_NAMES_MISMATCH",
            winner_names != contractors.format_winner_names(members),
        ),
        Rule(
            "W_CONTRACTOR_ID_MISSING", exists(members["contractor_source_id"], isnull)
        ),
        Rule(
            "W_CONTRACTOR_NAME_TRUNCATED",
            exists(members["display_name"], contractors.is_truncated),
        ),
        Rule("W_CONTRACTOR_DUPLICATE_MEMBER", array_size(members) < col("listed")),
    )


def redundant_column_rules(releases: DataFrame) -> tuple[Rule, ...]:
    """Return rules for redundant columns that differ from their originals, using the types in ``releases``."""
    column_types = dict(releases.dtypes)
    return tuple(
        Rule(
            f"W_DUPLICATE_COLUMN_MISMATCH:{copy}",
            _values_differ(
                copy,
                original,
                both_doubles=column_types[copy] == column_types[original] == "double",
            ),
        )
        for copy, original in register.DUPLICATE_COLUMNS.items()
    )


@built_once
def _values_differ(copy: str, original: str, both_doubles: bool) -> Column:
    if both_doubles:
        return ~nan_to_null(raw(copy)).eqNullSafe(nan_to_null(raw(original)))
    left, right = (clean_text(raw(name).cast("string")) for name in (copy, original))
    return when(left.eqNullSafe(right), False).otherwise(
        ~holds(parse_plain_number(left) == parse_plain_number(right))
    )


def warning_rows(parsed_df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return one row per source row and matching rule, with the raw run and contract IDs."""
    return parsed_df.select(
        raw("run_id").alias("run_id"),
        raw("contract_id").alias("contract_id"),
        explode(split_codes(codes_in_order(rules))).alias("warning_code"),
    )
