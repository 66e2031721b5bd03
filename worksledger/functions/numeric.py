"""Numeric helpers with explicit rounding and NaN handling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    nanvl,
    pmod,
    rint,
    try_divide,
    when,
)

RELATIVE_TOLERANCE = 1e-6


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return nanvl(number, lit(None))


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def nearest_integer(number: Column | str) -> Column:
    """Round a double half-even to a bigint, returning null for NaN or on overflow."""
    rounded = rint(number)
    return when((rounded >= -(2.0**63)) & (rounded < 2.0**63), rounded.cast("bigint"))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as an unrounded double, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def rounded_ratio(
    numerator: Column, denominator: Column, places: int, per: int = 1
) -> Column:
    """Divide integers or decimals exactly, scale by ``per`` and round half-even; null on division by zero.

    Rounding an inexact quotient can give the wrong result near a tie. Fast double division is used
    only where its error cannot affect the result, with exact decimal arithmetic as the fallback.
    """
    factor = per * 10**places
    approx = try_divide(numerator.cast("double") * factor, denominator.cast("double"))
    is_safe = (F.abs(approx) < 1e11) & (F.abs(approx - rint(approx)) < 0.499)
    exact = _divide_half_even(
        numerator * lit(Decimal(factor)), denominator * lit(Decimal(1))
    )
    return when(is_safe, rint(approx).try_cast("bigint")).otherwise(exact) * lit(
        Decimal(1).scaleb(-places)
    )


def _divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide and round half-even, using the remainder modulo twice the divisor to offset from an even quotient."""
    dividend = when(denominator < 0, -numerator).otherwise(numerator)
    divisor = when(denominator != 0, F.abs(denominator))
    remainder = pmod(dividend, divisor * 2)
    even_floor = ((dividend - remainder) / divisor).cast("decimal(30,0)")
    return even_floor + when(remainder * 2 <= divisor, 0).when(
        remainder * 2 < divisor * 3, 1
    ).otherwise(2)


def differs(
    actual: Column, expected: Column, tolerance: float = RELATIVE_TOLERANCE
) -> Column:
    """Check whether exactly one value is null or the two differ by more than a relative tolerance."""
    exceeds_tolerance = F.abs(actual - expected) > tolerance * greatest(
        F.abs(expected), lit(1)
    )
    return ~actual.eqNullSafe(expected) & coalesce(exceeds_tolerance, lit(True))
