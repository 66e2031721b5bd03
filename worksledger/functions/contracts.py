"""Business rules for progress validation, contract delays and award metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, try_divide, when
from pyspark.sql.types import DataType, DecimalType

from worksledger.functions.numeric import rounded_ratio
from worksledger.functions.text import holds

# Contract statuses used by the register, and the valid range of the progress percentage.
COMPLETED = "Completed"
ONGOING = "On-Going"
FOR_PROCUREMENT = "For Procurement"
STATUSES = (COMPLETED, ONGOING, FOR_PROCUREMENT, "Terminated", "Not Yet Started")
NO_PROGRESS, FULL_PROGRESS = 0, 100


def is_progress_out_of_range(progress: Column) -> Column:
    """Check whether progress is outside 0..100. Returns false for null."""
    return holds(~progress.between(NO_PROGRESS, FULL_PROGRESS))


def is_delayed(
    status: Column, expiry_date: Column, progress: Column, as_of: Column
) -> Column:
    """Check whether a contract is ongoing, incomplete and past its expiry date. Never returns null."""
    return holds(
        (status == ONGOING) & (expiry_date < as_of) & (progress < FULL_PROGRESS)
    )


def award_savings(approved: Column, awarded: Column) -> Column:
    """Return the approved budget minus the awarded amount."""
    return approved - awarded


def award_percentage(
    approved: Column, awarded: Column, amount_type: DataType
) -> Column:
    """Return the award as a percentage of a positive approved budget, rounded half-even to 4 places."""
    if isinstance(amount_type, DecimalType):
        percentage = rounded_ratio(awarded, approved, places=4, per=100).cast(
            "decimal(26,4)"
        )
    else:
        percentage = bround(try_divide(awarded, approved) * 100, 4)
    return when(approved > 0, percentage)
