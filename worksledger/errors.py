"""Exceptions for expected job failures."""


class LedgerError(Exception):
    """Base class for errors that abort a job. Previously published data remains readable."""


class SchemaMismatchError(LedgerError):
    """An input does not match the expected schema."""


class ChecksumMismatchError(LedgerError):
    """Stored data does not match the checksum recorded at write time."""


class RowCountMismatchError(LedgerError):
    """A step's output row counts do not sum to its input row count."""


class MissingInputError(LedgerError):
    """A required layer, run or slice does not exist."""


class CommitConflictError(LedgerError):
    """A concurrent writer committed to the same layer first."""


class ValidationFailedError(LedgerError):
    """At least one validation check on the stored layers failed."""


def reconcile_row_counts(step: str, rows_in: int, **rows_out: int) -> None:
    """Raise ``RowCountMismatchError`` unless the output row counts sum to the input row count."""
    if rows_in != sum(rows_out.values()):
        raise RowCountMismatchError(
            f"{step} read {rows_in} rows but accounted for {rows_out}"
        )
