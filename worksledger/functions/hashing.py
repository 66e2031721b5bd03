"""Row-level hashes and aggregate checksums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    lit,
    replace,
    rpad,
    rtrim,
    sha2,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructType,
    TimestampNTZType,
)

from worksledger.functions.reuse import built_once
from worksledger.functions.text import quoted

FIELD_SEPARATOR = "\x1f"
SHA256_HEX_PATTERN = r"\A[0-9a-f]{64}\z"


def sha256(content: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of binary data or UTF-8 text."""
    return sha2(content, 256)


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Format a value as the canonical string used in record hashes.

    Decimals and doubles use plain notation without trailing zeros but with at least one decimal place
    (100.0, 96.6), so widening a column's type does not change the hash. Timestamps use ISO 8601 and
    include microseconds only when non-zero.
    """
    if isinstance(data_type, StringType):
        return value
    text = value.cast("string")
    if isinstance(data_type, DecimalType):
        return (
            _strip_trailing_zeros(text) if data_type.scale else concat(text, lit(".0"))
        )
    if isinstance(data_type, DoubleType):
        fixed_point = _strip_trailing_zeros(
            value.try_cast("decimal(38,21)").cast("string")
        )
        return when(
            text.contains("E") & F.abs(value).between(1e-4, 1e16), fixed_point
        ).otherwise(text)
    if isinstance(data_type, TimestampNTZType):
        # Avoid date_format: it converts via the session time zone and shifts times in a daylight-saving gap.
        iso = replace(text, lit(" "), lit("T"))
        return when(
            text.contains("."), rpad(iso, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
        ).otherwise(iso)
    return text


def _strip_trailing_zeros(text: Column) -> Column:
    trimmed = rtrim(text, lit("0"))
    return when(trimmed.endswith("."), concat(trimmed, lit("0"))).otherwise(trimmed)


@built_once
def record_hash(columns: tuple[tuple[str, DataType], ...]) -> Column:
    """Hash the columns' canonical strings with SHA-256. Nulls become empty strings to preserve field positions."""
    empty = lit("")
    values = (
        coalesce(to_canonical_string(col(name), data_type), empty)
        for name, data_type in columns
    )
    return sha256(concat_ws(FIELD_SEPARATOR, *values))


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of all values in a row, independent of column order."""
    hash_inputs = []
    for field in sorted(schema, key=lambda field: field.name):
        name = quoted(field.name)
        # xxhash64 skips nulls, so also hash a null flag for each column.
        hash_inputs += [
            name if isinstance(field.dataType, AtomicType) else f"string({name})",
            f"isnull({name})",
        ]
    return expr(f"xxhash64({', '.join(hash_inputs)})")


def checksum(row_hashes: Column) -> Column:
    """Compute an aggregate checksum that depends on every value but not on row order or file layout.

    The checksum is the sum of the row hashes, so the checksums of disjoint subsets add up to that of
    the full dataset. It detects changes and corruption but is not cryptographically secure.
    """
    return zeroifnull(F.sum(row_hashes.cast("decimal(28,0)")))


def aggregate_digests(digest: Column) -> Column:
    """Combine hex SHA-256 digests into an order-independent SHA-256 of the sums of their 64-bit chunks."""
    chunks = (
        conv(substring(digest, start, 16), 16, 10).cast("decimal(28,0)")
        for start in (1, 17, 33, 49)
    )
    return sha256(concat_ws(":", *(F.sum(chunk).cast("string") for chunk in chunks)))
