"""Cast source columns to the types declared in a list of field definitions.

Nothing here is specific to contracts: another dataset only needs its own list of ``Field``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from worksledger.functions import parsing
from worksledger.functions.numeric import nan_to_null
from worksledger.functions.reuse import built_once
from worksledger.functions.text import clean_text
from worksledger.operators.rules import Rule

RAW_PREFIX = "raw__"


class FieldKind(Enum):
    """Logical type of a source column, which determines its parser and validation rules."""

    TEXT = auto()
    NUMBER = auto()
    INTEGER = auto()
    BOOLEAN = auto()
    DATE = auto()
    TIMESTAMP = auto()


TEMPORAL_KINDS = (FieldKind.DATE, FieldKind.TIMESTAMP)
PARSERS = {
    FieldKind.NUMBER: parsing.parse_number,
    FieldKind.INTEGER: parsing.parse_integer,
    FieldKind.BOOLEAN: parsing.parse_boolean,
    FieldKind.DATE: parsing.parse_datetime,
    FieldKind.TIMESTAMP: parsing.parse_datetime,
}
# Columns that already have one of these types need no parsing.
NATIVE_TYPES = {
    FieldKind.NUMBER: ("double", "bigint"),
    FieldKind.INTEGER: ("bigint",),
    FieldKind.BOOLEAN: ("boolean",),
}
# Error codes for parse failures that invalidate the row.
ERROR_CODES = {
    FieldKind.NUMBER: "Q_BAD_NUMBER",
    FieldKind.INTEGER: "Q_BAD_INTEGER",
    FieldKind.DATE: "Q_BAD_DATE",
    FieldKind.TIMESTAMP: "Q_BAD_DATE",
}


@dataclass(frozen=True)
class Field:
    """A source column, its logical type and an optional output name."""

    source: str
    kind: FieldKind
    renamed: str | None = None

    @property
    def name(self) -> str:
        return self.renamed or self.source

    @property
    def text(self) -> Column:
        """The trimmed source value, or null if blank."""
        return col(f"text__{self.source}")

    @property
    def parsed(self) -> Column:
        """The parsed value, before placeholders are replaced with null."""
        return col(f"parsed__{self.source}")

    @property
    def is_bad(self) -> Column:
        """Whether a non-blank source value failed to parse."""
        return self.text.isNotNull() & self.parsed.isNull()


def raw(source: str) -> Column:
    """Reference the original source column in a parsed DataFrame."""
    return col(RAW_PREFIX + source)


def restore_source_columns(sources: Sequence[str]) -> list[Column]:
    """Return the raw columns of a parsed DataFrame, aliased to their original names."""
    return [raw(source).alias(source) for source in sources]


class FieldParser:
    """Parsing expressions and validation rules for a set of fields, given their source data types."""

    def __init__(self, fields: Sequence[Field], delivered: Sequence[str]):
        self.errors: list[Rule] = []
        self.warnings: list[Rule] = []
        self._texts: dict[str, Column] = {}
        self._parsed: dict[str, Column] = {}
        self._values: dict[str, Column] = {}
        for field, source_type in zip(fields, delivered):
            self._values[field.name] = self._typed(field, source_type)

    @classmethod
    def of(cls, df: DataFrame, fields: Sequence[Field]) -> FieldParser:
        source_types = dict(df.dtypes)
        return _typing(
            tuple(fields), tuple(source_types[field.source] for field in fields)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add one typed column per field. The original columns stay available through ``raw``.

        Cleaning, parsing and final conversion are separate projections, so each runs once per value
        regardless of how many rules reference it.
        """
        raw_df = df.toDF(*(RAW_PREFIX + name for name in df.columns))
        return (
            raw_df.withColumns(self._texts)
            .withColumns(self._parsed)
            .withColumns(self._values)
        )

    def _typed(self, field: Field, source_type: str) -> Column:
        raw_col = raw(field.source)
        if source_type in NATIVE_TYPES.get(field.kind, ()):
            return (
                nan_to_null(raw_col.cast("double"))
                if field.kind is FieldKind.NUMBER
                else raw_col
            )
        text = clean_text(
            raw_col if source_type == "string" else raw_col.cast("string")
        )
        return text if field.kind is FieldKind.TEXT else self._parse(field, text)

    def _parse(self, field: Field, text: Column) -> Column:
        self._texts[f"text__{field.source}"] = text
        self._parsed[f"parsed__{field.source}"] = PARSERS[field.kind](field.text)
        parsed = field.parsed
        if field.kind is FieldKind.BOOLEAN:
            self.warnings.append(Rule(f"W_BAD_BOOLEAN:{field.source}", field.is_bad))
        else:
            self.errors.append(
                Rule(f"{ERROR_CODES[field.kind]}:{field.source}", field.is_bad)
            )
        if field.kind not in TEMPORAL_KINDS:
            return parsed
        self.warnings += [
            Rule(
                f"W_DATE_FORMAT_ALT:{field.source}",
                parsing.is_month_first(field.text, parsed),
            ),
            Rule(f"W_PLACEHOLDER_DATE:{field.source}", parsing.is_placeholder(parsed)),
        ]
        timestamp = parsing.sentinel_date_to_null(parsed)
        return timestamp.cast("date") if field.kind is FieldKind.DATE else timestamp


@built_once
def _typing(fields: tuple[Field, ...], delivered: tuple[str, ...]) -> FieldParser:
    return FieldParser(fields, delivered)


def with_parsed_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the given fields without evaluating their validation rules."""
    return FieldParser.of(df, fields).apply(df)


def parsing_outcomes(
    df: DataFrame, fields: Sequence[Field], *id_cols: str
) -> DataFrame:
    """Unpivot the fields and return one parse result per value. The fields must parse to a common type.

    The result has ``id_cols``, ``column_name``, ``raw_text``, the cleaned ``text``, ``parsed`` and ``is_bad``.
    """
    long_df = df.unpivot(
        list(id_cols), [field.source for field in fields], "column_name", "raw_text"
    )
    sources_by_parser: dict[Callable[[Column], Column], list[str]] = {}
    for field in fields:
        sources_by_parser.setdefault(PARSERS[field.kind], []).append(field.source)
    name, text = col("column_name"), col("text")
    parsed = coalesce(
        *(
            when(name.isin(sources), parse(text))
            for parse, sources in sources_by_parser.items()
        )
    )
    is_bad = text.isNotNull() & col("parsed").isNull()
    return (
        long_df.withColumn("text", clean_text("raw_text"))
        .withColumn("parsed", parsed)
        .withColumn("is_bad", is_bad)
    )
