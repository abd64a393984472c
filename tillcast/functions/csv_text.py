"""Column expressions for CSV parsing: RFC 4180 fields, null markers and type inference."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from tillcast.functions.dates import parse_date

# Strings that represent a missing value in exported files.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def has_valid_quoting(line: Column) -> Column:
    """Return whether every quote opens a field, closes one or is escaped by doubling inside one."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting(line), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape doubled quotes."""
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def missing_to_null(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


@dataclass(frozen=True)
class TextType:
    """A data type that text can be parsed as. ``parse`` returns null for invalid input."""

    name: str
    parse: Callable[[Column], Column]
    includes: tuple["TextType", ...] = ()
    cast_to: str | None = None

    def convert(self, text: Column) -> Column:
        """Convert already validated text, skipping the format check if ``cast_to`` is set."""
        return text.try_cast(self.cast_to) if self.cast_to else self.parse(text)


def _make_regex_type(
    name: str, pattern: str, data_type: str, *includes: TextType
) -> TextType:
    def parse(text: Column) -> Column:
        return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))

    return TextType(name, parse, includes, data_type)


TEXT = TextType("text", lambda text: text)
INTEGER = _make_regex_type("integer", r"-?\d{1,18}", "bigint")
FLOAT = _make_regex_type("float", r"-?\d{1,18}(?:\.\d+)?", "double", INTEGER)
SCIENTIFIC = _make_regex_type(
    "scientific",
    r"[-+]?(?:\d{1,18}(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?",
    "double",
    INTEGER,
)
BOOLEAN = _make_regex_type("boolean", "(?i:true|false)", "boolean")
DATE = TextType("date", parse_date)
TIMESTAMP = _make_regex_type(
    "timestamp", r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?", "timestamp_ntz"
)


def type_bit(text: Column, types: Sequence[TextType]) -> Column:
    """Return the bit flag of the first of ``types`` that parses the text.

    Unmatched text maps to ``1 << len(types)`` and null to 0. Aggregate the flags with ``bit_or``
    to get the bitmask that ``common_type`` uses to infer the column's type.
    """
    bit = when(text.isNull(), 0)
    for position, text_type in enumerate(types):
        bit = bit.when(text_type.parse(text).isNotNull(), 1 << position)
    return bit.otherwise(1 << len(types))


def common_type(type_mask: Column, types: Sequence[TextType]) -> Column:
    """Return the name of the first type covering ``type_mask``, or ``empty`` if the mask is 0."""
    type_name = when(type_mask == 0, "empty")
    for text_type in types:
        compatible = (text_type, *text_type.includes)
        allowed_mask = sum(
            1 << i for i, candidate in enumerate(types) if candidate in compatible
        )
        type_name = type_name.when(
            type_mask.bitwiseOR(allowed_mask) == allowed_mask, text_type.name
        )
    return type_name.otherwise(TEXT.name)
