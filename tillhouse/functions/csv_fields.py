"""Strict CSV record parsing.

``from_csv`` tolerates malformed quoting, and casts accept padding and nonstandard dates. Loads must report
why a record is invalid, so records and fields are validated against regular expressions first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType

from tillhouse.schemas import TIMESTAMP_NTZ, PRICE, STRING, LONG

# One RFC 4180 field. Possessive quantifiers keep matching linear on very long text.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",\r\n]*+)'
# Carriage returns do not affect record boundaries.
_LENIENT_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",\n]*+)'
_LENIENT_RECORD_PATTERN = rf"{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+"

# The format a field must match to be cast to each type.
_TYPE_PATTERNS = {
    LONG: r"[+-]?[0-9]+",
    PRICE: r"[+-]?[0-9]{1,16}(\.[0-9]{1,2})?",
    TIMESTAMP_NTZ: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?",
}


def split_file(content: Column) -> Column:
    """Split file content into records at unquoted line feeds. A line with malformed quoting becomes its own record."""
    return regexp_extract_all(
        content, lit(rf"(?!\z)({_LENIENT_RECORD_PATTERN}|[^\n]*+)(?:\n|\z)"), 1
    )


def is_complete_record(line: Column) -> Column:
    """Check whether a line has valid quoting with no unclosed quote."""
    return line.rlike(rf"\A{_LENIENT_RECORD_PATTERN}\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line has valid quoting except for an unclosed quote in its last field."""
    return line.rlike(rf'\A(?:{_LENIENT_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z')


def split_record(record: Column) -> Column:
    """Split a record into unquoted field values; return null if the quoting is malformed."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    has_valid_quoting = record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(is_plain, split(record, ",")).when(
        has_valid_quoting, transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``; return null if it is empty, malformed, out of range or an invalid date."""
    if data_type == STRING:
        return when(text != "", text)
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def normalize_format(text: Column, data_type: DataType) -> Column:
    """Normalize spreadsheet formatting: padding, ``3.0`` for 3, a ``T`` separator, or ``dd/MM/yyyy HH:mm``."""
    if data_type == LONG:
        return regexp_replace(trim(text), r"\.0+\z", "")
    if data_type == TIMESTAMP_NTZ:
        day_first_pattern = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
        return regexp_replace(
            translate(trim(text), "T", " "), day_first_pattern, "$3-$2-$1 $4:00"
        )
    return trim(text) if data_type == PRICE else text
