"""Strict CSV field parsing and number formatting. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^-?\d{1,30}+(?:\.\d++)?+\z"
_ANY_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_FIELD_AFTER_COMMA = r',( *+"(?:[^"]++|"")*+" *+(?=,|\z)|[^,]*+)'


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing double quotes and spaces. Quoted commas are preserved.

    Most lines have neither quotes nor padding, and for those a plain split is several times faster.
    """
    delimited = F.concat(F.lit(","), line, F.lit(","))
    is_plain = ~(
        line.contains('"') | delimited.contains(", ") | delimited.contains(" ,")
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(is_plain, F.split(line, ",")).otherwise(
        F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    field = F.trim(field)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), F.trim(unquoted)).otherwise(field)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and ``0x1p3``."""
    number = text.cast("double")
    return F.when(
        text.rlike(_PLAIN_DECIMAL)
        | text.rlike(_ANY_DECIMAL) & (F.abs(number) < float("inf")),
        number,
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_DATE + r"\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp without time zone in ``yyyy-MM-dd HH:mm:ss`` format."""
    return F.when(
        text.rlike(_DATE + r" \d\d:\d\d:\d\d\z"), text.try_cast("timestamp_ntz")
    )


def format_decimal(value: Column, decimals: int) -> Column:
    """Format ``value`` to exactly ``decimals`` places with no thousands separator, rounding half to even."""
    return F.call_function("format_number", value, F.lit("0." + "0" * decimals))
