"""Parse lines, fields and numbers from delimited text whose header varies between files."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Validate the format first: Spark's casts also accept padding, 'Infinity', '1d' and hexadecimal.
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER = r"\A[+-]?[0-9]++\z"

# Matches a field and its trailing comma. An unclosed quote extends to the end of the line.
_CSV_CELL = r'\G((?:[^,"]++|"[^"]*+"?)*+)(?:,|(?<!\G)\z)'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark, if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_nonempty_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line on a punctuation delimiter, without quote handling or trimming."""
    return split(line, "\\" + delimiter)


def parse_csv_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes and unquote the fields per RFC 4180."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_CELL))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split_fields(line, ",")
    )


def parse_header(lines: Column, delimiter: str) -> Column:
    """Return the fields of the first line, or an empty array if there are no lines."""
    return coalesce(
        split_fields(get(lines, 0), delimiter), array().cast("array<string>")
    )


def skip_header(lines: Column) -> Column:
    """Return all lines after the header."""
    return F.slice(lines, 2, size(lines))


def parse_double(field: Column) -> Column:
    """Parse a decimal number (optional sign, fraction, exponent) as a double; null if invalid."""
    return when(field.rlike(_DECIMAL), field.try_cast("double"))


def parse_finite_double(field: Column) -> Column:
    """Parse like :func:`parse_double`, but also return null if the value overflows a double."""
    return when(F.abs(parse_double(field)) < math.inf, field.try_cast("double"))


def parse_integer(field: Column, data_type: str = "int") -> Column:
    """Parse digits with an optional sign as ``data_type``; null if invalid or out of range."""
    return when(field.rlike(_INTEGER), field.try_cast(data_type))
