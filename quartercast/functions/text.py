"""Strict CSV parsing for files whose layouts vary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]+)?\z"


def split_lines(text: Column | str) -> Column:
    """Split text into lines, dropping the LF or CRLF endings."""
    return split(text, r"\r?\n")


def count_leading_empty_lines(text: Column | str) -> Column:
    """Count the empty lines at the start of the text."""
    return regexp_count(regexp_extract(text, r"\A(?:\r?\n)*+", 0), lit("\n"))


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, optionally followed by `00:00:00`. Return null for anything else."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal, rounding to cents to remove floating-point noise. Return null for anything else."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(38,2)"))
