"""Parsing of CSV text fields into typed values, as native Spark expressions.

The rules follow a plain CSV reading: blanks around a field and one pair of enclosing double
quotes are removed, an empty field is missing, and a value that does not fit its type is NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, optionally signed.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# A decimal number with optional fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Dates as the production batch accepts them: four-digit year, two-digit month and day.
STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Dates as the monitored load accepts them: one- or two-digit month and day.
LENIENT_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def clean_field(field: Column) -> Column:
    """Trim blanks, remove one pair of enclosing double quotes and trim again; empty is NULL."""
    unquoted = F.regexp_replace(F.trim(field), r'^"(.*)"$', "$1")
    text = F.trim(unquoted)
    return F.when(text != "", text)


def int32(text: Column) -> Column:
    """A whole number within 32 bits, else NULL."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def decimal(text: Column) -> Column:
    """Any decimal number as a DOUBLE, else NULL."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def strict_date(text: Column) -> Column:
    """A YYYY-MM-DD text that names a real calendar day, else NULL."""
    return F.when(text.rlike(STRICT_DATE), text.try_cast("date"))


def lenient_date(text: Column) -> Column:
    """A year-month-day text with one- or two-digit month and day on the calendar, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(LENIENT_DATE), t.try_cast("date"))


def split_fields(line: Column) -> Column:
    """The comma-separated fields of a line, its trailing carriage return removed; empty kept."""
    return F.split(strip_line_end(line), ",", -1)


def field(fields: Column, position: Column | int) -> Column:
    """The cleaned field at 1-based ``position``; NULL when absent, empty or position < 1."""
    pos = position if isinstance(position, Column) else F.lit(position)
    return F.when(pos >= 1, clean_field(F.try_element_at(fields, pos)))


def header_names(header: Column) -> Column:
    """The names of a header line: trailing carriage return removed, trimmed, lower case."""
    return F.transform(split_fields(header), lambda n: F.lower(F.trim(n)))
