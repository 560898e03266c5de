"""Row cleaning and calendar features for sales tables.

All of these are native Spark expressions, so they stay inside whole-stage code generation and
their filters reach the scan where the source allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .parsing import lenient_date


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which any column of ``subset`` (default: every column) is NULL or NaN."""
    return df.na.drop("any", subset=list(subset) if subset else None)


def keep_non_negative(df: DataFrame, column: str = "sales") -> DataFrame:
    """Keep rows whose ``column`` is zero or more; NULL figures are dropped."""
    return df.where(F.col(column) >= 0)


def complete_and_non_negative(
    columns: Sequence[str] = ("date", "store", "item", "sales"), measure: str = "sales"
) -> Column:
    """Predicate of the production batch: all ``columns`` present and ``measure`` >= 0."""
    cond = F.col(measure) >= 0
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def with_calendar(df: DataFrame, column: str = "date") -> DataFrame:
    """Add ``day_of_week`` (1 = Sunday to 7 = Saturday) and ``month`` (1 to 12) of ``column``."""
    return df.withColumns(
        {
            "day_of_week": F.dayofweek(column).cast("int"),
            "month": F.month(column).cast("int"),
        }
    )


def coerce_date(df: DataFrame, column: str = "date", strict: bool = False) -> DataFrame:
    """Replace the text in ``column`` with a date.

    Text that reads as year-month-day (four-digit year, one- or two-digit month and day) on the
    calendar becomes a date; anything else becomes NULL. With ``strict`` the job fails instead,
    naming the first bad value it meets.
    """
    parsed = lenient_date(F.col(column))
    if strict:
        parsed = F.when(
            F.col(column).isNull() | parsed.isNotNull(), parsed
        ).otherwise(
            F.raise_error(F.concat(F.lit("not a calendar date: "), F.col(column)))
        ).cast("date")
    return df.withColumn(column, parsed)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, with ``condition`` evaluated once per row.

    A plain ``where`` on columns that ``df`` computes, such as fields parsed from text, is moved
    below that computation by the optimizer and parses every field again inside the filter.
    A generator is not moved, so the keep is written as exploding a one-element array (or no
    array at all). Use a plain ``where`` for conditions on stored columns, which should reach
    the scan.
    """
    return df.withColumn("_keep", F.explode(F.when(condition, F.array(F.lit(True))))).drop("_keep")
