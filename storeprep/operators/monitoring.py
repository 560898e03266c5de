"""Monitoring aggregates over sales and label tables.

Every aggregate is built as a column expression so that a job can put several of them into
one ``agg`` and scan its input once. All of them are algebraic or distinct counts, which Spark
runs as a partial aggregate before the shuffle, so a large store or folder does not pile up in
one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_timestamp(at: _dt.datetime | None = None) -> Column:
    """Local run time as ISO-8601 text without zone; ``at`` fixes the clock."""
    if at is not None:
        return F.lit(at.strftime("%Y-%m-%dT%H:%M:%S.%f"))
    return F.date_format(F.localtimestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def distinct_count(column: str, null_as_value: bool = True) -> Column:
    """Exact number of distinct values; with ``null_as_value`` NULL counts as one more value."""
    if null_as_value:
        return F.count_distinct(F.struct(F.col(column).alias("v")))
    return F.count_distinct(F.col(column))


def summary_columns(column: str = "sales", truncate_extremes: bool = True) -> list[Column]:
    """Row count, mean, sample standard deviation, minimum and maximum of ``column``."""
    c = F.col(column)
    lo, hi = F.min(c), F.max(c)
    if truncate_extremes:
        lo, hi = lo.cast("long"), hi.cast("long")
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.avg(c).cast("double").alias(f"{column}_mean"),
        F.stddev_samp(c).cast("double").alias(f"{column}_std"),
        lo.alias(f"{column}_min"),
        hi.alias(f"{column}_max"),
    ]


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``column_count`` of ``df``."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_count`` and the table's ``row_count``.

    All columns are counted in a single aggregate and then unpivoted, so the table is read once.
    """
    cols = list(columns or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(cols))
    return wide.select(
        F.expr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)"),
        F.col("__rows").alias("row_count"),
    ).select("column_name", F.col("null_count").cast("long"), F.col("row_count").cast("long"))


def negative_count(df: DataFrame, column: str = "sales") -> DataFrame:
    """One row: ``negative_count``, the rows whose ``column`` is below zero."""
    return df.agg(F.count_if(F.col(column) < 0).cast("long").alias("negative_count"))


def measure_summary(df: DataFrame, column: str = "sales") -> DataFrame:
    """One row: row count, mean, sample standard deviation, minimum and maximum."""
    return df.agg(*summary_columns(column))


def date_range(df: DataFrame, column: str = "date") -> DataFrame:
    """One row: earliest and latest ``column``."""
    return df.agg(F.min(column).alias(f"{column}_min"), F.max(column).alias(f"{column}_max"))


def distinct_counts(
    df: DataFrame, columns: Sequence[str] = ("store", "item"), null_as_value: bool = True
) -> DataFrame:
    """One row: ``<column>_count`` distinct values of each column, in one aggregate."""
    return df.agg(*[distinct_count(c, null_as_value).alias(f"{c}_count") for c in columns])


def monitoring_record(
    df: DataFrame,
    measure: str = "sales",
    date_column: str = "date",
    keys: Sequence[str] = ("store", "item"),
    at: _dt.datetime | None = None,
) -> DataFrame:
    """The nine-field monitoring record of a sales table, computed in one aggregate.

    Fields: timestamp, row_count, <measure>_mean, <measure>_std (sample; NULL below two rows),
    <measure>_min and <measure>_max truncated toward zero, date_range as two YYYY-MM-DD strings,
    and distinct counts of ``keys`` with NULL counting as one value. With no rows the counts
    are 0 and the other fields NULL.
    """
    d = F.col(date_column)
    agg = df.agg(
        *summary_columns(measure),
        F.min(d).alias("__dmin"),
        F.max(d).alias("__dmax"),
        *[distinct_count(k).alias(f"{k}_count") for k in keys],
    )
    return agg.select(
        run_timestamp(at).alias("timestamp"),
        "row_count",
        f"{measure}_mean",
        f"{measure}_std",
        f"{measure}_min",
        f"{measure}_max",
        F.when(
            F.col("row_count") > 0,
            F.array(F.date_format("__dmin", "yyyy-MM-dd"), F.date_format("__dmax", "yyyy-MM-dd")),
        ).alias("date_range"),
        *[F.col(f"{k}_count").cast("long") for k in keys],
    )


def grouped_stats(df: DataFrame, keys: Sequence[str], measure: str = "sales") -> DataFrame:
    """Monitoring figures per group: counts, mean, spread, extremes, date range, distinct items."""
    return df.groupBy(*keys).agg(
        *summary_columns(measure),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        F.count_distinct("item").cast("long").alias("item_count"),
    )


def label_summary(labels: DataFrame, keys: Sequence[str] = ("folder",), column: str = "label") -> DataFrame:
    """Mean, minimum and maximum of non-NULL labels per group, each 0 when there are none."""
    c = F.col(column)
    return labels.groupBy(*keys).agg(
        F.coalesce(F.avg(c), F.lit(0.0)).cast("double").alias("label_mean"),
        F.coalesce(F.min(c), F.lit(0.0)).cast("double").alias("label_min"),
        F.coalesce(F.max(c), F.lit(0.0)).cast("double").alias("label_max"),
    )
