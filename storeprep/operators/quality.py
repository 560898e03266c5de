"""Data-quality operators over the parsed sales feed: repeats, corrections, lateness, files.

Each is a single grouped aggregate. Spark combines rows on the map side before the shuffle, so
a store or file that holds a large share of the rows adds no hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_small

SALES_VALUES = ("date", "store", "item", "sales")


def all_present(columns: Sequence[str] = SALES_VALUES) -> Column:
    """True when none of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def exact_repeats(df: DataFrame) -> DataFrame:
    """Distinct rows, compared over every column with NULL equal to NULL, that occur twice or more.

    ``copies`` is how often each occurs.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def load_then_figure(descending_figure: bool = False) -> Column:
    """One number ordering rows by load time, then by figure (or by figure reversed).

    The load time in microseconds is shifted past the 32 bits of the figure; as a decimal
    that fits easily in 38 digits. A number, unlike a struct, lets ``min_by`` and ``max_by``
    run in a hash aggregate.
    """
    def dec(c: Column) -> Column:
        return c.cast("decimal(38,0)")

    sales = dec(F.col("sales"))
    offset = dec(F.lit(2**31 - 1)) - sales if descending_figure else sales + dec(F.lit(2**31))
    return dec(F.unix_micros("loaded_at")) * dec(F.lit(2**32)) + offset


def key_conflicts(df: DataFrame) -> DataFrame:
    """Day, store and item keys reported with two or more distinct sales figures.

    ``figures`` counts distinct figures, ``loads`` distinct load times, ``first_sales`` is the
    figure of the earliest load and ``last_sales`` of the latest; the larger figure wins ties.
    """
    return (
        df.where(all_present())
        .groupBy("date", "store", "item")
        .agg(
            F.count_distinct("sales").alias("figures"),
            F.count_distinct("loaded_at").alias("loads"),
            F.min_by("sales", load_then_figure(descending_figure=True)).alias("first_sales"),
            F.max_by("sales", load_then_figure()).alias("last_sales"),
        )
        .where(F.col("figures") >= 2)
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def load_lag(df: DataFrame, by: str = "store") -> DataFrame:
    """Days from sales date to the UTC load day, per ``by``: rows, mean, maximum, rows late > 1."""
    lag = F.datediff(utc_day(F.col("loaded_at")), F.col("date"))
    return (
        df.where(F.col("date").isNotNull() & F.col(by).isNotNull())
        .withColumn("lag", lag)
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("lag").cast("double").alias("lag_mean"),
            F.max("lag").cast("int").alias("lag_max"),
            F.count_if(F.col("lag") > 1).alias("late_rows"),
        )
    )


def file_quality(df: DataFrame) -> DataFrame:
    """Per loaded file: rows, incomplete rows, negative and kept complete rows, load times."""
    complete = all_present()
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~complete).alias("incomplete"),
        F.count_if(complete & (F.col("sales") < 0)).alias("negative"),
        F.count_if(complete & (F.col("sales") >= 0)).alias("kept"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def daily_totals(df: DataFrame) -> DataFrame:
    """Per store and date: summed sales, rows and distinct items."""
    return df.groupBy("store", "date").agg(
        F.sum("sales").cast("long").alias("total_sales"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("item").alias("items"),
    )


def weekday_profile(df: DataFrame) -> DataFrame:
    """Per store and weekday (1 = Sunday): rows and mean sales."""
    return df.groupBy("store", "day_of_week").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("sales").cast("double").alias("sales_mean")
    )


def monthly_stats(df: DataFrame) -> DataFrame:
    """Per year and month of date: rows, total, mean and sample spread of sales, distinct keys."""
    return (
        df.withColumns({"year": F.year("date").cast("int"), "month": F.month("date").cast("int")})
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("sales").cast("long").alias("total_sales"),
            F.avg("sales").cast("double").alias("sales_mean"),
            F.stddev_samp("sales").cast("double").alias("sales_std"),
            F.count_distinct("store").alias("store_count"),
            F.count_distinct("item").alias("item_count"),
        )
    )


def top_items(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest total sales per store; ties go to the smaller item.

    Totals are aggregated first, so the ranking window sees one row per store and item.
    """
    totals = df.groupBy("store", "item").agg(F.sum("sales").cast("long").alias("total_sales"))
    w = Window.partitionBy("store").orderBy(F.col("total_sales").desc(), F.col("item").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("store", "rank", "item", "total_sales")
    )


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] = ("store", "item"), rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimates of distinct values per column, relative standard deviation ``rsd``."""
    return df.agg(
        *[F.approx_count_distinct(c, rsd).cast("long").alias(f"{c}_count") for c in columns]
    )


def approx_quantiles(
    df: DataFrame, by: str = "store", column: str = "sales", accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of ``column`` per ``by`` (rank error 1/accuracy)."""
    q = F.percentile_approx(column, [0.5, 0.9], accuracy)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(by)
        .agg(q.alias("q"))
        .select(by, F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def missing_days(df: DataFrame, by: str = "store") -> DataFrame:
    """Per ``by``: first and last sales day reported, days with rows, and days missing between.

    A day counts as reported when any row with that sales date arrived, complete or not, so a
    gap means no file covered that day: a store whose feed broke or a file that never came.
    """
    dated = df.where(F.col("date").isNotNull() & F.col(by).isNotNull())
    spans = dated.groupBy(by).agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_distinct("date").alias("days_reported"),
    )
    return spans.select(
        by,
        "first_day",
        "last_day",
        F.col("days_reported").cast("long"),
        (F.datediff("last_day", "first_day") + 1 - F.col("days_reported")).cast("long").alias("missing_days"),
    )


def suspect_figures(df: DataFrame, factor: int = 10) -> DataFrame:
    """Rows of ``df`` whose sales are more than ``factor`` times what their item usually sells.

    ``usual`` is the smallest figure that at least half of the item's rows do not exceed; where it is 0, figures above
    ``factor`` itself are suspect. Rows are counted by item and figure first, so an item that holds much of the table
    is as many rows as it has different figures when they are sorted. ``factor`` must be 1 or more.
    """
    if factor < 1:
        raise ValueError("factor must be 1 or more")
    figures = df.groupBy("item", "sales").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("item")
    up_to = whole.orderBy("sales").rowsBetween(Window.unboundedPreceding, 0)
    half = figures.select("item", "sales", (2 * F.sum("n").over(up_to) >= F.sum("n").over(whole)).alias("half"))
    usual = half.where("half").groupBy("item").agg(F.min("sales").alias("usual"))
    limit = F.lit(factor) * F.greatest(F.col("usual").cast("long"), F.lit(1))
    return join_small(df, usual, "item").where(F.col("sales") > limit)
