"""Training rows for a demand model: what sold, and what was known of the past when that day began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import with_calendar
from .quality import all_present, load_then_figure, utc_day

RECENT_DAYS = 28
SERIES = ("store", "item")
# Feed rows in one task, on average; each becomes up to five changes, which are sorted in memory.
ROWS_PER_TASK = 250_000


def training_rows(feed: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """One row per current figure of zero or more, with calendar features and the sales history known by then.

    ``past_days`` and ``past_mean`` cover the earlier dates of the same store and item, ``recent_days`` and
    ``recent_mean`` those at most ``recent_days`` back. Each date counts once, with the figure that the loads before
    the row's date (UTC) gave it; returns (figures below zero) are left out. Later loads and corrections therefore
    never leak into a row. Incomplete rows, and rows without a load time, are ignored.

    A date's figure holds from the day after its load until the next load replaces it. Both ends become changes to
    running totals, so the history of a series is one running sum over its days, not a join of each day with all
    days before it.

    Rows are dealt out once, by series, to as many tasks as the feed needs, so that a task's memory does not grow
    with the feed.
    """
    rows = feed.where(all_present() & F.col("loaded_at").isNotNull()).select("date", *SERIES, "sales", "loaded_at")
    tasks = -(-rows.count() // ROWS_PER_TASK) or 1
    loads = (
        rows.repartition(max(tasks, feed.sparkSession.sparkContext.defaultParallelism), *SERIES)
        .groupBy("date", *SERIES, utc_day(F.col("loaded_at")).alias("loaded"))
        .agg(F.max_by("sales", load_then_figure()).alias("sales"))
        .withColumn("known", F.date_add(F.greatest("loaded", "date"), 1))
        .withColumn("replaced", F.lead("known").over(Window.partitionBy("date", *SERIES).orderBy("loaded")))
    )

    def change(day, past=0, recent=0, current=None):
        figure = F.col("sales").cast("long")
        return F.struct(
            day.alias("day"),
            (F.lit(None) if current is None else current).cast("int").alias("current"),
            F.lit(past).alias("past_n"),
            (past * figure).alias("past_sum"),
            F.lit(recent).alias("recent_n"),
            (recent * figure).alias("recent_sum"),
        )

    old = F.date_add("date", recent_days + 1)
    changes = F.array(
        F.when(F.col("replaced").isNull(), change(F.col("date"), current=F.col("sales"))),
        change(F.col("known"), past=1),
        F.when(F.col("replaced").isNotNull(), change(F.col("replaced"), past=-1)),
        F.when(F.col("known") < old, change(F.col("known"), recent=1)),
        F.when(F.col("known") < old, change(F.least("replaced", old), recent=-1)),
    )
    totals = ("past_n", "past_sum", "recent_n", "recent_sum")
    days = (
        loads.where("sales >= 0")
        .select(*SERIES, F.explode(F.array_compact(changes)).alias("c"))
        .groupBy(*SERIES, "c.day")
        .agg(F.max("c.current").alias("sales"), *[F.sum(f"c.{t}").alias(t) for t in totals])
    )
    so_far = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    known = days.select("day", *SERIES, "sales", *[F.sum(t).over(so_far).alias(t) for t in totals]).where("sales IS NOT NULL")
    return with_calendar(known.withColumnRenamed("day", "date")).select(
        "date",
        *SERIES,
        "sales",
        "day_of_week",
        "month",
        F.col("past_n").alias("past_days"),
        F.try_divide("past_sum", "past_n").alias("past_mean"),
        F.col("recent_n").alias("recent_days"),
        F.try_divide("recent_sum", "recent_n").alias("recent_mean"),
    )
