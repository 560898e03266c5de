"""The sales monitoring record as it stood after each day's loads, and a plain forecast to beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .quality import utc_day


def monitor_history(cleaned: DataFrame) -> DataFrame:
    """One row per UTC load day, describing all rows of ``cleaned`` loaded up to its end.

    Rows are first added up by load day; only those sums, one row a day, go through the running
    window. A store or item counts from the day of its first row.
    """
    rows = cleaned.withColumn("load_date", utc_day(F.col("loaded_at")))
    sales = F.col("sales").cast("decimal(19,0)")
    days = rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(sales).alias("s1"),
        F.sum(F.col("sales").cast("double") * F.col("sales")).alias("s2"),
        F.min("sales").alias("low"),
        F.max("sales").alias("high"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    for name in ("store", "item"):
        new = rows.groupBy(name).agg(F.min("load_date").alias("load_date"))
        days = days.join(new.groupBy("load_date").agg(F.count(F.lit(1)).alias(name)), "load_date", "left")
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    n, s1, s2 = (F.sum(c).over(so_far).cast("double") for c in ("n", "s1", "s2"))
    return days.select(
        "load_date",
        n.cast("long").alias("row_count"),
        (s1 / n).alias("sales_mean"),
        F.when(n > 1, F.sqrt(F.greatest(s2 - s1 * s1 / n, F.lit(0.0)) / (n - 1))).alias("sales_std"),
        F.min("low").over(so_far).cast("long").alias("sales_min"),
        F.max("high").over(so_far).cast("long").alias("sales_max"),
        F.min("first").over(so_far).alias("date_min"),
        F.max("last").over(so_far).alias("date_max"),
        F.coalesce(F.sum("store").over(so_far), F.lit(0)).alias("store_count"),
        F.coalesce(F.sum("item").over(so_far), F.lit(0)).alias("item_count"),
    )


def forecast_baseline(current: DataFrame) -> DataFrame:
    """Per store, how far the mean of all earlier days of an item misses its sales.

    ``current`` has one figure per date, store and item. Returns are left out before averaging, and an
    item's first day has no forecast.
    """
    before = Window.partitionBy("store", "item").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    judged = current.where("sales >= 0").withColumn("forecast", F.avg("sales").over(before)).where("forecast IS NOT NULL")
    return judged.groupBy("store").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("sales").alias("sales_mean"),
        F.avg(F.abs(F.col("sales") - F.col("forecast"))).alias("mae"),
    )
