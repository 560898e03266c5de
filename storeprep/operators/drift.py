"""Drift checks: a new monitoring record compared with earlier ones.

Sales: one record per load day (the rows loaded that day after cleaning) holds row_count,
sales_mean and sales_std. Each day is compared with the mean and spread of the same figure
over the preceding ``history`` load days; a z-score beyond ``threshold`` flags drift.

Frame labels: one record per camera folder holds label_count and label_mean, compared with
the mean and spread of all other folders.

The records are small (one row per day or folder) and computed by grouped aggregates of the
raw tables; only those records go through the comparison windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import complete_and_non_negative
from .quality import utc_day

# Load days of history a sales record is compared with.
HISTORY_DAYS = 28
# Absolute z-score from which a figure counts as drifted.
THRESHOLD = 3.0
# Earlier records (days, or other folders) needed before a figure can be judged.
MIN_HISTORY = 7

RESULT_COLUMNS = ("subject", "key", "metric", "value", "baseline_mean", "baseline_std", "z_score", "drift")


def daily_sales_records(feed: DataFrame) -> DataFrame:
    """One record per load day (UTC) of the cleaned rows loaded that day."""
    kept = feed.where(complete_and_non_negative())
    return kept.groupBy(utc_day(F.col("loaded_at")).alias("load_day")).agg(
        F.count(F.lit(1)).cast("double").alias("row_count"),
        F.avg("sales").alias("sales_mean"),
        F.stddev_samp("sales").alias("sales_std"),
    )


def _long(records: DataFrame, key: str, metrics: tuple[str, ...]) -> DataFrame:
    pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
    return records.select(key, F.expr(f"stack({len(metrics)}, {pairs}) AS (metric, value)"))


def _flag(scored: DataFrame, threshold: float) -> DataFrame:
    """z-score against the baseline; with no spread at all, any change from the baseline drifts."""
    spread, diff = F.col("baseline_std"), F.col("value") - F.col("baseline_mean")
    z = F.when(spread > 0, diff / spread)
    judged = F.col("history") >= MIN_HISTORY
    drifted = F.when(spread > 0, F.abs(diff / spread) > threshold).otherwise(diff != 0)
    return scored.withColumn("z_score", z).withColumn(
        "drift", F.coalesce(judged & drifted, F.lit(False))
    )


def sales_drift(feed: DataFrame, history: int = HISTORY_DAYS, threshold: float = THRESHOLD) -> DataFrame:
    records = _long(daily_sales_records(feed), "load_day", ("row_count", "sales_mean", "sales_std"))
    before = Window.partitionBy("metric").orderBy("load_day").rowsBetween(-history, -1)
    scored = records.select(
        "*",
        F.avg("value").over(before).alias("baseline_mean"),
        F.stddev_samp("value").over(before).alias("baseline_std"),
        F.count("value").over(before).alias("history"),
    )
    return _flag(scored, threshold).select(
        F.lit("sales").alias("subject"), F.col("load_day").cast("string").alias("key"), *RESULT_COLUMNS[2:]
    )


def label_drift(labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    per_folder = labels.groupBy("folder").agg(
        F.count(F.lit(1)).cast("double").alias("label_count"),
        F.avg(F.col("count").cast("double")).alias("label_mean"),
    )
    records = _long(per_folder, "folder", ("label_count", "label_mean"))
    # Mean and spread of the other folders, from sums so each folder leaves itself out.
    totals = records.groupBy("metric").agg(
        F.count("value").alias("_n"), F.sum("value").alias("_s1"), F.sum(F.col("value") * F.col("value")).alias("_s2")
    )
    records = records.join(F.broadcast(totals), "metric")  # one row per metric
    own = F.coalesce("value", F.lit(0.0))
    n = F.col("_n") - F.when(F.col("value").isNotNull(), 1).otherwise(0)
    s1, s2 = F.col("_s1") - own, F.col("_s2") - own * own
    mean = s1 / n
    var = (s2 - n * mean * mean) / (n - 1)
    scored = records.select(
        "*",
        F.when(n > 0, mean).alias("baseline_mean"),
        F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("baseline_std"),
        n.alias("history"),
    )
    return _flag(scored, threshold).select(
        F.lit("labels").alias("subject"), F.col("folder").alias("key"), *RESULT_COLUMNS[2:]
    )


def drift_check(feed: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every sales day record and every folder label record with its baseline and drift flag."""
    return sales_drift(feed, threshold=threshold).unionByName(label_drift(labels, threshold=threshold))
