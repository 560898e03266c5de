"""Jobs over the parsed sales feed (``sales_feed``).

Each ``*_job(spark, tables_dir)`` reads the raw tables under ``tables_dir`` and returns the
result DataFrame. Jobs that must write a table write it under the session's checkpoint folder
and return the table read back from the files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import (
    complete_and_non_negative,
    drop_incomplete,
    keep_non_negative,
    with_calendar,
)
from ..operators import history, monitoring, quality, training_set, upsert
from ..session import work_path
from ..sinks import save_record, write_table
from ..sources import read_table

FEED_COLUMNS = ("date", "store", "item", "sales", "source_file", "loaded_at")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_feed").select(*FEED_COLUMNS)


def clean_feed(feed: DataFrame) -> DataFrame:
    """Complete rows with sales >= 0, plus ``day_of_week`` and ``month``; repeats stay."""
    return with_calendar(feed.where(complete_and_non_negative()))


def sales_feed_batch(feed: DataFrame, output_path: str, num_files: int | str | None = "auto") -> DataFrame:
    """Write the cleaned feed as one Parquet table in balanced files; return it read back."""
    return write_table(clean_feed(feed), output_path, num_files=num_files)


def sales_feed_monitor(
    written: DataFrame, stats_path: str | None = None, at: _dt.datetime | None = None
) -> DataFrame:
    """The nine-field record of a written cleaned feed; saved as indented JSON when a path is given."""
    return save_record(monitoring.monitoring_record(written, at=at), stats_path)


# Jobs reading the tables folder.


def drop_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete(read_feed(spark, tables_dir))


def keep_non_negative_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_non_negative(read_feed(spark, tables_dir))


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_calendar(read_feed(spark, tables_dir))


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.null_profile(read_feed(spark, tables_dir))


def table_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_feed(spark, tables_dir)
    raw = monitoring.table_shape(feed).select(F.lit("raw").alias("stage"), "*")
    clean = monitoring.table_shape(clean_feed(feed)).select(F.lit("clean").alias("stage"), "*")
    return raw.unionByName(clean)


def negative_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.negative_count(drop_incomplete(read_feed(spark, tables_dir)))


def measure_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.measure_summary(clean_feed(read_feed(spark, tables_dir)))


def date_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.date_range(clean_feed(read_feed(spark, tables_dir)))


def distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.distinct_counts(read_feed(spark, tables_dir))


def sales_feed_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_feed_batch(read_feed(spark, tables_dir), work_path(spark, "sales_feed_batch"))


def sales_feed_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "sales_feed_monitor")
    written = sales_feed_batch(read_feed(spark, tables_dir), f"{out}/table")
    return sales_feed_monitor(written, f"{out}/stats.json")


def sales_stats_by_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.grouped_stats(clean_feed(read_feed(spark, tables_dir)), ["store"])


def sales_stats_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.monthly_stats(clean_feed(read_feed(spark, tables_dir)))


def sales_file_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.file_quality(read_feed(spark, tables_dir))


def sales_exact_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_repeats(read_feed(spark, tables_dir))


def sales_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_conflicts(read_feed(spark, tables_dir))


def sales_load_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_lag(read_feed(spark, tables_dir))


def sales_daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_totals(clean_feed(read_feed(spark, tables_dir)))


def sales_weekday_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.weekday_profile(clean_feed(read_feed(spark, tables_dir)))


def sales_top_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.top_items(clean_feed(read_feed(spark, tables_dir)))


def sales_distinct_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_counts(clean_feed(read_feed(spark, tables_dir)))


def sales_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_quantiles(clean_feed(read_feed(spark, tables_dir)))


def sales_feed_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.merge_into(spark, work_path(spark, "sales_feed_upsert"), read_feed(spark, tables_dir))


def sales_missing_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_days(read_feed(spark, tables_dir))


def sales_monitor_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monitor_history(clean_feed(read_feed(spark, tables_dir)))


def sales_forecast_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.forecast_baseline(upsert.merge_loads(None, read_feed(spark, tables_dir)))


def sales_suspect_figures_job(spark: SparkSession, tables_dir: str, factor: int = 10) -> DataFrame:
    found = quality.suspect_figures(clean_feed(read_feed(spark, tables_dir)), factor)
    return found.select("date", "store", "item", "sales", "usual", "source_file", "loaded_at")


def sales_training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_set.training_rows(read_feed(spark, tables_dir))
    return write_table(rows, work_path(spark, "sales_training_set"), num_files="auto")
