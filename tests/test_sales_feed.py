"""Sales-feed jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from storeprep.plans import sales_feed as jobs
from storeprep.plans import sales_feed_sql as sql

from .compare import assert_same, duck

CASES = [
    ("drop_incomplete", jobs.drop_incomplete_job, sql.DROP_INCOMPLETE),
    ("keep_non_negative", jobs.keep_non_negative_job, sql.KEEP_NON_NEGATIVE),
    ("calendar_features", jobs.calendar_features_job, sql.CALENDAR_FEATURES),
    ("null_profile", jobs.null_profile_job, sql.NULL_PROFILE),
    ("table_shape", jobs.table_shape_job, sql.TABLE_SHAPE),
    ("negative_count", jobs.negative_count_job, sql.NEGATIVE_COUNT),
    ("measure_summary", jobs.measure_summary_job, sql.MEASURE_SUMMARY),
    ("date_range", jobs.date_range_job, sql.DATE_RANGE),
    ("distinct_counts", jobs.distinct_counts_job, sql.DISTINCT_COUNTS),
    ("sales_feed_batch", jobs.sales_feed_batch_job, sql.SALES_FEED_BATCH),
    ("sales_stats_by_store", jobs.sales_stats_by_store_job, sql.SALES_STATS_BY_STORE),
    ("sales_stats_by_month", jobs.sales_stats_by_month_job, sql.SALES_STATS_BY_MONTH),
    ("sales_file_quality", jobs.sales_file_quality_job, sql.SALES_FILE_QUALITY),
    ("sales_exact_repeats", jobs.sales_exact_repeats_job, sql.SALES_EXACT_REPEATS),
    ("sales_key_conflicts", jobs.sales_key_conflicts_job, sql.SALES_KEY_CONFLICTS),
    ("sales_load_lag", jobs.sales_load_lag_job, sql.SALES_LOAD_LAG),
    ("sales_daily_totals", jobs.sales_daily_totals_job, sql.SALES_DAILY_TOTALS),
    ("sales_weekday_profile", jobs.sales_weekday_profile_job, sql.SALES_WEEKDAY_PROFILE),
    ("sales_top_items", jobs.sales_top_items_job, sql.SALES_TOP_ITEMS),
    ("sales_monitor_history", jobs.sales_monitor_history_job, sql.SALES_MONITOR_HISTORY),
    ("sales_forecast_baseline", jobs.sales_forecast_baseline_job, sql.SALES_FORECAST_BASELINE),
    ("sales_feed_upsert", jobs.sales_feed_upsert_job, sql.SALES_FEED_UPSERT),
    ("sales_suspect_figures", jobs.sales_suspect_figures_job, sql.SALES_SUSPECT_FIGURES),
    ("sales_training_set", jobs.sales_training_set_job, sql.SALES_TRAINING_SET),
    ("sales_missing_days", jobs.sales_missing_days_job, sql.SALES_MISSING_DAYS),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, scale, name, job, statement):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), tables, statement)


def test_monitor_record(spark, tables):
    rec = jobs.sales_feed_monitor_job(spark, tables).collect()[0]
    _, want = duck(
        tables,
        sql.MEASURE_SUMMARY.replace("SELECT count(*)", "SELECT min(date)::VARCHAR, max(date)::VARCHAR, count(DISTINCT store), count(DISTINCT item), count(*)", 1),
    )
    dmin, dmax, stores, items, n = want[0][:5]
    assert rec.row_count == n
    assert rec.date_range == [dmin, dmax]
    assert (rec.store_count, rec.item_count) == (stores, items)
    assert len(rec.timestamp) == 26 and rec.timestamp[10] == "T"


def test_approx_distinct_within_five_percent(spark, tables):
    got = jobs.sales_distinct_approx_job(spark, tables).collect()[0]
    _, want = duck(tables, sql.MEASURE_SUMMARY.replace(
        "SELECT count(*) AS row_count", "SELECT count(DISTINCT store), count(DISTINCT item), count(*) AS row_count", 1))
    assert abs(got.store_count - want[0][0]) <= 0.05 * want[0][0]
    assert abs(got.item_count - want[0][1]) <= 0.05 * want[0][1]


def test_approx_quantiles_rank_error(spark, tables):
    got = {r.store: (r.p50, r.p90) for r in jobs.sales_quantiles_approx_job(spark, tables).collect()}
    feed = jobs.clean_feed(jobs.read_feed(spark, tables))
    per_store: dict[int, list[int]] = {}
    for r in feed.select("store", "sales").collect():
        per_store.setdefault(r.store, []).append(r.sales)
    assert set(got) == set(per_store)
    for store, values in per_store.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[store]):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_saved_record_is_the_returned_one(spark, tables, scratch_dir):
    written = jobs.clean_feed(jobs.read_feed(spark, tables))
    record = jobs.sales_feed_monitor(written, f"{scratch_dir}/record")
    saved = spark.read.option("multiLine", "true").schema(record.schema).json(f"{scratch_dir}/record")
    assert saved.collect() == record.collect() and record.count() == 1


def test_training_rows_know_only_earlier_loads(spark):
    import datetime as dt

    from storeprep.operators.training_set import training_rows

    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    at = lambda n, hour=6: dt.datetime(2024, 1, 1, hour) + dt.timedelta(n)
    rows = [
        (day(0), 1, 1, 10, at(1)),
        (day(0), 1, 1, 40, at(3)),  # a correction that the rows of days 1 to 3 must not know
        (day(1), 1, 1, 20, at(2)),
        (day(3), 1, 1, 5, at(4)),
        (day(4), 1, 1, 7, at(5)),
        (day(4), 1, 1, -1, at(6)),  # a return replaces the figure: no row, and no part of later means
        (day(5), 1, 1, 1, at(2)),  # loaded ahead of its day
        (day(31), 1, 1, 9, at(32)),
        (day(2), 1, None, 9, at(3)),
    ]
    feed = spark.createDataFrame(rows, "date date, store int, item int, sales int, loaded_at timestamp")
    found = {(r.date - day(0)).days: tuple(r)[6:] for r in training_rows(feed.union(feed)).collect()}
    assert found == {
        0: (0, None, 0, None),
        1: (0, None, 0, None),
        3: (2, 15.0, 2, 15.0),
        5: (3, 65 / 3, 3, 65 / 3),
        31: (4, 66 / 4, 2, 3.0),
    }
