"""Demand forecast, people-count model, drift check and the daily run on made-up inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from storeprep.operators import drift, forecast, people_count
from storeprep.plans import daily, models

from .test_frames import make_png

WEEKLY = [0.5, 1.0, 1.0, 1.0, 1.0, 1.5, 2.0]  # made-up weekday profile, Sunday first


def _feed(spark, days=140, spike_day=None):
    start = dt.date(2024, 1, 1)
    loaded = dt.datetime(2024, 1, 2, 6)
    rows = []
    for d in range(days):
        day = start + dt.timedelta(days=d)
        for item, level in ((1, 10.0), (2, 40.0)):
            weekday = (day.isoweekday() % 7)  # 0 = Sunday
            sales = int(level * WEEKLY[weekday])
            rows.append((day, 1, item, sales, f"incoming/{day}/store_1.csv", loaded + dt.timedelta(days=d)))
        if spike_day is not None and d == spike_day:
            rows += [(day, 1, 3, 1, "spike.csv", loaded + dt.timedelta(days=d))] * 200
    rows.append((start, 1, 1, None, "bad.csv", loaded))  # incomplete row, left out
    return spark.createDataFrame(
        rows, "date date, store int, item int, sales int, source_file string, loaded_at timestamp"
    )


def test_demand_model_recovers_weekly_pattern(spark):
    _, scores = forecast.train_and_score(_feed(spark), holdout=0.2)
    got = {r.item: r for r in scores.collect()}
    assert set(got) == {1, 2}
    for r in got.values():
        assert r.n_test > 0 and r.mae_model < 0.2 * r.mae_flat


def test_drift_flags_a_spike(spark):
    result = drift.sales_drift(_feed(spark, days=60, spike_day=45))
    flagged = {(r.key, r.metric) for r in result.where("drift").collect()}
    assert ("2024-02-16", "row_count") in flagged  # loaded the morning after
    assert all(k == "2024-02-16" for k, _ in flagged)


def test_label_drift_leaves_each_folder_out(spark):
    rows = [(f"frames/store_1/cam_{c}", "l.csv", i, None, float(v)) for c, v in ((1, 1), (2, 2), (3, 3), (4, 30)) for i in range(3)]
    labels = spark.createDataFrame(rows, "folder string, label_path string, row_no bigint, frame_name string, count double")
    got = {r.key: r for r in drift.label_drift(labels).where("metric = 'label_mean'").collect()}
    others = [2.0, 3.0, 30.0]
    assert got["frames/store_1/cam_1"].baseline_mean == pytest.approx(np.mean(others))
    assert got["frames/store_1/cam_1"].baseline_std == pytest.approx(np.std(others, ddof=1))


def test_people_count_model_learns_from_pixels(spark):
    rng = np.random.default_rng(3)
    files, labels = [], []
    for i in range(60):
        k = int(rng.integers(0, 5))
        img = np.zeros((24, 32, 1), np.uint8)
        for _ in range(k):  # k bright blocks stand in for k people (made up for the test)
            y, x = int(rng.integers(0, 18)), int(rng.integers(0, 26))
            img[y : y + 6, x : x + 6] = 255
        files.append((f"frames/store_1/cam_1/f{i:03d}.png", dt.datetime(2025, 1, 1), 0, make_png(img, 0)))
        labels.append(("labels/store_1_cam_1.csv", "frames/store_1/cam_1", i + 1, None, float(k)))
    fdf = spark.createDataFrame(
        [(p, m, len(c), c) for p, m, _, c in files], "path string, modified_at timestamp, length bigint, content binary"
    )
    ldf = spark.createDataFrame(labels, "label_path string, folder string, row_no bigint, frame_name string, count double")
    scored = models.frame_people_count_model(fdf, ldf)
    assert scored.count() == 60
    err = people_count.held_out_error(scored).first()
    assert err.n_test > 0 and err.rmse_model < 0.6 * err.rmse_mean


def test_label_drift_flags_one_folder_among_single_camera_stores(spark):
    # Made-up labels: eleven stores with one camera each, the last one counting far more people.
    means = [2, 3, 2, 3, 2, 3, 2, 3, 2, 3, 60]
    rows = [(f"frames/store_{s}/cam_1", float(m)) for s, m in enumerate(means) for _ in range(4)]
    found = drift.label_drift(spark.createDataFrame(rows, "folder string, count double")).where("drift").collect()
    assert {(r.key, r.metric) for r in found} == {("frames/store_10/cam_1", "label_mean")}
