"""Saved frames across runs: replaced folders, folders left empty, runs that stop half way, and their history."""

from __future__ import annotations

import datetime as dt

import numpy as np

from storeprep.plans import frame_runs

from .test_frames import _labels, make_png


def names(df):
    return sorted((r.folder, r.frame_idx) for r in df.collect())


def test_daily_runs_save_pixels_once(spark, scratch_dir):
    """Three days of made-up landings; the last frame comes first by name and moves the others."""
    red = make_png(np.full((3, 4, 3), (255, 0, 0)), 2)
    landed = [(f"frames/store_1/cam_1/{n}.png", dt.datetime(2025, 1, d), len(red), red) for n, d in (("b", 1), ("c", 2), ("a", 3))]
    landed.append(("frames/store_1/cam_1/thumbs/x.txt", dt.datetime(2024, 12, 31), 1, b"x"))  # a run without any frame
    files = spark.createDataFrame(landed, "path string, modified_at timestamp, length bigint, content binary")
    frame_runs.run_daily(files, _labels(spark), f"{scratch_dir}/out", f"{scratch_dir}/work", size=(4, 3))
    history = sorted((r.run_date.isoformat(), r.landed, r.saved, r.moved) for r in frame_runs.run_history(spark, f"{scratch_dir}/out").collect())
    assert history == [("2024-12-31", 1, 0, 0), ("2025-01-01", 1, 1, 0), ("2025-01-02", 1, 2, 0), ("2025-01-03", 1, 3, 2)]
    versions = [sorted((r.frame_idx, r.file_name, r.rgb[0]) for r in frame_runs.run_frames(spark, f"{scratch_dir}/out", n).collect()) for n in (1, 3, 4)]
    assert versions == [[], [(0, "b.png", 255), (1, "c.png", 255)], [(0, "a.png", 255), (1, "b.png", 255), (2, "c.png", 255)]]
    with_pixels = spark.read.option("recursiveFileLookup", "true").schema("rgb binary").parquet(f"{scratch_dir}/out").where("rgb IS NOT NULL")
    assert with_pixels.count() == 3
