"""Streaming ingest from landing folders of real files, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_input_ready_checks_the_label_file(spark, scratch_dir):
    from storeprep.sources.frames import input_ready

    assert not input_ready(spark, f"{scratch_dir}/labels/store_1_cam_1.csv")
    _write(f"{scratch_dir}/labels/store_1_cam_1.csv", b"count\n1\n")
    assert input_ready(spark, f"{scratch_dir}/labels/store_1_cam_1.csv")
    assert not input_ready(spark, f"{scratch_dir}/labels")


def test_label_files_keep_their_order_across_splits(spark, scratch_dir):
    from storeprep.sources.frames import read_label_files

    body = "frame_name,count\n" + "".join(f"f{i:04d}.png,{i % 7}\n" for i in range(400))
    _write(f"{scratch_dir}/labels/store_3_cam_2.csv", body.encode())
    _write(f"{scratch_dir}/labels/store_4_cam_1.csv", b"frame_name,count\nz.png,\na.png,2.5\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")  # many splits per file
    try:
        rows = read_label_files(spark, f"{scratch_dir}/labels").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    big = sorted((r.row_no, r.frame_name, r["count"]) for r in rows if r.folder == "frames/store_3/cam_2")
    assert big == [(i + 1, f"f{i:04d}.png", float(i % 7)) for i in range(400)]
    small = sorted((r.row_no, r.frame_name, r["count"]) for r in rows if r.folder == "frames/store_4/cam_1")
    assert small == [(1, "z.png", None), (2, "a.png", 2.5)]
