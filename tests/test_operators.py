"""The distributed ordinal against a plain row_number, and the size-checked join."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from storeprep.operators.joins import join_small
from storeprep.operators.ordinal import with_ordinal


def test_ordinal_matches_row_number_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{rnd.randint(0, 40)}"  # one group holds two thirds
        rows.append((group, f"name{rnd.randint(0, 2500):05d}", rnd.randint(0, 3)))
    rows += [("g1", "dup", 1)] * 3 + [("g1", "dup", 0)]  # repeated order keys take distinct places
    df = spark.createDataFrame(rows, "grp string, name string, extra int")
    got = with_ordinal(df, "grp", ["name"], "pos", num_partitions=7)
    want = df.withColumn(
        "pos", F.row_number().over(Window.partitionBy("grp").orderBy("name", "extra")) - 1
    )
    key = ["grp", "name", "extra", "pos"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))
    per_group = got.groupBy("grp").agg(F.count("*").alias("n"), F.max("pos").alias("m"), F.countDistinct("pos").alias("d"))
    assert per_group.where("m != n - 1 OR d != n").count() == 0


def test_join_small_only_broadcasts_under_the_limits(spark):
    large = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in join_small(large, small, "k")._jdf.queryExecution().executedPlan().toString()
    shuffled = join_small(large, small, "k", max_rows=5)
    plan = shuffled._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert shuffled.count() == 1000


def test_training_rows_use_as_many_tasks_as_the_feed_needs(spark, monkeypatch):
    from storeprep.operators import training_set

    monkeypatch.setattr(training_set, "ROWS_PER_TASK", 1)
    sold = [(dt.date(2025, 1, 2), 1, item, 5, dt.datetime(2025, 1, 1)) for item in range(40)]
    feed = spark.createDataFrame(sold, "date date, store int, item int, sales int, loaded_at timestamp")
    rows = training_set.training_rows(feed)
    assert rows.count() == 40 and rows.rdd.getNumPartitions() >= 40
