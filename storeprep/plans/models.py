"""Model training and drift monitoring over the prepared data.

* ``sales_demand_model``: a demand forecast per store and item, fitted on all but the last
  tenth of the date range and scored on it against a flat forecast;
* ``frame_people_count_model``: a regression from frame pixels to the labelled people count,
  trained on the position-aligned labels and scored on a held-out share of frames;
* ``monitoring_drift_check``: daily sales records and per-folder label records, each compared
  with its baseline to flag drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import drift, forecast, people_count
from ..session import checkpoint_root
from . import frames, sales_feed


def sales_demand_model(feed: DataFrame, holdout: float = 0.1) -> DataFrame:
    _, scores = forecast.train_and_score(feed, holdout)
    return scores


def frame_people_count_model(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the aligned frames and return every labelled frame with its predicted count."""
    checkpoint_root(files.sparkSession)
    grid = frames.frame_resize(files, size=people_count.GRID)
    # Decoded once and kept in the checkpoint folder: fitting and scoring both read it.
    data = people_count.labelled_features(grid, frames.label_scan(labels)).checkpoint(eager=True)
    model = people_count.train(data)
    return people_count.score(model, data)


def sales_demand_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_demand_model(sales_feed.read_feed(spark, tables_dir))


def frame_people_count_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frame_people_count_model(frames.read_files(spark, tables_dir), frames.read_labels(spark, tables_dir))


def monitoring_drift_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.drift_check(sales_feed.read_feed(spark, tables_dir), frames.read_labels(spark, tables_dir))
