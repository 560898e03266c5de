"""A model that counts people in a camera frame from its pixels, trained on the aligned labels.

Features are the frame stretched to a coarse 8x6 grid (the same bicubic resize the frame
jobs use), as gray levels scaled to 0..1, plus the mean of each colour channel. A linear
regression (Spark ML, normal equations aggregated across the cluster) maps them to the count.
Frames are split into training and held-out sets by a hash of their (folder, frame_idx), so
the split is stable across runs; every labelled frame is scored and keeps its split.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

# Coarse grid the features are taken from: width, height.
GRID = (8, 6)
# Share of labelled frames held out for scoring.
HOLDOUT = 0.2
# Ridge penalty of the regression.
REG_PARAM = 1.0


@pandas_udf(ArrayType(DoubleType()))
def pixel_features(rgb: pd.Series) -> pd.Series:
    """Gray levels of a GRID-sized RGB frame in 0..1, then the mean R, G and B in 0..1."""

    def one(data: bytes) -> list[float]:
        px = np.frombuffer(data, np.uint8).reshape(-1, 3).astype(np.float64) / 255.0
        gray = px @ np.array([0.299, 0.587, 0.114])
        return np.concatenate([gray, px.mean(axis=0)]).tolist()

    return rgb.map(one)


def split_column(holdout: float = HOLDOUT) -> F.Column:
    """'test' for a stable hash-chosen share of frames, else 'train'."""
    unit = F.xxhash64("folder", "frame_idx").cast("double") / F.lit(float(2**64)) + F.lit(0.5)
    return F.when(unit < holdout, "test").otherwise("train")


def labelled_features(grid_frames: DataFrame, labels: DataFrame) -> DataFrame:
    """Frames at GRID size joined to their non-NULL position-aligned labels, with features."""
    pairs = grid_frames.join(labels.where(F.col("label").isNotNull()), ["folder", "frame_idx"])
    return pairs.select(
        "folder",
        "frame_idx",
        "file_name",
        "label",
        array_to_vector(pixel_features("rgb")).alias("features"),
        split_column().alias("split"),
    )


def train(data: DataFrame, reg_param: float = REG_PARAM) -> LinearRegressionModel:
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, solver="normal")
    return lr.fit(data.where(F.col("split") == "train"))


def score(model: LinearRegressionModel, data: DataFrame) -> DataFrame:
    """Every labelled frame with its predicted count (not below 0) and its split."""
    return model.transform(data).select(
        "folder",
        "frame_idx",
        "file_name",
        "split",
        "label",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_count"),
    )


def held_out_error(scored: DataFrame) -> DataFrame:
    """Root mean squared error of the model and of the training mean on the held-out frames."""
    train_mean = scored.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    test = scored.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("predicted_count") - F.col("label"), 2))).alias("rmse_model"),
        F.sqrt(F.avg(F.pow(F.lit(train_mean) - F.col("label"), 2))).alias("rmse_mean"),
    )
