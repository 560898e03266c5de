"""A demand forecast per store and item from the prepared sales and their calendar features.

The model is multiplicative and fitted with grouped aggregates only, so it trains in a few
passes however many stores and items there are:

    forecast(store, item, date) = level(store, item) * weekly(store, weekday) * monthly(store, month)

``level`` is the item's mean daily sales at the store; ``weekly`` and ``monthly`` are the
store's mean ratios of sales to the level (then to level x weekly) per weekday and month,
shared by all items of the store so that sparse items still get a calendar profile. The last
part of the date range is held out and scored against a flat forecast (the level alone).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import complete_and_non_negative, with_calendar
from ..session import checkpoint_root
from .joins import join_small
from .upsert import latest_per_key

SERIES_KEY = ("store", "item")


def daily_series(feed: DataFrame) -> DataFrame:
    """One current figure per day, store and item (later loads win), with calendar features."""
    current = latest_per_key(feed.where(complete_and_non_negative()))
    return with_calendar(current.select("date", "store", "item", "sales"))


def holdout_cutoff(series: DataFrame, holdout: float = 0.1) -> int:
    """The day number (days since 1970-01-01) from which rows are held out for scoring."""
    days = series.select(F.unix_date("date").cast("double").alias("d"))
    (cut,) = days.approxQuantile("d", [1.0 - holdout], 0.001)
    return int(cut)


@dataclass
class DemandModel:
    levels: DataFrame
    weekly: DataFrame
    monthly: DataFrame


def fit(train: DataFrame) -> DemandModel:
    """Fit levels per (store, item) and weekday and month factors per store."""
    levels = train.groupBy(*SERIES_KEY).agg(
        F.avg("sales").alias("level"), F.count(F.lit(1)).alias("n_train")
    )
    with_level = join_small(train, levels, list(SERIES_KEY)).where(F.col("level") > 0)
    weekly = with_level.groupBy("store", "day_of_week").agg(
        F.avg(F.col("sales") / F.col("level")).alias("weekly")
    )
    with_week = join_small(with_level, weekly, ["store", "day_of_week"]).where(F.col("weekly") > 0)
    monthly = with_week.groupBy("store", "month").agg(
        F.avg(F.col("sales") / (F.col("level") * F.col("weekly"))).alias("monthly")
    )
    return DemandModel(levels, weekly, monthly)


def predict(model: DemandModel, rows: DataFrame) -> DataFrame:
    """``rows`` (store, item, day_of_week, month, ...) plus ``forecast``; unknown series get NULL."""
    out = join_small(rows, model.levels, list(SERIES_KEY), "left")
    out = join_small(out, model.weekly, ["store", "day_of_week"], "left")
    out = join_small(out, model.monthly, ["store", "month"], "left")
    forecast = F.col("level") * F.coalesce("weekly", F.lit(1.0)) * F.coalesce("monthly", F.lit(1.0))
    return out.withColumn("forecast", forecast)


def evaluate(model: DemandModel, test: DataFrame) -> DataFrame:
    """Per (store, item): training and held-out rows, level, and held-out mean absolute errors."""
    scored = predict(model, test).where(F.col("level").isNotNull())
    errors = scored.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("sales") - F.col("forecast"))).alias("mae_model"),
        F.avg(F.abs(F.col("sales") - F.col("level"))).alias("mae_flat"),
    )
    return model.levels.join(errors, list(SERIES_KEY), "left").select(
        "store",
        "item",
        F.col("n_train").cast("long"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        F.col("level").cast("double"),
        F.col("mae_model").cast("double"),
        F.col("mae_flat").cast("double"),
    )


def train_and_score(feed: DataFrame, holdout: float = 0.1) -> tuple[DemandModel, DataFrame]:
    """Fit on all days before the held-out tail of the date range and score on the tail."""
    checkpoint_root(feed.sparkSession)
    # Written once to the checkpoint folder: the cutoff, the fit and the scoring all read it.
    series = daily_series(feed).checkpoint(eager=True)
    cut = holdout_cutoff(series, holdout)
    day = F.unix_date("date")
    model = fit(series.where(day < cut))
    return model, evaluate(model, series.where(day >= cut))
