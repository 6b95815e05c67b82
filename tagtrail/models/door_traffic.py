"""Forecasting hourly crossings per door."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
)

from tagtrail.feeds import THRESHOLD
from tagtrail.functions.text import is_non_empty
from tagtrail.functions.times import DAY, EPOCH, HOUR, period_index, period_start
from tagtrail.session import checkpoint

_HOURS_PER_DAY = DAY // HOUR


def forecast_door_traffic(
    crossings: DataFrame, train_from: datetime, split_at: datetime, horizon: timedelta
) -> DataFrame:
    """Forecast each door's hourly crossings for `horizon` after `split_at`, training only on earlier data.

    The forecast is the door's hourly mean (`baseline`) times an hour-of-day seasonal factor. Goods move in loads, so a
    single door's counts are too noisy to estimate seasonality, which is pooled across doors. `actual` is for evaluation.
    """
    start_hour, split_hour, end_hour = (
        (time - EPOCH) // HOUR for time in (train_from, split_at, split_at + horizon)
    )
    if split_hour - start_hour < 2 * _HOURS_PER_DAY or end_hour <= split_hour:
        raise ValueError(
            "A forecast needs at least two days of training and a horizon of at least an hour."
        )
    event_time = col(THRESHOLD.time)
    hourly_counts = checkpoint(
        crossings.filter(
            is_non_empty("threshold")
            & (event_time >= lit(train_from))
            & (event_time < lit(split_at + horizon))
        )
        .groupBy("threshold", period_index(event_time, HOUR).alias("hour"))
        .agg(count("*").alias("actual"))
    )
    training = hourly_counts.filter(col("hour") < split_hour)
    # Safe to collect: one row per calendar hour, regardless of the number of doors.
    hourly_totals = dict(training.groupBy("hour").agg(F.sum("actual")).collect())
    seasonality = lit(
        _compute_daily_seasonality(range(start_hour, split_hour), hourly_totals)
    )
    return (
        training.groupBy("threshold")
        .agg((F.sum("actual") / (split_hour - start_hour)).alias("baseline"))
        .withColumn(
            "hour", explode(sequence(lit(split_hour).cast("bigint"), lit(end_hour - 1)))
        )
        .join(hourly_counts, ["threshold", "hour"], "left")
        .select(
            "threshold",
            period_start(col("hour"), HOUR).alias("hour_start"),
            coalesce("actual", lit(0)).alias("actual"),
            "baseline",
            (
                col("baseline")
                * get(seasonality, pmod("hour", _HOURS_PER_DAY).cast("int"))
            ).alias("forecast"),
        )
    )


def _compute_daily_seasonality(
    hours: range, hourly_totals: dict[int, int]
) -> list[float]:
    """Return the seasonal factor for each hour of the day: its traffic relative to the overall mean.

    Each hour's mean is shrunk towards its neighbours' and then towards 1, by the fraction of between-hour variance
    explained by day-to-day noise. A short or erratic history therefore gives a flat profile instead of overfitting.
    """
    by_hour_of_day = [
        [
            hourly_totals.get(hour, 0)
            for hour in hours
            if hour % _HOURS_PER_DAY == hour_of_day
        ]
        for hour_of_day in range(_HOURS_PER_DAY)
    ]
    means = np.array([np.mean(counts) for counts in by_hour_of_day])
    noise_variance = np.mean(
        [np.var(counts, ddof=1) / len(counts) for counts in by_hour_of_day]
    )
    total_variance = means.var(ddof=1)
    if total_variance <= noise_variance:
        return [1.0] * _HOURS_PER_DAY
    reliability = 1 - noise_variance / total_variance
    smoothed = (
        reliability * means
        + (1 - reliability) * (np.roll(means, 1) + np.roll(means, -1)) / 2
    )
    return (1 + reliability * (smoothed / means.mean() - 1)).tolist()
