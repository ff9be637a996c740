"""Forecast daily push volume for load and storage planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import instant, utc_day

QUARTER_DAYS = 13 * 7
HALF_LIFE_DAYS = 365


def daily_volume(push: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the ``actual`` push count per ``day`` in the inclusive range, filling gaps with 0."""
    start = instant(start_date.isoformat())
    end = instant((end_date + timedelta(days=1)).isoformat())
    in_range = push.filter((F.col("created_at") >= start) & (F.col("created_at") < end))
    pushes = in_range.select(
        utc_day("created_at").alias("day"), F.lit(1).alias("pushes")
    )
    offsets = push.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine = offsets.select(
        F.date_add(utc_day(start), F.col("id").cast("int")), F.lit(0)
    )
    return pushes.union(date_spine).groupBy("day").agg(F.sum("pushes").alias("actual"))


def fit_weekday_trends(history: DataFrame, end_date: date) -> DataFrame:
    """Fit a linear trend per ``weekday``, giving its ``level`` at ``end_date`` and daily ``growth``.

    Uses weighted least squares on each weekday's quarterly median volume, with a one-year half-life
    for the weights. Medians make the fit robust to outages and duplicate loads, and the decaying
    weights let it adapt to changes in the growth rate.
    """
    quarter = F.floor(-_days_since(end_date) / QUARTER_DAYS)
    medians = history.groupBy(F.weekday("day").alias("weekday"), quarter).agg(
        F.median("actual").alias("volume"), F.avg(_days_since(end_date)).alias("offset")
    )
    offset, volume = F.col("offset"), F.col("volume")

    def weighted_mean(value: Column) -> Column:
        weight = F.pow(2, offset / HALF_LIFE_DAYS)
        return F.sum(weight * value) / F.sum(weight)

    covariance = weighted_mean(offset * volume) - weighted_mean(offset) * weighted_mean(
        volume
    )
    variance = weighted_mean(offset * offset) - weighted_mean(offset) * weighted_mean(
        offset
    )
    slope = F.when(F.count("*") > 1, covariance / variance).otherwise(0.0)
    return medians.groupBy("weekday").agg(
        (weighted_mean(volume) - slope * weighted_mean(offset)).alias("level"),
        slope.alias("growth"),
    )


def forecast_daily_pushes(
    push: DataFrame, start_date: date, end_date: date, days: int = 92
) -> DataFrame:
    """Train on ``start_date`` to ``end_date`` inclusive and forecast the next ``days`` days.

    ``actual`` holds the observed counts for the forecast horizon; it does not affect ``forecast``.
    """
    trends = fit_weekday_trends(daily_volume(push, start_date, end_date), end_date)
    horizon = daily_volume(
        push, end_date + timedelta(days=1), end_date + timedelta(days=days)
    )
    forecast = F.greatest(
        F.col("level") + F.col("growth") * _days_since(end_date), F.lit(0.0)
    )
    # Broadcast the trends, which have at most seven rows.
    joined = horizon.join(
        F.broadcast(trends), F.weekday("day") == F.col("weekday"), "left"
    )
    return joined.select("day", "actual", F.round(forecast, 3).alias("forecast"))


def _days_since(reference_date: date) -> Column:
    return F.datediff("day", F.lit(reference_date.isoformat()).cast("date"))
