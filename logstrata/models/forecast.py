"""Forecast a week of hourly requests from daily and weekly seasonality."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata.functions import times
from logstrata.functions.times import HOURS_PER_WEEK
from logstrata.operators.series import hourly_series
from logstrata.sources.scratch import materialize, materialize_with_metrics
from logstrata.sources.tables import read_requests

log = logging.getLogger(__name__)


class BacktestResult(NamedTuple):
    """The latest week's hourly forecasts, and the MAE of the model and seasonal naive baseline."""

    hours: DataFrame
    error: float | None
    last_week_error: float | None


def _hour_of_week() -> Column:
    return F.pmod("hour_no", F.lit(HOURS_PER_WEEK)).alias("hour_of_week")


def fit_weekly_seasonality(series: DataFrame) -> DataFrame:
    """Estimate ``forecast_count`` for each ``hour_of_week`` from an hourly series.

    The smoothed estimate is the hour-of-day median multiplied by the weekday's median level.
    Medians make it robust to spikes and outages. It is then blended with the hour-of-week median,
    weighted by how much of their difference recurs from week to week rather than being noise.
    """
    count = F.col("request_count")
    day = F.floor(F.col("hour_no") / 24)
    by_hour_of_day = Window.partitionBy(F.pmod("hour_no", F.lit(24)))
    by_day = Window.partitionBy(day)
    by_weekday = Window.partitionBy(F.pmod(day, F.lit(7)))
    level = F.try_divide(F.sum(count).over(by_day), F.sum("usual").over(by_day))
    hourly_stats = materialize(
        series.withColumn("usual", F.median(count).over(by_hour_of_day))
        .withColumn("level", F.coalesce(level, F.lit(1.0)))
        .withColumn("smooth", F.col("usual") * F.median("level").over(by_weekday))
        .groupBy(_hour_of_week())
        .agg(
            F.max("smooth").alias("smooth"),
            F.median(count).alias("own"),
            (F.var_samp(count) / F.count("*")).alias("noise"),
        )
    )
    noise_ratio = F.try_divide(
        F.avg("noise"), F.avg((F.col("own") - F.col("smooth")) ** 2)
    )
    weight = hourly_stats.agg(F.greatest(1 - noise_ratio, F.lit(0.0))).scalar()
    forecast = weight * F.col("own") + (1 - weight) * F.col("smooth")
    return hourly_stats.select("hour_of_week", forecast.alias("forecast_count"))


def backtest(requests: DataFrame) -> BacktestResult:
    """Forecast the latest week from prior data. Under two weeks of data gives an empty result."""
    hour = F.col("hour_no")
    series, metrics = materialize_with_metrics(
        hourly_series(requests), last=F.max(hour)
    )
    if metrics["rows"] < 2 * HOURS_PER_WEEK:
        series = series.where(F.lit(False))
    is_holdout = hour > (metrics["last"] or 0) - HOURS_PER_WEEK
    lagged = series.select(hour + HOURS_PER_WEEK, "request_count").toDF(
        "hour_no", "last_week"
    )
    forecasts, errors = materialize_with_metrics(
        series.where(is_holdout)
        .select(hour, _hour_of_week(), F.col("request_count").alias("actual_count"))
        .join(fit_weekly_seasonality(series.where(~is_holdout)), "hour_of_week")
        .join(lagged, "hour_no"),
        model=F.avg(F.abs(F.col("forecast_count") - F.col("actual_count"))),
        last_week=F.avg(F.abs(F.col("last_week") - F.col("actual_count"))),
    )
    hour_start = times.hour_start("hour_no").alias("hour_start")
    forecasts = forecasts.select(hour_start, "actual_count", "forecast_count")
    return BacktestResult(forecasts, errors["model"], errors["last_week"])


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's hourly requests, and log the model and naive baseline MAE."""
    forecasts, model_mae, baseline_mae = backtest(read_requests(spark, data_dir))
    log.info(
        "mean absolute error: %s; repeating the week before: %s",
        model_mae,
        baseline_mae,
    )
    return forecasts
