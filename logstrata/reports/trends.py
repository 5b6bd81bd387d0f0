"""Traffic time series reports: hourly trends, outliers and daily peak load."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions import times
from logstrata.functions.sizes import size_hundredths
from logstrata.functions.times import HOURS_PER_WEEK
from logstrata.operators.series import hourly_series, with_trailing_window
from logstrata.sources.tables import read_requests

# Bandwidth is commonly billed by the 95th percentile of a day's five-minute volumes.
_BILLING_SLOT = 5 * times.MINUTE
_SLOTS_PER_DAY = times.DAY // _BILLING_SLOT
_SLOTS_ABOVE_P95 = _SLOTS_PER_DAY - math.ceil(0.95 * _SLOTS_PER_DAY)


def trend_by_hour(requests: DataFrame) -> DataFrame:
    """Compute hourly request counts with a 24-hour moving average and week-over-week ratio."""
    count = F.col("request_count")

    def build_metrics(window: WindowSpec) -> dict[str, Column]:
        return {
            "avg_24h": F.avg(count).over(window.rowsBetween(-23, 0)),
            "week_ago_count": F.lag(count, HOURS_PER_WEEK).over(window),
        }

    return with_trailing_window(
        hourly_series(requests), "hour_no", HOURS_PER_WEEK, build_metrics
    ).select(
        times.hour_start("hour_no").alias("hour_start"),
        count,
        "avg_24h",
        "week_ago_count",
        F.try_divide(count, "week_ago_count").alias("week_ratio"),
    )


def find_outlier_hours(requests: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Find hours whose count is over ``mad_threshold`` MADs from the median for that hour of day.

    The median absolute deviation (MAD) is used because outliers don't inflate it, and is clamped
    to a minimum of 1. Each median is computed over one count per day.
    """
    count = F.col("request_count")
    median_count = F.col("usual_count")
    hour_of_day_window = Window.partitionBy("hour_of_day")
    return (
        hourly_series(requests)
        .withColumn("hour_of_day", F.pmod("hour_no", F.lit(24)))
        .withColumn("usual_count", F.median(count).over(hour_of_day_window))
        .withColumn(
            "spread", F.median(F.abs(count - median_count)).over(hour_of_day_window)
        )
        .where(
            F.abs(count - median_count)
            > mad_threshold * F.greatest("spread", F.lit(1.0))
        )
        .select(
            times.hour_start("hour_no").alias("hour_start"),
            count,
            median_count,
            "spread",
            F.when(count > median_count, "spike").otherwise("drop").alias("direction"),
        )
    )


def peaks_by_day(requests: DataFrame) -> DataFrame:
    """Compute each day's peak second, peak minute and 95th-percentile billing slot volume.

    Ties go to the earliest second or minute. Seconds are rolled up to minutes, slots and days in
    turn, so the requests are scanned once.
    """

    def truncate_start(period_seconds: int) -> Column:
        return (F.col("start") - F.pmod("start", F.lit(period_seconds))).alias("start")

    peak = F.max(F.struct("requests", (-F.col("start")).alias("negated_start")))
    volume = F.sum("volume").alias("volume")
    daily_stats = (
        requests.where(F.col("datetime").isNotNull())
        .groupBy(times.epoch_seconds("datetime").alias("start"))
        .agg(F.count("*").alias("requests"), F.sum(size_hundredths()).alias("volume"))
        .groupBy(truncate_start(times.MINUTE))
        .agg(F.sum("requests").alias("requests"), volume, peak.alias("second"))
        .groupBy(truncate_start(_BILLING_SLOT))
        .agg(volume, F.max("second").alias("second"), peak.alias("minute"))
        .groupBy(truncate_start(times.DAY))
        .agg(
            F.max("second").alias("second"),
            F.max("minute").alias("minute"),
            F.sort_array(F.collect_list("volume"), asc=False).alias("slots"),
        )
    )
    return daily_stats.select(
        F.to_date(times.from_epoch_seconds("start")).alias("day"),
        times.from_epoch_seconds(-F.col("second.negated_start")).alias("peak_second"),
        F.col("second.requests").alias("peak_second_count"),
        times.from_epoch_seconds(-F.col("minute.negated_start")).alias("peak_minute"),
        F.col("minute.requests").alias("peak_minute_count"),
        (F.coalesce(F.get("slots", _SLOTS_ABOVE_P95), F.lit(0.0)) / 100).alias(
            "p95_slot_kb"
        ),
    )


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series with a moving average and week-over-week ratio."""
    return trend_by_hour(read_requests(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose traffic is far above or below the median for that hour of day."""
    return find_outlier_hours(read_requests(spark, data_dir))


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's busiest second and minute and its 95th-percentile five-minute volume."""
    return peaks_by_day(read_requests(spark, data_dir))


HOURLY_TREND_SQL = f"""
SELECT hour_start, request_count,
       avg(request_count) OVER (ORDER BY hour_start ROWS 23 PRECEDING) AS avg_24h,
       lag(request_count, 168) OVER (ORDER BY hour_start) AS week_ago_count,
       request_count / nullif(week_ago_count, 0) AS week_ratio
FROM {sql.HOURLY_SERIES}
"""

TRAFFIC_SPIKES_SQL = f"""
SELECT *, median(abs(request_count - usual_count)) OVER (PARTITION BY hour(hour_start)) AS spread,
       if(request_count > usual_count, 'spike', 'drop') AS direction
FROM (SELECT *, median(request_count) OVER (PARTITION BY hour(hour_start)) AS usual_count
      FROM {sql.HOURLY_SERIES})
QUALIFY abs(request_count - usual_count) > 5 * greatest(spread, 1)
"""

DAILY_PEAK_LOAD_SQL = f"""
WITH timed AS (
    SELECT *, CAST(datetime AS DATE) AS day FROM cleansed_requests WHERE datetime IS NOT NULL),
seconds AS (
    SELECT day, datetime AS peak_second, count(*) AS peak_second_count FROM timed GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, peak_second) = 1),
minutes AS (
    SELECT day, date_trunc('minute', datetime) AS peak_minute, count(*) AS peak_minute_count
    FROM timed GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, peak_minute) = 1),
slots AS (
    SELECT day, slot, {sql.TOTAL_KB} AS kb
    FROM (SELECT day, unnest(range(288)) AS slot FROM seconds)
    LEFT JOIN (SELECT *, hour(datetime) * 12 + minute(datetime) // 5 AS slot FROM timed)
    USING (day, slot) GROUP BY 1, 2)
SELECT * FROM seconds JOIN minutes USING (day)
JOIN (SELECT day, list(kb ORDER BY kb)[274] AS p95_slot_kb FROM slots GROUP BY day) USING (day)
"""
