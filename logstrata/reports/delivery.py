"""Log collection health reports: delivery lag and logging gaps per server."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions import times
from logstrata.operators.parsing import with_logged_second
from logstrata.operators.percentiles import percentile, rank_histogram
from logstrata.operators.sessions import activity_spans
from logstrata.sources.tables import read_access_lines


def lag_by_server(lines: DataFrame) -> DataFrame:
    """Compute exact per-server statistics of the lag from event time to arrival, in seconds."""
    lag = times.epoch_seconds("arrived_at") - F.col("logged_second")
    histogram = with_logged_second(lines).groupBy("server", lag.alias("lag")).count()
    over_hour_count = F.when(F.col("lag") > times.HOUR, F.col("count")).otherwise(0)
    return (
        rank_histogram(histogram, ["server"], "lag", band=times.DAY)
        .groupBy("server")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(over_hour_count).alias("over_hour_count"),
            F.min("lag").alias("min_lag_s"),
            percentile("lag", 50).alias("median_lag_s"),
            percentile("lag", 99).alias("p99_lag_s"),
            F.max("lag").alias("max_lag_s"),
        )
    )


def find_logging_gaps(lines: DataFrame, threshold_s: int = times.HOUR) -> DataFrame:
    """Return gaps longer than ``threshold_s`` seconds between a server's consecutive log events."""
    events = with_logged_second(lines).withColumnRenamed("logged_second", "second")
    previous_end = F.lag("last_second").over(
        Window.partitionBy("server").orderBy("slot")
    )
    return (
        activity_spans(events, threshold_s, keys=["server"])
        .withColumn("previous", previous_end)
        .select(
            "server",
            times.from_epoch_seconds("previous").alias("silent_from"),
            times.from_epoch_seconds("first_second").alias("silent_to"),
            (F.col("first_second") - F.col("previous")).alias("silent_s"),
        )
        .where(F.col("silent_s") > threshold_s)
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery lag per server, to decide how long hourly windows wait for late data."""
    return lag_by_server(read_access_lines(spark, data_dir))


def server_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each server's logs, which indicate an outage or missing files."""
    return find_logging_gaps(read_access_lines(spark, data_dir))


DELIVERY_LAG_SQL = f"""
SELECT server, len(lags) AS line_count, over_hour_count, lags[1] AS min_lag_s,
       lags[(len(lags) * 50 + 99) // 100] AS median_lag_s,
       lags[(len(lags) * 99 + 99) // 100] AS p99_lag_s, lags[-1] AS max_lag_s
FROM (SELECT server, list(seconds ORDER BY seconds) AS lags,
             count(*) FILTER (seconds > 3600) AS over_hour_count
      FROM (SELECT server, date_diff('second', logged_at, arrived_at) AS seconds
            FROM {sql.LOGGED_LINES})
      GROUP BY server)
"""

SERVER_SILENCES_SQL = f"""
SELECT server, lag(logged_at) OVER (PARTITION BY server ORDER BY logged_at) AS silent_from,
       logged_at AS silent_to, date_diff('second', silent_from, silent_to) AS silent_s
FROM {sql.LOGGED_LINES} QUALIFY silent_s > 3600
"""
