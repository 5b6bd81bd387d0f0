"""Hourly request count reports, per client and across all clients."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions import times
from logstrata.functions.http import COUNTED_METHODS, method_count_column


def with_report_columns(
    details: DataFrame, methods: Sequence[str] = COUNTED_METHODS
) -> DataFrame:
    """Add ``day``, ``hour``, ``day_hour`` and a flag per HTTP method (null for other methods)."""
    time = F.col("datetime")
    flags = {
        method_count_column(name): F.when(F.col("method") == name, name)
        for name in methods
    }
    time_cols = {
        "day": F.to_date(time),
        "hour": F.hour(time),
        "day_hour": times.day_hour(time),
    }
    return details.withColumns(flags | time_cols)


def aggregate_by_day_hour(
    details: DataFrame, *measures: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by ``day_hour`` and ``keys``; rows with a null timestamp form their own group.

    Rows are grouped by hour number, so the label is formatted only once per group.
    """
    hourly = details.groupBy(times.hour_number("datetime").alias("hour_no"), *keys).agg(
        *measures
    )
    return label_hours(hourly)


def label_hours(df: DataFrame) -> DataFrame:
    """Replace ``hour_no`` with the ``day_hour`` label."""
    labelled = df.withColumn("hour_no", times.day_hour(times.hour_start("hour_no")))
    return labelled.withColumnRenamed("hour_no", "day_hour")


def _request_counts(methods: Sequence[str]) -> list[Column]:
    by_method = (
        F.count_if(F.col("method") == name).alias(method_count_column(name))
        for name in methods
    )
    return [F.count("*").alias("count_of_records"), *by_method]


def count_per_device(
    details: DataFrame, methods: Sequence[str] = COUNTED_METHODS
) -> DataFrame:
    """Count requests per hour and client IP, in total and by HTTP method."""
    return aggregate_by_day_hour(details, *_request_counts(methods), keys=["client_ip"])


def count_across_devices(
    details: DataFrame, methods: Sequence[str] = COUNTED_METHODS
) -> DataFrame:
    """Count requests per hour, in total and by HTTP method.

    ``no_of_clients`` counts requests with a non-null client IP, not distinct IPs; see
    :func:`logstrata.reports.traffic.distinct_clients_by_hour` for distinct counts.
    """
    non_null_ip_count = F.count("client_ip").alias("no_of_clients")
    return aggregate_by_day_hour(details, non_null_ip_count, *_request_counts(methods))
