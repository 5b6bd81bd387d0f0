"""Traffic totals by hour, method, status and section of the site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions import times
from logstrata.functions.http import COUNTED_METHODS, status_in_class
from logstrata.functions.sizes import size_hundredths, total_kb
from logstrata.functions.urls import section
from logstrata.operators.hourly import label_hours
from logstrata.operators.percentiles import percentile, rank_histogram
from logstrata.sources.tables import read_requests

_SIZE_BAND_KB = 1024


def distinct_clients_by_hour(requests: DataFrame) -> DataFrame:
    """Count distinct clients per hour, overall and by method, plus requests using other methods.

    Pre-aggregating to one row per client and hour avoids an Expand for the four distinct counts.
    """
    method = F.col("method")
    client_counts = requests.groupBy(
        times.hour_number("datetime").alias("hour_no"), "client_ip"
    ).agg(
        F.count("*").alias("records"),
        *(F.count_if(method == name).alias(name) for name in COUNTED_METHODS),
    )
    has_client_ip = F.col("client_ip").isNotNull()
    hourly_counts = client_counts.groupBy("hour_no").agg(
        F.sum("records").alias("count_of_records"),
        F.sum(F.col("records") - sum(map(F.col, COUNTED_METHODS))).alias("no_other"),
        F.count("client_ip").alias("distinct_clients"),
        *(
            F.count_if(has_client_ip & (F.col(name) > 0)).alias(
                f"{name.lower()}_clients"
            )
            for name in COUNTED_METHODS
        ),
    )
    return label_hours(hourly_counts)


def roll_up_traffic(requests: DataFrame) -> DataFrame:
    """Roll up requests, distinct clients and volume by day, hour and method, with subtotals."""
    dimensions = ("day", "hour", "method")
    grain = (
        F.when(F.grouping("day") == 1, "total")
        .when(F.grouping("hour") == 1, "day")
        .when(F.grouping("method") == 1, "hour")
        .otherwise("method")
    )
    return (
        requests.where(F.col("datetime").isNotNull())
        .withColumns({"day": F.to_date("datetime"), "hour": F.hour("datetime")})
        .groupBy(*dimensions, "client_ip")
        .agg(F.count("*").alias("requests"), F.sum(size_hundredths()).alias("volume"))
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            F.sum("requests").alias("request_count"),
            F.count_distinct("client_ip").alias("distinct_clients"),
            total_kb("volume").alias("total_kb"),
        )
        .select("grain", *dimensions, "request_count", "distinct_clients", "total_kb")
    )


def status_classes_by_hour(requests: DataFrame) -> DataFrame:
    """Compute hourly response counts by status class, and the server error rate."""
    status_classes = {
        f"status_{digit}xx": status_in_class(digit) for digit in (2, 3, 4, 5)
    }
    return (
        requests.where(F.col("datetime").isNotNull())
        .groupBy(times.hour_number("datetime").alias("hour_no"))
        .agg(
            F.count("*").alias("request_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in status_classes.items()
            ),
        )
        .select(
            times.hour_start("hour_no").alias("hour_start"),
            "request_count",
            *status_classes,
            (F.col("request_count") - sum(map(F.col, status_classes))).alias(
                "status_other"
            ),
            (F.col("status_5xx") / F.col("request_count")).alias("error_rate"),
        )
    )


def sizes_by_section(requests: DataFrame) -> DataFrame:
    """Compute volume, the share of 304 responses and exact size percentiles per site section."""
    histogram = requests.groupBy(
        section(F.col("request")).alias("section"),
        "size_in_kb",
        F.col("status_code").eqNullSafe(304).alias("not_modified"),
    ).count()
    row_count = F.col("count")
    return (
        rank_histogram(histogram, ["section"], "size_in_kb", _SIZE_BAND_KB)
        .groupBy("section")
        .agg(
            F.sum(row_count).alias("request_count"),
            (
                F.sum(row_count * F.col("not_modified").cast("int")) / F.sum(row_count)
            ).alias("not_modified_share"),
            total_kb(row_count * size_hundredths()).alias("total_kb"),
            *(
                percentile("size_in_kb", level).alias(f"p{level}_kb")
                for level in (50, 95, 99)
            ),
            F.max("size_in_kb").alias("max_kb"),
        )
    )


def hourly_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact distinct client counts per hour, overall and by method."""
    return distinct_clients_by_hour(read_requests(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, clients and volume by hour and method, with subtotals and a grand total."""
    return roll_up_traffic(read_requests(spark, data_dir))


def hourly_status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report responses by status class and the server error rate for each hour."""
    return status_classes_by_hour(read_requests(spark, data_dir))


def section_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact response-size percentiles and total volume for each site section."""
    return sizes_by_section(read_requests(spark, data_dir))


HOURLY_DISTINCT_CLIENTS_SQL = f"""
SELECT {sql.day_hour("datetime")} AS day_hour, count(*) AS count_of_records,
       count(*) FILTER (method IS NULL OR method NOT IN ('GET', 'POST', 'HEAD')) AS no_other,
       count(DISTINCT client_ip) AS distinct_clients,
       count(DISTINCT client_ip) FILTER (method = 'GET') AS get_clients,
       count(DISTINCT client_ip) FILTER (method = 'POST') AS post_clients,
       count(DISTINCT client_ip) FILTER (method = 'HEAD') AS head_clients
FROM cleansed_requests GROUP BY ALL
"""

TRAFFIC_ROLLUP_SQL = f"""
SELECT CASE grouping(day, hour, method)
            WHEN 0 THEN 'method' WHEN 1 THEN 'hour' WHEN 3 THEN 'day' ELSE 'total' END AS grain,
       day, hour, method, count(*) AS request_count,
       count(DISTINCT client_ip) AS distinct_clients, {sql.TOTAL_KB} AS total_kb
FROM (SELECT *, CAST(datetime AS DATE) AS day, CAST(hour(datetime) AS INT) AS hour
      FROM cleansed_requests WHERE datetime IS NOT NULL)
GROUP BY ROLLUP (day, hour, method) HAVING count(*) > 0
"""

HOURLY_STATUS_CLASSES_SQL = """
SELECT date_trunc('hour', datetime) AS hour_start, count(*) AS request_count,
       count(*) FILTER (status_code BETWEEN 200 AND 299) AS status_2xx,
       count(*) FILTER (status_code BETWEEN 300 AND 399) AS status_3xx,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS status_4xx,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS status_5xx,
       count(*) FILTER (coalesce(status_code, 0) NOT BETWEEN 200 AND 599) AS status_other,
       status_5xx / request_count AS error_rate
FROM cleansed_requests WHERE datetime IS NOT NULL GROUP BY hour_start
"""

SECTION_SIZE_PERCENTILES_SQL = f"""
SELECT section, request_count, not_modified_share, total_kb,
       sizes[(len(sizes) * 50 + 99) // 100] AS p50_kb,
       sizes[(len(sizes) * 95 + 99) // 100] AS p95_kb,
       sizes[(len(sizes) * 99 + 99) // 100] AS p99_kb, sizes[-1] AS max_kb
FROM (SELECT {sql.SECTION} AS section, count(*) AS request_count,
             count(*) FILTER (status_code = 304) / count(*) AS not_modified_share,
             {sql.TOTAL_KB} AS total_kb,
             list(size_in_kb ORDER BY size_in_kb) FILTER (size_in_kb IS NOT NULL) AS sizes
      FROM cleansed_requests GROUP BY section)
"""
