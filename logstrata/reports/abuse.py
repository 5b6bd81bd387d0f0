"""Detect abusive clients: rate limit breaches, brute-force logins, path scanning and polling."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions import times
from logstrata.functions.http import status_in_class
from logstrata.operators.asof import asof_join_forward
from logstrata.operators.joins import salt, salted_join
from logstrata.operators.sequences import KeySequences
from logstrata.operators.series import with_trailing_window
from logstrata.operators.sessions import (
    activity_spans,
    client_events,
    merge_spans,
    span_times,
)
from logstrata.sources.scratch import materialize
from logstrata.sources.tables import read_requests
from logstrata.website import SHOP, Website


def find_clients_over_limit(
    requests: DataFrame, limit: int = 20, window_s: int = 60
) -> DataFrame:
    """Return clients exceeding ``limit`` requests in any sliding window of ``window_s`` seconds."""

    def rolling_load(window: WindowSpec) -> dict[str, Column]:
        return {"load": F.sum("count").over(window.rangeBetween(1 - window_s, 0))}

    per_second = client_events(requests).groupBy("client_ip", "second").count()
    peak = F.min(F.struct(-F.col("load"), "second"))
    return (
        with_trailing_window(
            per_second, "second", window_s - 1, rolling_load, keys=["client_ip"]
        )
        .where(F.col("load") > limit)
        .groupBy("client_ip")
        .agg(
            F.sum("count").alias("rows_over_limit"),
            times.from_epoch_seconds(F.min("second")).alias("first_breach_at"),
            F.max("load").alias("peak_load"),
            times.from_epoch_seconds(peak["second"]).alias("peak_at"),
        )
    )


def find_failed_login_bursts(
    requests: DataFrame, min_failures: int = 5, gap_s: int = 300, site: Website = SHOP
) -> DataFrame:
    """Return each client's bursts of failed logins spaced at most ``gap_s`` seconds apart.

    ``success_at`` is the first successful login within ``gap_s`` seconds after the burst, if any.
    """
    is_login = (F.col("method") == "POST") & (F.col("request") == site.login)
    logins = materialize(
        client_events(requests)
        .where(is_login)
        .select("client_ip", "second", "status_code")
    )
    bursts = (
        merge_spans(
            activity_spans(logins.where(F.col("status_code") == 401), gap_s), gap_s
        )
        .where(F.col("events") >= min_failures)
        .withColumn("second", F.col("last_second"))
    )
    successes = logins.where(status_in_class(2, 3))
    return asof_join_forward(
        bursts, successes, ["client_ip"], (0, gap_s), "first_second"
    ).select(
        "client_ip",
        *span_times(),
        F.col("events").alias("failures"),
        times.from_epoch_seconds("mark_second").alias("success_at"),
    )


def find_scanning_clients(requests: DataFrame, min_paths: int = 5) -> DataFrame:
    """Return the clients that appear to be scanning paths, per day.

    A client is flagged if it gets a 403 or 404 on at least ``min_paths`` distinct paths and on at
    least half of its requests. ``never_served_paths`` counts those paths that never returned a
    2xx or 3xx to any client.
    """
    keys = ["day", "client_ip"]
    is_refused = F.col("status_code").isin(403, 404)
    path_counts = materialize(
        client_events(requests)
        .withColumns(
            {"day": F.to_date("datetime"), "path": F.when(is_refused, F.col("request"))}
        )
        .groupBy(*keys, "path")
        .agg(F.count("*").alias("requests"), F.count_if(is_refused).alias("refusals"))
    )
    served = (
        requests.where(status_in_class(2, 3))
        .select(F.col("request").alias("path"))
        .distinct()
    )
    probes = path_counts.select(*keys, "path").dropna()
    matched = salted_join(probes, served, ["path"], salt(*keys)).withColumnRenamed(
        "path", "served"
    )
    return (
        path_counts.unionByName(matched, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("refusals").alias("refused_count"),
            F.count("path").alias("refused_paths"),
            (F.count("path") - F.count("served")).alias("never_served_paths"),
        )
        .where(F.col("refused_paths") >= min_paths)
        .where(2 * F.col("refused_count") >= F.col("request_count"))
    )


def find_polling_clients(
    requests: DataFrame, min_gaps: int = 8, ratio: float = 0.75
) -> DataFrame:
    """Return the client and URL pairs with requests at a regular interval.

    A pair needs at least ``min_gaps`` nonzero gaps between requests, and the most common gap must
    account for at least ``ratio`` of them.
    """
    keys = ["client_ip", "request"]
    events = client_events(requests).where(F.col("request").isNotNull())
    return (
        KeySequences(events, keys, ["second", "row_id"])
        .with_next("second")
        .withColumn("gap", F.col("next_second") - F.col("second"))
        .where(F.col("gap") > 0)
        .groupBy(*keys, "gap")
        .count()
        .groupBy(keys)
        .agg(
            F.sum("count").alias("gap_count"),
            F.min(F.struct(-F.col("count"), "gap"))["gap"].alias("period_s"),
            F.max("count").alias("regular_gaps"),
        )
        .where(F.col("gap_count") >= min_gaps)
        .where(F.col("regular_gaps") >= ratio * F.col("gap_count"))
    )


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that exceed 20 requests in any 60-second sliding window."""
    return find_clients_over_limit(read_requests(spark, data_dir))


def login_guessing(
    spark: SparkSession, data_dir: str, site: Website = SHOP
) -> DataFrame:
    """Find bursts of failed logins from one IP address, and whether a successful login followed."""
    return find_failed_login_bursts(read_requests(spark, data_dir), site=site)


def path_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients that probe many missing or forbidden paths in a day."""
    return find_scanning_clients(read_requests(spark, data_dir))


def periodic_pollers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that fetch one URL at a fixed interval, such as monitors."""
    return find_polling_clients(read_requests(spark, data_dir))


RATE_LIMIT_BREACHES_SQL = """
SELECT client_ip, count(*) AS rows_over_limit, min(datetime) AS first_breach_at,
       max(recent) AS peak_load, first(datetime ORDER BY recent DESC, datetime) AS peak_at
FROM (SELECT *, count(*) OVER (PARTITION BY client_ip ORDER BY datetime
                               RANGE INTERVAL 59 SECOND PRECEDING) AS recent
      FROM cleansed_requests WHERE client_ip IS NOT NULL AND datetime IS NOT NULL)
WHERE recent > 20 GROUP BY client_ip
"""

LOGIN_GUESSING_SQL = f"""
WITH logins AS (SELECT * FROM cleansed_requests WHERE method = 'POST' AND request = '/login'),
failed AS (SELECT * FROM logins WHERE status_code = 401)
SELECT *, (SELECT min(datetime) FROM logins
           WHERE logins.client_ip = burst.client_ip AND status_code BETWEEN 200 AND 399
             AND datetime BETWEEN ended_at AND ended_at + INTERVAL 300 SECOND) AS success_at
FROM (SELECT client_ip, min(datetime) AS started_at, max(datetime) AS ended_at,
             count(*) AS failures
      FROM {sql.sessions("failed", 300)} GROUP BY client_ip, session_no HAVING failures >= 5) burst
"""

PATH_SCANNERS_SQL = """
SELECT CAST(datetime AS DATE) AS day, client_ip, count(*) AS request_count,
       count(*) FILTER (refused) AS refused_count,
       count(DISTINCT request) FILTER (refused) AS refused_paths,
       count(DISTINCT request) FILTER (refused AND served = 0) AS never_served_paths
FROM (SELECT *, status_code IN (403, 404) AS refused,
             count(*) FILTER (status_code BETWEEN 200 AND 399) OVER (PARTITION BY request) AS served
      FROM cleansed_requests)
WHERE client_ip IS NOT NULL AND datetime IS NOT NULL
GROUP BY day, client_ip HAVING refused_paths >= 5 AND 2 * refused_count >= request_count
"""

PERIODIC_POLLERS_SQL = """
WITH gaps AS (
    SELECT client_ip, request, date_diff('second', lag(datetime) OVER (
               PARTITION BY client_ip, request ORDER BY datetime), datetime) AS gap
    FROM (SELECT DISTINCT client_ip, request, datetime FROM cleansed_requests
          WHERE client_ip IS NOT NULL AND request IS NOT NULL AND datetime IS NOT NULL))
SELECT client_ip, request, count(*) AS gap_count,
       first(gap ORDER BY same DESC, gap) AS period_s, max(same) AS regular_gaps
FROM (SELECT *, count(*) OVER (PARTITION BY client_ip, request, gap) AS same
      FROM gaps WHERE gap IS NOT NULL)
GROUP BY client_ip, request HAVING gap_count >= 8 AND 4 * regular_gaps >= 3 * gap_count
"""
