"""Session and page navigation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions.sizes import size_hundredths, total_kb
from logstrata.functions.urls import is_page_view
from logstrata.operators.joins import LookupTable, salt
from logstrata.operators.sequences import KeySequences
from logstrata.operators.sessions import (
    SESSION_GAP,
    activity_spans,
    client_events,
    merge_spans,
    span_times,
)
from logstrata.sources.scratch import materialize
from logstrata.sources.tables import read_requests
from logstrata.website import SHOP, Website


def sessionize_requests(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per client session, splitting on inactivity longer than ``gap`` seconds."""
    sort_key = F.struct("second", "row_id", "request")
    spans = activity_spans(
        client_events(requests),
        gap,
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.sum(size_hundredths()).alias("volume"),
    )
    sessions = merge_spans(
        spans,
        gap,
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        total_kb("volume").alias("total_kb"),
    )
    return sessions.select(
        "client_ip",
        "session_no",
        *span_times(),
        F.col("first.request").alias("first_request"),
        F.col("last.request").alias("last_request"),
        F.col("events").alias("request_count"),
        "total_kb",
    )


def bounces_by_landing_page(requests: DataFrame, site: Website = SHOP) -> DataFrame:
    """Aggregate sessions, single-page bounces, and mean depth and duration by landing page."""
    page_views = F.col("request_count")
    return (
        sessionize_requests(requests.where(is_page_view(F.col("request"), site)))
        .groupBy(F.col("first_request").alias("landing_page"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(page_views == 1).alias("bounces"),
            (F.count_if(page_views == 1) / F.count("*")).alias("bounce_rate"),
            F.avg(page_views).alias("avg_page_views"),
            F.avg((F.col("ended_at") - F.col("started_at")).cast("long")).alias(
                "avg_duration_s"
            ),
        )
    )


def get_page_transitions(requests: DataFrame, site: Website = SHOP) -> DataFrame:
    """Pair each page view with the next; ``to_page`` and ``to_second`` are null at session end."""
    views = client_events(requests).where(is_page_view(F.col("request"), site))
    paired = KeySequences(views, ["client_ip"], ["second", "row_id"]).with_next(
        "request", "second"
    )
    is_same_session = F.col("next_second") - F.col("second") <= SESSION_GAP
    return paired.select(
        F.col("request").alias("from_page"),
        F.when(is_same_session, F.col("next_request")).alias("to_page"),
        F.when(is_same_session, F.col("next_second")).alias("to_second"),
    )


def count_page_transitions(requests: DataFrame, site: Website = SHOP) -> DataFrame:
    """Return transition counts and shares per source page. A null ``to_page`` is an exit."""
    pairs = get_page_transitions(requests, site).groupBy("from_page", "to_page")
    counts = materialize(pairs.agg(F.count("*").alias("moves")))
    totals = counts.groupBy("from_page").agg(F.sum("moves").alias("all_moves"))
    joined = LookupTable.scanned(totals).join_to(counts, ["from_page"], salt("to_page"))
    return joined.select(
        *counts.columns, (F.col("moves") / F.col("all_moves")).alias("move_share")
    )


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests with a 30-minute inactivity timeout."""
    return sessionize_requests(read_requests(spark, data_dir))


def landing_page_bounces(
    spark: SparkSession, data_dir: str, site: Website = SHOP
) -> DataFrame:
    """Report session count, bounces and average duration per landing page."""
    return bounces_by_landing_page(read_requests(spark, data_dir), site=site)


def page_transitions(
    spark: SparkSession, data_dir: str, site: Website = SHOP
) -> DataFrame:
    """Count page-to-page transitions and exits."""
    return count_page_transitions(read_requests(spark, data_dir), site=site)


CLIENT_SESSIONS_SQL = f"""
SELECT client_ip, session_no, min(datetime) AS started_at, max(datetime) AS ended_at,
       first(request ORDER BY datetime, row_id) AS first_request,
       last(request ORDER BY datetime, row_id) AS last_request,
       count(*) AS request_count, {sql.TOTAL_KB} AS total_kb
FROM {sql.sessions("cleansed_requests")} GROUP BY ALL
"""

LANDING_PAGE_BOUNCES_SQL = f"""
SELECT landing_page, count(*) AS sessions, count(*) FILTER (views = 1) AS bounces,
       bounces / sessions AS bounce_rate, avg(views) AS avg_page_views,
       avg(seconds) AS avg_duration_s
FROM (SELECT first(request ORDER BY datetime, row_id) AS landing_page, count(*) AS views,
             date_diff('second', min(datetime), max(datetime)) AS seconds
      FROM {sql.sessions(sql.PAGE_VIEWS)} GROUP BY client_ip, session_no)
GROUP BY landing_page
"""

PAGE_TRANSITIONS_SQL = f"""
SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share
FROM (SELECT request AS from_page,
             CASE WHEN date_diff('second', datetime, lead(datetime) OVER views) <= 1800
                  THEN lead(request) OVER views END AS to_page
      FROM {sql.PAGE_VIEWS} WHERE client_ip IS NOT NULL AND datetime IS NOT NULL
      WINDOW views AS (PARTITION BY client_ip ORDER BY datetime, row_id))
GROUP BY from_page, to_page
"""
