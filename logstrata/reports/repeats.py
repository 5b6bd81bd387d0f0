"""Duplicate request reports that extend the raw layer's deduplication key with the URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.operators.dedup import deduplicate_by_key
from logstrata.operators.parsing import parse_matching_lines
from logstrata.schemas import REQUEST_KEY_WITH_URL, REQUEST_KEY
from logstrata.sources.tables import read_access_lines


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by request key and URL, keeping the earliest arrival and counting its copies."""
    requests = parse_matching_lines(lines, REQUEST_KEY_WITH_URL).drop("value")
    return deduplicate_by_key(
        requests, REQUEST_KEY_WITH_URL, ("arrived_at", "line_id"), copies="copies"
    )


def find_requests_lost_to_dedup(lines: DataFrame) -> DataFrame:
    """Find clients whose same-second requests for different URLs the raw layer deduplicates."""
    return (
        parse_matching_lines(lines, REQUEST_KEY_WITH_URL)
        .groupBy(*REQUEST_KEY_WITH_URL)
        .agg(F.count("*").alias("lines"))
        .groupBy(*REQUEST_KEY)
        .agg(F.sum("lines").alias("lines"), F.count("*").alias("urls"))
        .groupBy("client_ip")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("urls").alias("distinct_requests"),
            F.count("*").alias("kept_rows"),
        )
        .withColumn("lost_requests", F.col("distinct_requests") - F.col("kept_rows"))
        .where(F.col("lost_requests") > 0)
    )


def dedup_with_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered lines but keep different URLs fetched in the same second."""
    return deduplicate_lines(read_access_lines(spark, data_dir))


def dedup_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clients lose distinct requests because the deduplication key omits the URL."""
    return find_requests_lost_to_dedup(read_access_lines(spark, data_dir))


DEDUP_WITH_REQUEST_SQL = f"""
SELECT line_id, server, arrived_at, client_ip, datetime, method, request,
       count(*) OVER (PARTITION BY client_ip, datetime, method, request) AS copies
FROM {sql.MATCHED_LINES}
QUALIFY row_number() OVER (
    PARTITION BY client_ip, datetime, method, request ORDER BY arrived_at, line_id) = 1
"""

DEDUP_LOSS_AUDIT_SQL = f"""
SELECT client_ip, count(*) AS line_count,
       count(DISTINCT (datetime, method, request)) AS distinct_requests,
       count(DISTINCT (datetime, method)) AS kept_rows,
       distinct_requests - kept_rows AS lost_requests
FROM {sql.MATCHED_LINES} GROUP BY client_ip HAVING lost_requests > 0
"""
