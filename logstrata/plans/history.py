"""Type 2 slowly changing dimension (SCD) tracking the user agents of each client IP."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions.times import from_epoch_seconds
from logstrata.operators.sequences import KeySequences
from logstrata.operators.sessions import client_events
from logstrata.plans.steps import step
from logstrata.sources.published import PublishedTable
from logstrata.sources.scratch import output_folder
from logstrata.sources.tables import read_requests

HISTORY_TABLE = "client_agent_history"


def build_agent_history(requests: DataFrame) -> DataFrame:
    """Return one row per run of a client's consecutive requests with the same user agent.

    Each version is valid until the next one starts; the current version has a null ``valid_to``.
    """
    events = client_events(requests).where(F.col("user_agent").isNotNull())
    runs = KeySequences(events, ["client_ip"], ["second", "row_id"]).runs("user_agent")
    return runs.select(
        "client_ip",
        F.col("run_no").alias("version_no"),
        "user_agent",
        from_epoch_seconds("start").alias("valid_from"),
        from_epoch_seconds("next_start").alias("valid_to"),
        F.col("rows").alias("request_count"),
    )


def client_agent_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish the user agent history of each client IP."""
    folder = f"{output_folder(spark, out_dir, 'history')}/agent_versions"
    table = PublishedTable(spark, HISTORY_TABLE, folder)
    with step(f"replace table {HISTORY_TABLE}"):
        return table.replace(build_agent_history(read_requests(spark, data_dir)))


CLIENT_AGENT_HISTORY_SQL = """
SELECT client_ip, version_no, user_agent, min(datetime) AS valid_from,
       lead(min(datetime)) OVER (PARTITION BY client_ip ORDER BY version_no) AS valid_to,
       count(*) AS request_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client_ip ORDER BY datetime, row_id)
                AS version_no
      FROM (SELECT *, user_agent IS DISTINCT FROM lag(user_agent) OVER (
                          PARTITION BY client_ip ORDER BY datetime, row_id) AS starts
            FROM cleansed_requests
            WHERE client_ip IS NOT NULL AND datetime IS NOT NULL AND user_agent IS NOT NULL))
GROUP BY client_ip, version_no, user_agent
"""
