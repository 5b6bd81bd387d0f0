"""Build the hourly report directly from log lines, when the intermediate layers aren't needed.

Only the request key columns are parsed and shuffled, and no intermediate data is persisted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logstrata import plain_sql as sql
from logstrata.operators.cleaning import parse_times, tidy_texts
from logstrata.operators.hourly import count_across_devices
from logstrata.operators.parsing import parse_lines
from logstrata.schemas import REQUEST_KEY_WITH_URL, REQUEST_KEY
from logstrata.sources.tables import read_access_lines


def count_lines_by_hour(
    lines: DataFrame, keys: Sequence[str] = REQUEST_KEY, *, utc: bool = False
) -> DataFrame:
    """Deduplicate lines on ``keys`` and build the hourly across-device report.

    With the default arguments, the result matches the layered pipeline's output.
    """
    records = parse_lines(lines, keys).select(*keys).distinct()
    return count_across_devices(parse_times(tidy_texts(records), utc=utc))


def direct_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per hour from log lines in one query plan, without persisting any layer."""
    return count_lines_by_hour(read_access_lines(spark, data_dir))


def utc_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct requests per UTC hour, so servers in different time zones are comparable.

    The deduplication key includes the URL.
    """
    return count_lines_by_hour(
        read_access_lines(spark, data_dir), REQUEST_KEY_WITH_URL, utc=True
    )


DIRECT_HOURLY_REPORT_SQL = f"""
SELECT {sql.day_hour(sql.log_time("datetime"))} AS day_hour, count(client_ip) AS no_of_clients,
       count(*) AS count_of_records, {sql.METHOD_COUNTS}
FROM (SELECT {sql.trim_to_null("COLUMNS(*)")}
      FROM (SELECT DISTINCT client_ip, datetime, method FROM {sql.PARSED_LINES}))
GROUP BY day_hour
"""

UTC_HOURLY_REPORT_SQL = f"""
SELECT {sql.day_hour("utc")} AS day_hour, count(client_ip) AS no_of_clients,
       count(*) AS count_of_records, {sql.METHOD_COUNTS}
FROM (SELECT *, {sql.log_time("datetime")} - to_minutes({sql.offset_minutes("datetime")}) AS utc
      FROM (SELECT {sql.trim_to_null("COLUMNS(*)")}
            FROM (SELECT DISTINCT client_ip, datetime, method, request FROM {sql.PARSED_LINES})))
GROUP BY day_hour
"""
