"""Line-level field extraction, for users who need more detail than the pipeline layers retain."""

from pyspark.sql import DataFrame, SparkSession

from logstrata import plain_sql as sql
from logstrata.operators.cleaning import clean_fields
from logstrata.operators.parsing import (
    LINE_FIELDS,
    parse_matching_lines,
    parse_full_lines,
    parse_lines,
    with_repaired_times,
)
from logstrata.sources.tables import read_access_lines, read_table


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line into its eight raw fields, without dropping any lines."""
    return parse_lines(read_access_lines(spark, data_dir)).select(
        "line_id", *LINE_FIELDS
    )


def parse_full_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full log format, including user names, escapes and the forwarded-for field."""
    return parse_full_lines(
        read_access_lines(spark, data_dir).select("line_id", "value")
    )


def repair_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw layer's timestamps leniently and convert them to UTC."""
    repaired = with_repaired_times(read_table(spark, data_dir, "raw_requests"))
    return repaired.select("row_id", "local_time", "offset_minutes", "utc_time")


def clean_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the fields of every well-formed line, without deduplicating requests."""
    lines = read_access_lines(spark, data_dir)
    return clean_fields(parse_matching_lines(lines).select("line_id", *LINE_FIELDS))


EXTRACT_FIELDS_SQL = f"SELECT line_id, {', '.join(LINE_FIELDS)} FROM {sql.PARSED_LINES}"

PARSE_FULL_FORMAT_SQL = r"""
WITH items AS (
    SELECT line_id, regexp_extract(value,
        '^ *([^ ]+) [^ ]+ ([^ ]+) \[([^\]]*)\] "((?:[^"\\]|\\.)*)" ([^ ]+) ([^ ]+)'
        || ' "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"(?: "((?:[^"\\]|\\.)*)")?',
        ['ip', 'who', 'stamp', 'line', 'status', 'size', 'referer', 'agent', 'forwarded']) AS i
    FROM access_lines),
texts AS (
    SELECT line_id, i.ip AS client_ip, i.who AS user_name, i.stamp AS datetime,
           if(len(words) > 2, words[1], NULL) AS method,
           if(len(words) > 2, array_to_string(words[2:-2], ' '), NULL) AS request,
           if(len(words) > 2, words[-1], NULL) AS protocol,
           i.status AS status, i.size AS size, replace(i.referer, '\"', '"') AS referer,
           replace(i.agent, '\"', '"') AS user_agent,
           replace(i.forwarded, '\"', '"') AS forwarded_for
    FROM (SELECT *, string_split(replace(i.line, '\"', '"'), ' ') AS words FROM items)
    WHERE i.ip <> '')
SELECT line_id, client_ip, user_name, datetime, method, request, protocol,
       if(regexp_full_match(status, '[0-9]+'), try_cast(status AS INT), NULL) AS status_code,
       if(regexp_full_match(size, '[0-9]+'), try_cast(size AS BIGINT), NULL) AS size_bytes,
       referer, user_agent, forwarded_for
FROM (SELECT line_id, nullif(nullif(COLUMNS(* EXCLUDE line_id), ''), '-') FROM texts)
"""

REPAIR_TIMESTAMPS_SQL = rf"""
SELECT row_id,
       CASE WHEN regexp_full_match(stamp, '\d\d?/[A-Za-z]{{3}}/\d{{4}}:0?\d?\d:\d\d:[0-5]\d')
            THEN try_strptime(regexp_replace(stamp, ':0(\d\d:)', ':\1'), '%d/%b/%Y:%H:%M:%S')
       END AS local_time,
       {sql.offset_minutes("datetime")} AS offset_minutes,
       local_time - to_minutes(offset_minutes) AS utc_time
FROM (SELECT *, regexp_replace(split_part(datetime, ' ', 1), '^([A-Za-z]+)/(\d+)/', '\2/\1/')
                AS stamp
      FROM raw_requests)
"""

CLEAN_LINE_FIELDS_SQL = f"""
SELECT line_id, {sql.dash_to_na("client_ip")} AS client_ip,
       {sql.dash_to_na("datetime")} AS datetime, {sql.dash_to_na("method")} AS method,
       {sql.strip_punctuation("request")} AS request,
       {sql.dash_to_na("status_code")} AS status_code, {sql.SIZE_IN_KB} AS size_in_kb,
       {sql.dash_to_na("referer")} AS referer, {sql.dash_to_na("user_agent")} AS user_agent
FROM {sql.MATCHED_LINES}
"""
