"""DuckDB fragments shared by the ``*_SQL`` reference queries that tests check results against."""

from logstrata.functions.log_format import LINE_GROUPS, LINE_PATTERN
from logstrata.functions.urls import REQUEST_PUNCTUATION


def log_time(text: str) -> str:
    """Return SQL that strictly parses the timestamp before the first space."""
    pattern = "^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]( |$)"
    ts = f"try_strptime(left({text}, 20), '%d/%b/%Y:%H:%M:%S')"
    return f"(CASE WHEN regexp_matches({text}, '{pattern}') AND year({ts}) > 0 THEN {ts} END)"


def offset_minutes(text: str) -> str:
    """Return SQL that parses the UTC offset after the first space as minutes, null if invalid."""
    minutes = f"(try_cast({text}[-4:-3] AS INT) * 60 + try_cast({text}[-2:] AS INT))"
    is_valid = f"regexp_full_match({text}, '[^ ]* [+-][0-9][0-9][0-5][0-9]') AND {minutes} <= 1080"
    return f"(CASE WHEN {is_valid} THEN if({text}[-5] = '-', -1, 1) * {minutes} END)"


def day_hour(timestamp: str) -> str:
    """Return SQL that formats a timestamp as the date and hour label of the hourly reports."""
    return f"(CAST({timestamp} AS DATE) || ' ' || hour({timestamp}))"


def trim_to_null(text: str) -> str:
    """Return SQL that trims surrounding whitespace and converts empty strings to null."""
    whitespace = " || ".join(f"chr({code})" for code in (32, 9, 10, 11, 12, 13))
    return f"nullif(trim({text}, {whitespace}), '')"


def dash_to_na(text: str) -> str:
    """Return SQL that replaces a ``-`` placeholder with ``NA``."""
    return f"if({text} = '-', 'NA', {text})"


def strip_punctuation(url: str) -> str:
    """Return SQL that strips punctuation from a URL to match the format stored in the layers."""
    return f"regexp_replace({url}, '{REQUEST_PUNCTUATION}', '', 'g')"


def sessions(relation: str, gap: int = 1800) -> str:
    """Return a subquery of the rows with a client IP and timestamp, adding ``session_no``."""
    return f"""(
        SELECT *, CAST(sum(starts) OVER (PARTITION BY client_ip ORDER BY datetime, row_id)
                       AS BIGINT) AS session_no
        FROM (SELECT *, CAST(coalesce(date_diff('second', lag(datetime) OVER (
                  PARTITION BY client_ip ORDER BY datetime, row_id), datetime) > {gap}, true)
                  AS INT) AS starts
              FROM {relation} WHERE client_ip IS NOT NULL AND datetime IS NOT NULL))"""


_GROUPS = ", ".join(
    f"regexp_extract(value, '{LINE_PATTERN}', {group_index}) AS {name}"
    for group_index, name in enumerate(LINE_GROUPS, start=1)
)
PARSED_LINES = f"(SELECT *, {_GROUPS} FROM access_lines)"
MATCHED_LINES = (
    f"(SELECT * FROM {PARSED_LINES} WHERE regexp_matches(value, '{LINE_PATTERN}'))"
)

LOGGED_LINES = rf"""(
    SELECT *, {log_time("stamp")} - to_minutes({offset_minutes("stamp")}) AS logged_at
    FROM (SELECT *, regexp_extract(value, '^[^\[]*\[([^\]]*)\]', 1) AS stamp FROM access_lines)
    WHERE logged_at IS NOT NULL)"""

SIZE_IN_KB = """(CASE WHEN isfinite(try_cast(size AS DOUBLE))
    THEN round(try_cast(size AS DOUBLE) / 1024, 2) END)"""
TOTAL_KB = "CAST(coalesce(sum(CAST(size_in_kb AS DECIMAL(18, 2))), 0) AS DOUBLE)"
SECTION = "(CASE WHEN starts_with(request, '/') THEN split_part(request, '/', 2) END)"

METHOD_COUNTS = """count(*) FILTER (method = 'GET') AS no_get,
    count(*) FILTER (method = 'POST') AS no_post,
    count(*) FILTER (method = 'HEAD') AS no_head"""

ALL_DELIVERIES = """(
    SELECT *, CAST(0 AS BIGINT) AS batch_no FROM cleansed_requests
    UNION ALL BY NAME SELECT * FROM late_requests)"""

PAGE_VIEWS = """(SELECT * FROM cleansed_requests
    WHERE NOT starts_with(request, '/static/') AND NOT starts_with(request, '/image/'))"""

HOURLY_SERIES = """(
    SELECT hour_start, count(datetime) AS request_count
    FROM (SELECT unnest(generate_series(date_trunc('hour', min(datetime)), max(datetime),
                                        INTERVAL 1 HOUR)) AS hour_start FROM cleansed_requests)
    LEFT JOIN cleansed_requests ON date_trunc('hour', datetime) = hour_start
    GROUP BY hour_start)"""
