"""Explicit schemas for the input tables and layers, so reads can skip schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


TEXT_LINES = _struct(value=_TEXT)
ACCESS_LINES = _struct(line_id=_LONG, server=_TEXT, arrived_at=_TIME, value=_TEXT)

RAW_REQUESTS = _struct(
    row_id=_TEXT,
    client_ip=_TEXT,
    datetime=_TEXT,
    method=_TEXT,
    request=_TEXT,
    status_code=_TEXT,
    size_in_kb=_TEXT,
    referer=_TEXT,
    user_agent=_TEXT,
)

_CLEANSED_FIELDS = {
    "client_ip": _TEXT,
    "datetime": _TIME,
    "method": _TEXT,
    "request": _TEXT,
    "status_code": _INT,
    "size_in_kb": _DOUBLE,
    "referer": _TEXT,
    "user_agent": _TEXT,
    "referer_present": _TEXT,
}
CLEANSED_REQUESTS = _struct(row_id=_LONG, **_CLEANSED_FIELDS)
LATE_REQUESTS = _struct(row_id=_LONG, batch_no=_LONG, **_CLEANSED_FIELDS)
# Cleansed CSV may contain non-numeric status codes and timestamps with a time zone, which is
# ignored. Both columns are read as strings and cast afterwards.
CLEANSED_CSV = _struct(
    row_id=_LONG, **_CLEANSED_FIELDS | {"datetime": _TEXT, "status_code": _TEXT}
)

TABLES = {
    "access_lines": ACCESS_LINES,
    "raw_requests": RAW_REQUESTS,
    "cleansed_requests": CLEANSED_REQUESTS,
    "late_requests": LATE_REQUESTS,
    "bot_labels": _struct(client_ip=_TEXT, is_bot=_FLAG, reviewed_at=_TIME),
    "erasure_requests": _struct(erasure_id=_LONG, client_ip=_TEXT, requested_at=_TIME),
    "template_lines": _struct(line_no=_LONG, value=_TEXT),
    "ip_blocks": _struct(
        block_id=_LONG,
        first_ip=_LONG,
        last_ip=_LONG,
        network=_TEXT,
        network_kind=_TEXT,
        country=_TEXT,
    ),
    "agent_rules": _struct(
        rule_id=_LONG, marker=_TEXT, agent_family=_TEXT, is_bot=_FLAG
    ),
}

# Deduplication key for requests. The URL is deliberately excluded.
REQUEST_KEY = ("client_ip", "datetime", "method")
REQUEST_KEY_WITH_URL = (*REQUEST_KEY, "request")

# Maps internal column names to those used in published layer files and tables.
PUBLISHED_NAMES = {
    "client_ip": "client/ip",
    "size_in_kb": "size_in_KB",
    "referer_present": "referer_present(Y/N)",
}
