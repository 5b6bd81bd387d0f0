"""Column expressions for timestamps.

All timestamps are wall-clock ``timestamp_ntz`` values. Spark's ``date_trunc``, ``date_format`` and
``unix_timestamp`` convert such values through the session time zone, which shifts those that fall
into a daylight-saving gap. The expressions here use interval arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrata.functions.text import matches_whole

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
HOURS_PER_WEEK = 7 * 24

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
# dd/MMM/yyyy:HH:mm:ss. Excludes the nonexistent year 0, which Spark would accept.
_STRICT_TIME = "[0-9]{2}/[A-Za-z]{3}/(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]"
_LENIENT_TIME = (
    r"^(?:[0-9]{1,2}/[A-Za-z]{3}|[A-Za-z]{3}/[0-9]{1,2})"
    r"/(?!0000)[0-9]{4}:[0-9]{1,3}:[0-9]{2}:[0-5][0-9](?: |\z)"
)
_OFFSET = "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"
_BRACKETED_LENGTH = len("[dd/MMM/yyyy:HH:mm:ss +hhmm]")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_seconds(time: Column | str) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return ((F.col(time) if isinstance(time, str) else time) - _epoch()).cast("long")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return _epoch() + seconds.cast("interval second")


def hour_number(time: Column | str) -> Column:
    """Return whole hours since the epoch, a cheap key for grouping and arithmetic."""
    return F.floor(epoch_seconds(time) / HOUR)


def hour_start(epoch_hour_col: str) -> Column:
    """Convert an :func:`hour_number` to the timestamp at the start of that hour."""
    return from_epoch_seconds(F.col(epoch_hour_col) * HOUR)


def day_hour(time: Column) -> Column:
    """Format a timestamp as an hourly report label: date and unpadded hour, as in 2024-02-12 3."""
    return F.concat(
        F.to_date(time).cast("string"), F.lit(" "), F.hour(time).cast("string")
    )


def date_from_label(label: Column | str) -> Column:
    """Extract the date from a :func:`day_hour` label."""
    return F.substring_index(label, " ", 1).cast("date")


def week_start(time: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(time), "week")


def _month_number(name: Column) -> Column:
    return F.find_in_set(F.lower(name), F.lit(_MONTHS))


def _number_at(text: Column, position: int, length: int = 2) -> Column:
    return F.substring(text, position, length).try_cast("int")


def _parse_time_at(text: Column, start: int) -> Column:
    """Parse the well-formed timestamp at position ``start``; null if a field is out of range."""
    spans = ((0, 2), (3, 3), (7, 4), (12, 8))
    day, month, year, time = (
        F.substring(text, start + offset, length) for offset, length in spans
    )
    date = F.concat_ws("-", year, _month_number(month).cast("string"), day)
    return F.concat_ws(" ", date, time).try_cast("timestamp_ntz")


def _parse_offset_at(text: Column, start: int) -> Column:
    """Parse the UTC offset whose sign is at position ``start`` into minutes."""
    sign = F.when(F.substring(text, start, 1) == "-", -1).otherwise(1)
    return sign * (_number_at(text, start + 1) * 60 + _number_at(text, start + 3))


def parse_log_time(text: Column) -> Column:
    """Parse the text before the first space strictly as ``dd/MMM/yyyy:HH:mm:ss``.

    Month names are English and case-insensitive. Malformed or out-of-range timestamps return null
    regardless of the session's ANSI mode and parser policy. Anything after the space is ignored.
    """
    return F.when(text.rlike(rf"^{_STRICT_TIME}(?: |\z)"), _parse_time_at(text, 1))


def extract_bracketed_timestamp(line: Column) -> Column:
    """Extract a line's fixed-width timestamp field, from the first ``[`` to the expected ``]``."""
    return F.substring(line, F.instr(line, "["), _BRACKETED_LENGTH)


def parse_utc_epoch_seconds(text: Column) -> Column:
    """Parse :func:`extract_bracketed_timestamp` output to UTC epoch seconds; null if invalid."""
    utc_seconds = (
        epoch_seconds(_parse_time_at(text, 2)) - _parse_offset_at(text, 23) * MINUTE
    )
    return F.when(text.rlike(rf"^\[{_STRICT_TIME} {_OFFSET}\]"), utc_seconds)


def lenient_time_parts(text: Column) -> Column:
    """Split a timestamp into parts, allowing swapped day/month and irregular day/hour padding."""
    return F.when(text.rlike(_LENIENT_TIME), F.split(text, "[/: ]", 7))


def time_from_parts(parts: Column) -> Column:
    """Build a timestamp from :func:`lenient_time_parts` output; null if it is invalid."""
    is_month_first = F.length(parts[0]) == 3
    return F.try_make_timestamp_ntz(
        parts[2].try_cast("int"),
        _month_number(F.when(is_month_first, parts[0]).otherwise(parts[1])),
        F.when(is_month_first, parts[1]).otherwise(parts[0]).try_cast("int"),
        *(parts[index].try_cast("int") for index in (3, 4, 5)),
    )


def offset_minutes(text: Column) -> Column:
    """Parse all text after the first space as a ``[+-]hhmm`` UTC offset up to 18 h; else null."""
    return F.when(matches_whole(text, f"[^ ]*+ {_OFFSET}"), _parse_offset_at(text, -5))


def to_utc(local_time: Column, offset: Column) -> Column:
    """Convert a local timestamp to UTC using its offset in minutes."""
    return local_time - offset.cast("interval minute")
