"""Parse log lines into fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions import log_format, times
from logstrata.functions.text import DASH, try_cast_digits

LINE_FIELDS = tuple(name for name in log_format.LINE_GROUPS if name != "protocol")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter above it. It can't do so through a
    generator, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def parse_lines(lines: DataFrame, fields: Sequence[str] = LINE_FIELDS) -> DataFrame:
    """Extract ``fields`` verbatim from ``value`` as columns; all are empty for malformed lines."""
    parsed = with_column_evaluated_once(
        lines, "_fields", log_format.line_fields(F.col("value"), fields)
    )
    field_cols = {name: F.col("_fields")[index] for index, name in enumerate(fields)}
    return parsed.withColumns(field_cols).drop("_fields")


def parse_matching_lines(
    lines: DataFrame, fields: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Apply :func:`parse_lines` and drop malformed lines."""
    return parse_lines(lines, fields).where(F.col(fields[0]) != "")


def with_logged_second(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid bracketed timestamp and offset, adding it as UTC epoch seconds.

    The rest of the line may be malformed.
    """
    extracted = lines.withColumn(
        "_stamp", times.extract_bracketed_timestamp(F.col("value"))
    )
    parsed = with_column_evaluated_once(
        extracted, "logged_second", times.parse_utc_epoch_seconds(F.col("_stamp"))
    )
    return parsed.where(F.col("logged_second").isNotNull()).drop("_stamp")


def parse_full_lines(lines: DataFrame) -> DataFrame:
    """Parse the full combined log format, which the raw layer's pattern only approximates.

    Supports user names, empty fields, escaped quotes, spaces in the URL and the forwarded address.
    Empty fields and dashes become null; lines that still fail to parse are dropped.
    """
    fields = {
        name: F.col("_items")[index]
        for index, name in enumerate(log_format.FULL_GROUPS)
    }

    def null_if_missing(text: Column) -> Column:
        return F.when(~text.isin("", DASH), text)

    def unescape(name: str) -> Column:
        return F.replace(null_if_missing(fields[name]), F.lit('\\"'), F.lit('"'))

    request_parts = log_format.extract_leading_groups(
        unescape("request_line"), r"([^ ]*+) (.*) ([^ ]*+)\z", (1, 2, 3)
    )
    return (
        with_column_evaluated_once(
            lines, "_items", log_format.extract_full_line_fields(F.col("value"))
        )
        .where(fields["client_ip"] != "")
        .withColumn("_request", request_parts)
        .select(
            *(name for name in lines.columns if name != "value"),
            *(
                null_if_missing(fields[name]).alias(name)
                for name in ("client_ip", "user_name", "datetime")
            ),
            *(
                null_if_missing(F.col("_request")[index]).alias(name)
                for index, name in enumerate(("method", "request", "protocol"))
            ),
            try_cast_digits(fields["status_code"], "int").alias("status_code"),
            try_cast_digits(fields["size_bytes"], "bigint").alias("size_bytes"),
            *(
                unescape(name).alias(name)
                for name in ("referer", "user_agent", "forwarded_for")
            ),
        )
    )


def with_repaired_times(raw: DataFrame) -> DataFrame:
    """Add ``local_time``, ``offset_minutes`` and ``utc_time``, parsed leniently from ``datetime``.

    Handles cases the cleansed layer does not: month-first dates, single-digit days,
    over-padded hours such as 010, and the UTC offset.
    """
    datetime_str = F.col("datetime")
    return (
        raw.withColumn("_parts", times.lenient_time_parts(datetime_str))
        .withColumn("local_time", times.time_from_parts(F.col("_parts")))
        .withColumn("offset_minutes", times.offset_minutes(datetime_str))
        .withColumn(
            "utc_time", times.to_utc(F.col("local_time"), F.col("offset_minutes"))
        )
        .drop("_parts")
    )
