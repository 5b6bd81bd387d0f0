"""Sessionize events by key, starting a new session when inactivity exceeds a gap.

A window over raw events would send all events of a hot key, such as a busy gateway, to one task.
Events in the same gap-sized time bucket always belong to the same session, so they are first
pre-aggregated into one span per bucket. With a 30-minute gap, the window then processes at most
48 rows per key per day, regardless of traffic volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions import times

SESSION_GAP = 30 * times.MINUTE
CLIENT_KEY = ("client_ip",)


def client_events(requests: DataFrame) -> DataFrame:
    """Keep requests with a client IP and timestamp, adding the epoch time as ``second``."""
    valid_df = requests.where(
        F.col("client_ip").isNotNull() & F.col("datetime").isNotNull()
    )
    return valid_df.withColumn("second", times.epoch_seconds("datetime"))


def time_bucket(gap: int) -> Column:
    """Return the index of the gap-sized time bucket containing an event's ``second``."""
    return F.floor(F.col("second") / gap).alias("slot")


def activity_spans(
    events: DataFrame, gap: int, *agg_exprs: Column, keys: Sequence[str] = CLIENT_KEY
) -> DataFrame:
    """Compute ``first_second``, ``last_second``, ``events`` and ``agg_exprs`` by key and bucket."""
    return events.groupBy(*keys, time_bucket(gap)).agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        F.count("*").alias("events"),
        *agg_exprs,
    )


def number_sessions(
    spans: DataFrame, gap: int, keys: Sequence[str] = CLIENT_KEY
) -> DataFrame:
    """Add a 1-based ``session_no`` per key. Spans may overlap, e.g. stored and new sessions."""
    window = Window.partitionBy(*keys).orderBy("first_second")
    max_prev_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(F.col("first_second") - max_prev_end > gap, F.lit(True))
    return spans.withColumn("session_no", is_new_session.cast("long")).withColumn(
        "session_no", F.sum("session_no").over(window)
    )


def merge_spans(
    spans: DataFrame, gap: int, *agg_exprs: Column, keys: Sequence[str] = CLIENT_KEY
) -> DataFrame:
    """Merge spans into one span per session, combining their extra metrics with ``agg_exprs``."""
    return (
        number_sessions(spans, gap, keys)
        .groupBy(*keys, "session_no")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("events").alias("events"),
            *agg_exprs,
        )
    )


def span_times() -> list[Column]:
    """Return a span's bounds as ``started_at`` and ``ended_at`` timestamp columns."""
    return [
        times.from_epoch_seconds("first_second").alias("started_at"),
        times.from_epoch_seconds("last_second").alias("ended_at"),
    ]
