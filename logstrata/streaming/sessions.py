"""Sessionize the live access log stream by client."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logstrata.functions.log_format import first_token
from logstrata.operators.parsing import with_logged_second
from logstrata.operators.sessions import (
    SESSION_GAP,
    activity_spans,
    merge_spans,
    span_times,
)
from logstrata.schemas import ACCESS_LINES
from logstrata.sources.keyed import KeyedTable
from logstrata.sources.scratch import materialized
from logstrata.streaming.job import StreamJob, is_batch_applied
from logstrata.streaming.reach import Reach, day_of_second

_SESSION_BOUNDS = ["first_second", "last_second"]
_SESSION_KEY = ["client_ip", *_SESSION_BOUNDS]


@dataclass
class LiveSessions(StreamJob):
    """Maintain each client's sessions, extending or merging them as late lines arrive.

    Sessions are partitioned by the combination of their start and end day. Partitions can thus be
    pruned by name alone, even if a session has lasted for weeks.
    """

    input_schema = ACCESS_LINES

    def __post_init__(self) -> None:
        day_range = F.concat_ws("_", *map(day_of_second, _SESSION_BOUNDS))
        self.sessions = KeyedTable(self.table("sessions", day_range), _SESSION_KEY)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer over each line's client IP and event time."""
        events = with_logged_second(stream).select(
            first_token(F.col("value")).alias("client_ip"),
            F.col("logged_second").alias("second"),
        )
        return events.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's new and changed sessions, and delete those they supersede."""
        if is_batch_applied(self.sessions.changes, batch_id):
            return
        event_count = F.col("events")
        with materialized(activity_spans(batch_df, SESSION_GAP).drop("slot")) as spans:
            existing = self._visits_in_reach(spans)
            merged = merge_spans(spans.union(existing), SESSION_GAP).select(
                spans.columns
            )
            changes = (
                merged.union(existing.withColumn("events", -event_count))
                .groupBy(_SESSION_KEY)
                .agg(
                    F.max(event_count).alias("events"), F.sum(event_count).alias("gain")
                )
                .where(F.col("gain") != 0)
            )
            self.sessions.upsert(
                changes.drop("gain"), removed=event_count < 0, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        sessions = self.sessions.read()
        return sessions.select(
            "client_ip", *span_times(), F.col("events").alias("line_count")
        )

    def _visits_in_reach(self, spans: DataFrame) -> DataFrame:
        """Read stored sessions for the batch's clients within a session gap of its time ranges."""
        bounds = Reach.of(
            spans,
            F.col("first_second") - SESSION_GAP,
            F.col("last_second") + SESSION_GAP,
        )
        day_ranges = {
            label: label.split("_") for label in self.sessions.changes.partitions
        }
        partitions = [
            label
            for label, (start_day, end_day) in day_ranges.items()
            if any(start_day <= day <= end_day for day in bounds.days)
        ]
        return self.sessions.look_up(
            partitions,
            spans.schema,
            lambda df: df.where(bounds.meets(*_SESSION_BOUNDS)).join(
                spans, "client_ip", "left_semi"
            ),
        )
