"""Streaming versions of the two hourly reports, with deduplication and late data handling.

Each micro-batch adds its new records to the stored counts and writes only the affected rows.
Streaming state therefore holds only request keys and can be bounded with ``remember_for``; see
:func:`logstrata.streaming.repeats.deduplicate_stream`.
"""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logstrata.functions.times import date_from_label, parse_log_time
from logstrata.operators.cleaning import tidy_texts
from logstrata.operators.hourly import count_across_devices, count_per_device
from logstrata.operators.joins import null_safe_join
from logstrata.operators.parsing import parse_lines, with_column_evaluated_once
from logstrata.schemas import ACCESS_LINES, CLEANSED_REQUESTS, REQUEST_KEY
from logstrata.sources.keyed import KeyedTable
from logstrata.sources.scratch import materialized
from logstrata.sources.versioned import day_label
from logstrata.streaming.job import StreamJob, is_batch_applied
from logstrata.streaming.repeats import deduplicate_stream


@dataclass
class _StreamingReport(StreamJob):
    report_key: ClassVar[tuple[str, ...]]

    remember_for: str | None = None

    def __post_init__(self) -> None:
        changes = self.table("report", day_label(date_from_label("day_hour")))
        self.report = KeyedTable(changes, self.report_key)

    @abstractmethod
    def records(self, stream: DataFrame) -> DataFrame:
        """Return the client IP, timestamp and method of each deduplicated request."""

    @abstractmethod
    def count(self, records: DataFrame) -> DataFrame:
        """Aggregate one micro-batch of records into report counts."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Upsert the changed counts after each batch."""
        return self.records(stream).writeStream.foreachBatch(self.apply)

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Merge a batch into the report. Replays are read only to update deduplication state."""
        with materialized(self.count(records)) as deltas:
            if not is_batch_applied(self.report.changes, batch_id):
                grouped = deltas.union(self._counts_so_far(deltas)).groupBy(
                    *self.report_key
                )
                totals = (
                    F.sum(name).alias(name)
                    for name in deltas.drop(*self.report_key).columns
                )
                self.report.upsert(grouped.agg(*totals), batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return the current report."""
        return self.report.read()

    def _counts_so_far(self, deltas: DataFrame) -> DataFrame:
        """Return stored counts for the keys in ``deltas``. The hour filter skips Parquet files."""
        key, hour = self.report.key, F.col("day_hour")
        day_by_hour = dict(
            deltas.select(hour, self.report.changes.partition).distinct().collect()
        )
        hour_filter = (
            hour.isin([label for label in day_by_hour if label]) | hour.isNull()
        )
        return self.report.look_up(
            set(day_by_hour.values()),
            deltas.schema,
            lambda df: null_safe_join(
                df.where(hour_filter), deltas.select(key), key, "left_semi"
            ),
        )


class LiveHourlyReport(_StreamingReport):
    """Incrementally update the cross-device report from a stream of log lines."""

    input_schema = ACCESS_LINES
    report_key = ("day_hour",)
    count = staticmethod(count_across_devices)

    def records(self, stream: DataFrame) -> DataFrame:
        """Return deduplicated request keys from well-formed lines with valid timestamps."""
        keys = parse_lines(stream, REQUEST_KEY).select(*REQUEST_KEY)
        parsed = with_column_evaluated_once(
            keys, "time", parse_log_time(F.col("datetime"))
        )
        records = deduplicate_stream(
            parsed.dropna(subset="time"), REQUEST_KEY, self.remember_for
        )
        return tidy_texts(records, ["client_ip"]).withColumn("datetime", F.col("time"))


class LivePerDeviceReport(_StreamingReport):
    """Incrementally update the per-device report from a stream of cleansed requests."""

    input_schema = CLEANSED_REQUESTS
    report_key = ("day_hour", "client_ip")
    count = staticmethod(count_per_device)

    def records(self, stream: DataFrame) -> DataFrame:
        """Return deduplicated request keys."""
        return deduplicate_stream(
            stream.select(*REQUEST_KEY), REQUEST_KEY, self.remember_for
        )
