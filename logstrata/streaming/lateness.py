"""Detect late-arriving log lines so that closed hours can be reloaded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logstrata.functions import times
from logstrata.operators.joins import LookupTable, salt
from logstrata.operators.parsing import with_logged_second
from logstrata.schemas import ACCESS_LINES
from logstrata.sources.scratch import cached
from logstrata.sources.versioned import day_label
from logstrata.streaming.job import StreamJob, is_batch_applied

_ARRIVAL_KEY = ["server", "arrived_at"]


@dataclass
class LateLines(StreamJob):
    """Record the lines that arrive too far behind their server's watermark.

    A line is late if it was logged more than ``allowed`` seconds before its watermark: the latest
    time logged by its server among lines that arrived strictly earlier. Batches must be in arrival
    order, but may be split anywhere, even between lines with the same arrival time. The state is
    two rows per server.
    """

    input_schema = ACCESS_LINES

    allowed: int = times.HOUR

    def __post_init__(self) -> None:
        self.late = self.table("late_lines", day_label("arrived_at"))
        self.progress = self.table("progress", F.lit("all"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer over the lines that have a valid log timestamp."""
        return with_logged_second(stream).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the late lines, and only then advance the watermarks used to detect them."""
        if is_batch_applied(self.progress, batch_id):
            return
        event_times = batch_df.select(*_ARRIVAL_KEY, "logged_second")
        if self.progress.exists:
            event_times = event_times.union(self.progress.read())
        with cached(batch_df), cached(_compute_watermarks(event_times)) as watermarks:
            if not is_batch_applied(self.late, batch_id):
                self.late.append(self._behind(batch_df, watermarks), batch_id=batch_id)
            self.progress.replace(
                ["all"], _build_watermark_state(watermarks), batch_id=batch_id
            )

    def result(self) -> DataFrame:
        """Return the late lines with their raw text and their lag behind the watermark."""
        return self.late.read()

    def _behind(self, lines: DataFrame, watermarks: DataFrame) -> DataFrame:
        late_arrivals = watermarks.where(
            F.col("mark") - F.col("earliest") > self.allowed
        )
        return (
            LookupTable.scanned(late_arrivals.select(*_ARRIVAL_KEY, "mark"))
            .join_to(lines, _ARRIVAL_KEY, salt("line_id"))
            .select(
                "line_id",
                "server",
                times.from_epoch_seconds("logged_second").alias("logged_at"),
                (F.col("mark") - F.col("logged_second")).alias("behind_s"),
                "arrived_at",
                "value",
            )
            .where(F.col("behind_s") > self.allowed)
        )


def _compute_watermarks(event_times: DataFrame) -> DataFrame:
    """Compute the earliest and latest logged second and the watermark per server and arrival time.

    The running maximum is computed within each minute and separately across minutes, so a busy
    server's arrivals are never sorted in a single task.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    with_minute = event_times.withColumn(
        "minute", F.floor(times.epoch_seconds("arrived_at") / times.MINUTE)
    )
    latest = F.max("logged_second").alias("latest")
    prior_minutes_window = (
        Window.partitionBy("server").orderBy("minute").rowsBetween(*preceding_rows)
    )
    prior_maxima = (
        with_minute.groupBy("server", "minute")
        .agg(latest)
        .withColumn("latest", F.max("latest").over(prior_minutes_window))
    )
    arrivals = with_minute.groupBy(*_ARRIVAL_KEY, "minute").agg(
        latest, F.min("logged_second").alias("earliest")
    )
    # The row with the maximum of prior minutes has a null arrival time, so it sorts first.
    minute_window = Window.partitionBy("server", "minute").orderBy(
        F.asc_nulls_first("arrived_at")
    )
    return (
        arrivals.unionByName(prior_maxima, allowMissingColumns=True)
        .withColumn(
            "mark", F.max("latest").over(minute_window.rowsBetween(*preceding_rows))
        )
        .where(F.col("arrived_at").isNotNull())
    )


def _build_watermark_state(watermarks: DataFrame) -> DataFrame:
    """Build two state rows per server, summarizing its last arrival and all earlier arrivals."""
    last_arrivals = watermarks.groupBy("server").agg(
        F.max(F.struct("arrived_at", "latest", "mark")).alias("at")
    )
    before_last_arrival = F.col("at.arrived_at") - F.expr("INTERVAL 1 MICROSECOND")
    return (
        last_arrivals.select(
            "server", "at.arrived_at", F.col("at.latest").alias("logged_second")
        )
        .union(last_arrivals.select("server", before_last_arrival, "at.mark"))
        .dropna()
    )
