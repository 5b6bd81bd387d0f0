"""Streaming server error alerts and retry tracking over cleansed requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from logstrata.functions import times
from logstrata.functions.http import status_in_class
from logstrata.operators.asof import asof_join_forward
from logstrata.operators.joins import LookupTable, salt, upsert_rows
from logstrata.operators.sessions import client_events, time_bucket
from logstrata.schemas import CLEANSED_REQUESTS
from logstrata.sources.keyed import KeyedTable
from logstrata.sources.scratch import cached, materialized
from logstrata.sources.versioned import day_label
from logstrata.streaming.job import StreamJob, is_batch_applied
from logstrata.streaming.reach import Reach, day_of_second

RETRY_WINDOW = 5 * times.MINUTE

_RETRY_KEY = ["client_ip", "method", "request"]


@dataclass
class ErrorAlerts(StreamJob):
    """Alert on one-hour sliding windows with a high server error rate.

    An alert requires at least ``least_errors`` errors and an error rate of at least ``1 / one_in``.
    State is two counts per 15-minute slide regardless of traffic, so it never needs eviction.
    """

    input_schema = CLEANSED_REQUESTS

    least_errors: int = 3
    one_in: int = 10

    def __post_init__(self) -> None:
        self.alerts = self.table("alerts", day_label("window_start"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Count requests and errors per window."""
        windows = (
            stream.groupBy(F.window("datetime", "60 minutes", "15 minutes"))
            .agg(
                F.count("*").alias("requests"),
                F.count_if(status_in_class(5)).alias("errors"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                F.col("requests").alias("request_count"),
                F.col("errors").alias("error_count"),
                (F.col("errors") / F.col("requests")).alias("error_rate"),
            )
        )
        return windows.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Re-evaluate each updated window and raise, update or clear its alert."""
        errors = F.col("error_count")
        is_alert = (errors >= self.least_errors) & (
            errors * self.one_in >= F.col("request_count")
        )
        with cached(updates):
            days = self.alerts.partitions_of(updates)
            windows = upsert_rows(
                self.alerts.read(days, updates.schema), updates, ["window_start"]
            )
            self.alerts.replace(days, windows.where(is_alert), batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read()


@dataclass
class ErrorRetries(StreamJob):
    """Match each server error to its first successful retry within five minutes.

    Rows can arrive out of order, so successes are also stored to match late-arriving errors.
    """

    input_schema = CLEANSED_REQUESTS

    def __post_init__(self) -> None:
        outcomes = self.table("outcomes", day_of_second("second"))
        self.outcomes = KeyedTable(outcomes, ["row_id", *_RETRY_KEY, "second"])
        self.successes = self.table("successes", day_of_second("second"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Filter to errors and successes with a non-null client, timestamp, method and URL."""
        attempts = (
            client_events(stream)
            .dropna(subset=_RETRY_KEY)
            .where(status_in_class(5) | status_in_class(2, 3))
            .select(
                "row_id", *_RETRY_KEY, "second", status_in_class(5).alias("is_error")
            )
        )
        return attempts.writeStream.foreachBatch(self.apply)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store the successes, then upsert outcomes for new errors and affected stored errors."""
        if is_batch_applied(self.outcomes.changes, batch_id):
            return
        with materialized(batch) as attempts:
            successes = attempts.where(~F.col("is_error")).select(*_RETRY_KEY, "second")
            errors = attempts.where("is_error").drop("is_error")
            errors = errors.withColumn("recovered", F.lit(None).cast("long"))
            if not is_batch_applied(self.successes, batch_id):
                self.successes.append(successes.distinct(), batch_id=batch_id)
            lookahead = Reach.of(
                errors, F.col("second"), F.col("second") + RETRY_WINDOW
            )
            stored = self.successes.read(lookahead.days).where(
                lookahead.meets("second", "second")
            )
            errors_to_match = errors.withColumn("is_new", F.lit(True)).union(
                self._errors_before(successes, errors.schema).withColumn(
                    "is_new", F.lit(False)
                )
            )
            with materialized(errors_to_match) as pending:
                self.outcomes.upsert(
                    _get_changed_outcomes(pending, stored.union(successes)),
                    batch_id=batch_id,
                )

    def result(self) -> DataFrame:
        """Return all errors, with ``recovered_at`` null until a retry succeeds."""
        return self.outcomes.read().select(
            "row_id",
            *_RETRY_KEY,
            times.from_epoch_seconds("second").alias("failed_at"),
            times.from_epoch_seconds("recovered").alias("recovered_at"),
        )

    def _errors_before(self, successes: DataFrame, schema: StructType) -> DataFrame:
        """Return stored errors that match the successes' retry keys and lookback range."""
        lookback = Reach.of(successes, F.col("second") - RETRY_WINDOW, F.col("second"))
        in_range = lookback.meets("second", "second")
        retry_keys = successes.select(_RETRY_KEY).distinct()
        return self.outcomes.look_up(
            lookback.days,
            schema,
            lambda errors: errors.where(in_range).join(
                retry_keys, _RETRY_KEY, "left_semi"
            ),
        )


def _get_changed_outcomes(errors: DataFrame, successes: DataFrame) -> DataFrame:
    """Return outcomes for new errors and for stored errors with a new earliest successful retry."""
    retries = _filter_successes_near_errors(successes, errors)
    matched = asof_join_forward(
        errors, retries, _RETRY_KEY, (1, RETRY_WINDOW), "row_id"
    )
    earliest = F.least("recovered", "mark_second")
    changed = matched.where(F.col("is_new") | ~earliest.eqNullSafe(F.col("recovered")))
    return changed.select("row_id", *_RETRY_KEY, "second", earliest.alias("recovered"))


def _filter_successes_near_errors(successes: DataFrame, errors: DataFrame) -> DataFrame:
    """Keep successes that share an error's retry key, in the same or next five-minute bucket."""
    bucket = time_bucket(RETRY_WINDOW)
    lookup = errors.select(
        *_RETRY_KEY, F.explode(F.array(bucket, bucket + 1)).alias("slot")
    ).distinct()
    join_keys = lookup.columns
    bucketed = successes.select("*", bucket)
    return LookupTable.scanned(lookup).join_to(bucketed, join_keys, salt("second"))
