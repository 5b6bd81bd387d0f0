"""Incrementally load log files into the raw table, ingesting each file and request only once."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logstrata.functions.addresses import mask_address
from logstrata.functions.text import tidy
from logstrata.functions.times import parse_log_time
from logstrata.operators.cleaning import clean_fields
from logstrata.operators.dedup import deduplicate_by_key
from logstrata.operators.joins import drop_existing_keys
from logstrata.operators.layers import as_raw_rows, to_cleansed
from logstrata.operators.parsing import LINE_FIELDS, parse_lines
from logstrata.plans.steps import step
from logstrata.schemas import (
    REQUEST_KEY_WITH_URL,
    RAW_REQUESTS,
    REQUEST_KEY,
    TEXT_LINES,
)
from logstrata.sources.layer_csv import with_internal_names, with_published_names
from logstrata.sources.log_files import stream_lines
from logstrata.sources.scratch import materialize_with_metrics, release
from logstrata.sources.versioned import NO_DAY, day_label
from logstrata.streaming.job import StreamJob, is_batch_applied

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Lines read and rows added by one run, and the table's resulting row count."""

    lines_read: int
    rows_added: int
    rows_total: int


@dataclass
class IncrementalLoader(StreamJob):
    """Load new log files into the raw table and track which files have been processed.

    Files are tracked in a file stream checkpoint, so each run resumes where the last one ended.
    A file redelivered under another name is read, but its requests are dropped as duplicates.
    Requests for masked days are deduplicated on the values that survive masking, and days deleted
    by the retention policy stay empty.
    """

    input_schema = TEXT_LINES

    def __post_init__(self) -> None:
        self.raw = self.table("raw", day_label(parse_log_time(tidy(F.col("datetime")))))

    def load(self, input_dir: str) -> LoadResult:
        """Load all unprocessed plain or compressed text files from ``input_dir``."""
        lines_before, rows_before = self._totals()
        with step("load the new log files"):
            self.catch_up(stream_lines(self.spark, input_dir))
        lines_after, rows_after = self._totals()
        result = LoadResult(
            lines_after - lines_before, rows_after - rows_before, rows_after
        )
        log.info("%d lines read, %d rows added, %d rows in all", *result)
        return result

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer, cleaning before deduplication so keys match the stored ones."""
        cleaned_df = clean_fields(parse_lines(stream).select(*LINE_FIELDS))
        return cleaned_df.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append requests not yet in the table, scanning only the batch's day partitions.

        Row IDs are materialized before any further shuffle, so a task retry cannot reassign them.
        """
        if is_batch_applied(self.raw, batch_id):
            return
        first_id = self.raw.facts.get("next_row_id", 0)
        requests, metrics = materialize_with_metrics(
            as_raw_rows(deduplicate_by_key(batch_df, copies="lines"), first_id),
            lines=F.sum("lines"),
            next_row_id=F.max(F.col("row_id").cast("long")) + 1,
            days=F.collect_set(self.raw.partition),
        )
        new_df = requests.drop("lines")
        if expired_through := self.raw.facts.get("expired_through"):
            new_df = new_df.where(
                (self.raw.partition > expired_through) | (self.raw.partition == NO_DAY)
            )
        if self.raw.exists:
            existing_df = with_internal_names(self.raw.read(set(metrics["days"])))
            new_df = drop_existing_keys(new_df, existing_df, REQUEST_KEY)
        if masked_days := set(metrics["days"]) & set(
            self.raw.facts.get("masked_days", ())
        ):
            new_df = _drop_masked_duplicates(
                new_df, with_internal_names(self.raw.read(masked_days))
            )
        self.raw.append(
            with_published_names(new_df),
            batch_id=batch_id,
            lines_read=self.raw.facts.get("lines_read", 0) + (metrics["lines"] or 0),
            next_row_id=metrics["next_row_id"] or first_id,
        )
        release(requests)

    def result(self) -> DataFrame:
        """Read the raw table with internal column names."""
        return with_internal_names(self.raw.read())

    def cleansed(self, days: Collection[str]) -> DataFrame:
        """Read and cleanse the given days' requests. The result is empty before the first load."""
        schema = None if self.raw.exists else RAW_REQUESTS
        return to_cleansed(with_internal_names(self.raw.read(days, schema)))

    def _totals(self) -> tuple[int, int]:
        """Return the total lines read and rows added across all runs."""
        return self.raw.facts.get("lines_read", 0), self.raw.facts.get(
            "rows_appended", 0
        )


def _drop_masked_duplicates(requests: DataFrame, existing_df: DataFrame) -> DataFrame:
    address = F.col("client_ip")
    masked_df = requests.withColumns(
        {"address": address, "client_ip": mask_address(address)}
    )
    new_df = drop_existing_keys(
        masked_df, existing_df, (*REQUEST_KEY_WITH_URL, "status_code", "size_in_kb")
    )
    return new_df.withColumn("client_ip", F.col("address")).drop("address")
