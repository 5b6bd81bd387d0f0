"""Deduplicate a stream across batches and restarts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], state_ttl: str | None
) -> DataFrame:
    """Keep one row per key, treating null keys as equal.

    Keys stay in state indefinitely, or for a processing-time TTL such as ``30 days``. A TTL bounds
    the state size. It causes no data loss, but duplicates that arrive after expiry are not dropped.
    """
    pre_deduplicated = _deduplicate_arrow_batches(stream, list(keys))
    if state_ttl is None:
        return pre_deduplicated.dropDuplicates(list(keys))
    timestamped = pre_deduplicated.withColumn("_seen_at", F.current_timestamp())
    watermarked = timestamped.withWatermark("_seen_at", state_ttl)
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("_seen_at")


def _deduplicate_arrow_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Streaming deduplication has no partial aggregation before its shuffle, so all duplicates of a
    hot key would otherwise be sent to one task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream.mapInArrow(keep_first_per_key, stream.schema)
