"""Base class for streaming jobs, handling the output folder, checkpoint and state store."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from logstrata.session import overridden
from logstrata.sources.versioned import VersionedTable

# RocksDB keeps state off the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing speeds up micro-batches, but every restart has to replay the changelog.
# It therefore suits long-running queries, but not availableNow runs.
_CHANGELOG_CHECKPOINT_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@dataclass
class StreamJob(ABC):
    """A streaming query that stores its checkpoint and outputs under one folder.

    The number of state partitions is taken from ``spark.sql.shuffle.partitions`` on the first
    run and is then fixed for the lifetime of the checkpoint.
    """

    input_schema: ClassVar[StructType]

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer with its output mode and sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output as of the last completed batch."""

    def table(self, name: str, partition: Column) -> VersionedTable:
        """Open one of the job's tables."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", partition)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, at a trigger interval (e.g. ``1 minute``) or until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        conf = _STATE_STORE_CONF | {
            _CHANGELOG_CHECKPOINT_SETTING: "true" if interval else "false"
        }
        with overridden(stream.sparkSession, conf):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed, as Spark may replay it after a failure."""
    last_batch_id = table.facts.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.folder} is ahead of the stream; was its checkpoint lost?"
        )
    return batch_id == last_batch_id
