"""Catalog tables with blue-green publishing, so a failed load leaves the current data intact."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logstrata.sources.files import Location
from logstrata.sources.tables import attach_table, copy_table, write_table

_COPIES = ("blue", "green")
_COMMIT_MARKER = "_receipt.json"


class PublishedTable:
    """A blue-green table: each load writes the standby copy, then points the catalog at it.

    A copy is committed by a versioned marker file, written after its last data file.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str, *partition_by: str
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = Location(spark, folder)
        self.partition_by = partition_by

    @property
    def exists(self) -> bool:
        """Whether a committed copy exists."""
        return bool(self.receipt)

    @property
    def receipt(self) -> dict[str, Any]:
        """The latest commit: its ``copy``, ``version``, ``schema`` and caller-supplied metadata."""
        markers = (self.folder / copy / _COMMIT_MARKER for copy in _COPIES)
        commits = (marker.read_json() for marker in markers if marker.exists())
        return max(commits, key=lambda commit: commit["version"], default={})

    @property
    def size(self) -> int:
        """The size of the active copy in bytes."""
        return (self.folder / self.receipt["copy"]).total_bytes()

    def replace(self, rows: DataFrame, **metadata: Any) -> DataFrame:
        """Overwrite the table and return the stored data. ``rows`` may derive from this table."""
        return self._fill_spare(write_table, rows, metadata)

    def mirror(self, **metadata: Any) -> DataFrame:
        """Republish the current rows, as in :meth:`replace`, so both copies hold the same data."""
        return self._fill_spare(copy_table, self.read(), metadata)

    def read(self) -> DataFrame:
        """Read the active copy, even if the catalog name now refers to another table.

        Re-registers the table if it is missing, as happens with a session-scoped catalog.
        """
        if not (commit := self.receipt):
            raise FileNotFoundError(f"{self.folder} holds no table")
        folder = str(self.folder / commit["copy"])
        schema = StructType.fromJson(commit["schema"])
        if not self.spark.catalog.tableExists(self.name):
            self._attach(folder, schema)
        return self.spark.read.schema(schema).parquet(folder)

    def _fill_spare(
        self, write: Callable, rows: DataFrame, metadata: dict[str, Any]
    ) -> DataFrame:
        last_commit = self.receipt
        target = next(copy for copy in _COPIES if copy != last_commit.get("copy"))
        write(rows, str(self.folder / target), *self.partition_by)
        version = last_commit.get("version", 0) + 1
        commit = {
            "copy": target,
            "version": version,
            "schema": rows.schema.jsonValue(),
            **metadata,
        }
        (self.folder / target / _COMMIT_MARKER).create_json(commit)
        self._attach(str(self.folder / target), rows.schema)
        return self.spark.read.schema(rows.schema).parquet(str(self.folder / target))

    def _attach(self, folder: str, schema: StructType) -> None:
        attach_table(self.spark, self.name, folder, schema, *self.partition_by)
