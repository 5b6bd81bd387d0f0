"""Storage layout, publishing and completion tracking for the layers and hourly reports."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logstrata.operators.cleaning import tidy_texts
from logstrata.plans.steps import step
from logstrata.sources.files import Location
from logstrata.sources.layer_csv import (
    compression_for,
    with_internal_names,
    with_published_names,
    write_layer_csv,
)
from logstrata.sources.published import PublishedTable
from logstrata.sources.tables import qualified_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """A published dataset, with a CSV folder under the lake root and a catalog table.

    If ``by_day`` is set, the table is partitioned by an extra ``day`` column that the CSV omits.
    """

    name: str
    folder: str
    table: str
    by_day: bool = False


RAW = Output("raw", "raw_log_details", "raw_log_details")
CLEANSED = Output("cleansed", "cleansed_log_details", "cleansed_log_details")
CURATED = Output("curated", "curated_log_details", "curate_log_details", by_day=True)
PER_DEVICE = Output("per_device", "aggregations/per_device", "log_agg_per_device")
ACROSS_DEVICE = Output(
    "across_device", "aggregations/across_device", "log_agg_across_device"
)

LAYERS = (RAW, CLEANSED, CURATED)
# Listed in build order.
OUTPUTS = (*LAYERS, PER_DEVICE, ACROSS_DEVICE)


class PublishResult(NamedTuple):
    """Row count and metrics observed on a table after it was written."""

    row_count: int
    measures: dict[str, Any]


class Lake:
    """Manage the outputs under a root folder, each as a Parquet catalog table and CSV with headers.

    ``_progress.json`` lists the completed outputs. An output and everything downstream of it are
    removed from the list before any of its files change, and the output is added back after its
    last file is written. Partial or stale outputs are therefore never marked complete. The catalog
    table keeps its previous data while the load runs, and if the load fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        compression: str = "auto",
    ) -> None:
        """Configure the lake. ``database`` is created if it does not exist.

        ``compression`` is the CSV codec; ``auto`` uses gzip for all but small tables.
        """
        self.spark = spark
        self.root = Location(spark, root)
        self.database = database
        self.compression = compression
        self._progress = self.root / "_progress.json"
        # Opening a table lists its files, so reuse the DataFrames of tables this instance wrote.
        self._written: dict[Output, DataFrame] = {}

    def csv_folder(self, output: Output) -> Location:
        """Return the location of the output's CSV files."""
        return self.root / output.folder

    def table_folder(self, output: Output) -> Location:
        """Return the location of the Parquet files backing the output's table."""
        return self.root / f"tables/{output.table}"

    def table(self, output: Output) -> PublishedTable:
        """Return the output's catalog table."""
        name = qualified_name(self.spark, self.database, output.table)
        partition_by = ["day"] if output.by_day else []
        return PublishedTable(
            self.spark, name, str(self.table_folder(output)), *partition_by
        )

    def publish(
        self,
        output: Output,
        df: DataFrame,
        source: str | None = None,
        metric_exprs: Sequence[Column] = (),
    ) -> PublishResult:
        """Overwrite the output's table and CSV folder.

        ``df`` is evaluated once, when the table is written. A single scan of that table then
        exports the CSV, counts the rows and computes any ``metric_exprs``. ``source`` is the
        external input path, if any.
        """
        with step(f"prepare the {output.name} output"):
            self._refuse_to_overwrite(source, output)
            upstream = {other.name for other in OUTPUTS[: OUTPUTS.index(output)]}
            finished = {
                name: entry
                for name, entry in self._finished().items()
                if name in upstream
            }
            self._progress.write_json(finished)
        name = self.table(output).name
        with step(f"replace table {name}"):
            self.revise(output, df)
        with step(f"write CSV folder {output.folder}"):
            result = self.export_csv(output, metric_exprs)
            finished[output.name] = {"rows": result.row_count, "source": source}
            self._progress.write_json(finished)
        log.info("table %s holds %d rows", name, result.row_count)
        return result

    def revise(self, output: Output, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the output's table but not its CSV. ``df`` may be derived from that table."""
        if output.by_day:
            df = df.withColumn("day", F.to_date("datetime"))
        self._written.pop(output, None)
        self._written[output] = self.table(output).replace(
            with_published_names(df), **metadata
        )

    def purge(self, output: Output, **metadata: Any) -> None:
        """Purge old data by overwriting the CSV and the table's standby copy with current rows."""
        if not self.table(output).receipt.get("purged"):
            self.export_csv(output)
            self._written.pop(output, None)
            self._written[output] = self.table(output).mirror(purged=True, **metadata)

    def export_csv(
        self, output: Output, metric_exprs: Sequence[Column] = ()
    ) -> PublishResult:
        """Overwrite the output's CSV folder from its table, collecting metrics during the write."""
        observation = Observation()
        df = self.stored(output).observe(
            observation, F.count("*").alias("_rows"), *metric_exprs
        )
        # The raw table preserves surrounding whitespace and empty strings; the export does not.
        export_df = tidy_texts(df) if output == RAW else df
        compression = self.compression
        if compression == "auto":
            compression = compression_for(self.table(output).size)
        write_layer_csv(export_df, str(self.csv_folder(output)), compression)
        metrics = observation.get
        return PublishResult(metrics.pop("_rows"), metrics)

    def count(self, output: Output) -> int:
        """Log and return the row count of the output's catalog table."""
        row_count = self.stored(output).count()
        log.info("table %s holds %d rows", self.table(output).name, row_count)
        return row_count

    def is_finished(self, output: Output, source: str | None = None) -> bool:
        """Return whether the output is complete, up to date and built from ``source``, if given."""
        entry = self._finished().get(output.name)
        if entry is None or source not in (None, entry["source"]):
            return False
        return (
            self.table(output).exists
            and (self.csv_folder(output) / "_SUCCESS").exists()
        )

    def read(self, output: Output) -> DataFrame:
        """Read a completed output's table with internal column names."""
        if not self.is_finished(output):
            raise FileNotFoundError(
                f"{self.root} holds no finished {output.name} output"
            )
        return self.stored(output)

    def stored(self, output: Output) -> DataFrame:
        """Read the last fully written version of the output's table, even if it is stale."""
        df = (
            self._written[output]
            if output in self._written
            else self.table(output).read()
        )
        return with_internal_names(df.drop("day"))

    def _finished(self) -> dict[str, dict]:
        try:
            return self._progress.read_json() if self._progress.exists() else {}
        except json.JSONDecodeError:
            log.warning("%s was cut off; no output counts as finished", self._progress)
            return {}

    def _refuse_to_overwrite(self, source: str | None, output: Output) -> None:
        for folder in (self.table_folder(output), self.csv_folder(output)):
            if source and folder.holds(Location(self.spark, source)):
                raise ValueError(
                    f"the input {source} lies in {folder}, which would be overwritten"
                )
