"""Incrementally refresh layers and hourly reports by day as log files and late batches arrive."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from logstrata.functions.times import date_from_label
from logstrata.operators.joins import null_safe_join, upsert_rows
from logstrata.operators.layers import to_cleansed, to_curated
from logstrata.plans.drops import IncrementalLoader
from logstrata.plans.lake import CLEANSED, CURATED, RAW, Output
from logstrata.plans.late import ROW_VERSION, batches, open_details_table, merge_batch
from logstrata.plans.layers import REPORTS
from logstrata.plans.steps import step
from logstrata.schemas import PUBLISHED_NAMES, REQUEST_KEY
from logstrata.sources.layer_csv import with_internal_names
from logstrata.sources.tables import qualified_name
from logstrata.sources.versioned import VersionedTable, day_label

log = logging.getLogger(__name__)


class IncrementalLake:
    """Incrementally maintain the lake's five outputs under their standard catalog names.

    Each output records the input versions behind every day partition and rebuilds only partitions
    whose inputs have changed. Any run therefore also completes the work of an interrupted one.

    Late-arriving requests are stored in ``corrections`` and replace logged requests with the same
    key. Masking makes keys ambiguous, so masked corrections move to ``settled``, and the IDs of
    the rows they replace are recorded in ``superseded``.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        self.drops = IncrementalLoader(spark, root)
        self.corrections = open_details_table(spark, f"{root}/corrections")
        self.superseded = open_details_table(spark, f"{root}/superseded")
        self.settled = open_details_table(spark, f"{root}/settled")
        report_day = day_label(date_from_label("day_hour"))
        self.tables = {
            RAW: self.drops.raw,
            **{
                out: open_details_table(spark, f"{root}/{out.name}")
                for out in (CLEANSED, CURATED)
            },
            **{
                out: VersionedTable(spark, f"{root}/{out.name}", report_day)
                for out in REPORTS
            },
        }

    @property
    def inputs(self) -> list[VersionedTable]:
        """The source request tables for all outputs; empty if the root has no incremental lake."""
        return _existing_tables(self.tables[RAW], self.corrections, self.settled)

    def load_drops(self, input_dir: str) -> None:
        """Load new log files from ``input_dir`` and refresh the layers and reports."""
        self.drops.load(input_dir)
        self.refresh()

    def merge_late(self, late_df: DataFrame) -> None:
        """Upsert batches of late-arriving requests by key and refresh the layers and reports.

        Each batch number is merged only once, so a replay cannot restore erased or masked rows.
        """
        for batch_no, batch_df in batches(late_df):
            merged_batches = self.corrections.facts.get("batches", [])
            if batch_no in merged_batches:
                log.info("batch %d was merged before", batch_no)
                continue
            with step(f"merge batch {batch_no}"):
                merge_batch(self.corrections, batch_df)
                self.corrections.note(batches=[*merged_batches, batch_no])
        self.refresh()

    def settle(
        self, days: Collection[str], mask: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Mask the given days' corrections, move them to ``settled``, and record replaced IDs."""
        if not (days := set(days) & set(self.corrections.partitions)):
            return
        late_df = self.corrections.read(days)
        logged_df = to_curated(self.drops.cleansed(days))
        replaced_df = null_safe_join(
            logged_df, late_df.select(*REQUEST_KEY), REQUEST_KEY, "left_semi"
        )
        self.superseded.append(replaced_df.select("row_id", "datetime"))
        existing_df = self.settled.read(days, late_df.schema)
        self.settled.replace(days, upsert_rows(existing_df, mask(late_df), ROW_VERSION))
        self.corrections.drop(days)

    def refresh(self) -> None:
        """Rebuild each output's stale day partitions and publish the result to the catalog."""
        if not self.tables[RAW].exists:
            log.info("no log file has been loaded yet")
            return
        correction_tables = _existing_tables(
            self.corrections, self.superseded, self.settled
        )
        self._follow(CLEANSED, to_cleansed, self.tables[RAW])
        self._follow(
            CURATED, _apply_corrections, self.tables[CLEANSED], *correction_tables
        )
        for report, aggregate in REPORTS.items():
            self._follow(report, aggregate, self.tables[CURATED])
        for output, table in self.tables.items():
            name = qualified_name(self.spark, self.database, output.table)
            table.publish_as(name, PUBLISHED_NAMES)

    def vacuum(self) -> list[str]:
        """Delete superseded files written by this application and return the paths of the rest."""
        tables = _existing_tables(
            self.corrections, self.superseded, self.settled, *self.tables.values()
        )
        return [path for table in tables for path in table.vacuum()]

    def _follow(
        self,
        output: Output,
        transform: Callable[..., DataFrame],
        *inputs: VersionedTable,
    ) -> None:
        table = self.tables[output]
        previous_versions = table.facts.get("built_from", {})
        days = sorted(
            set(previous_versions).union(*(source.partitions for source in inputs))
        )
        versions = {
            day: [source.stamp(day) for source in inputs if day in source.partitions]
            for day in days
        }
        stale_days = [
            day for day in days if versions[day] != previous_versions.get(day)
        ]
        if stale_days or not table.exists:
            with step(f"rebuild {len(stale_days)} days of the {output.name} output"):
                df = transform(
                    *(with_internal_names(source.read(stale_days)) for source in inputs)
                )
                table.replace(stale_days, df, built_from=versions)


def _existing_tables(*tables: VersionedTable) -> list[VersionedTable]:
    return [table for table in tables if table.exists]


def _apply_corrections(
    cleansed: DataFrame,
    corrections: DataFrame | None = None,
    superseded: DataFrame | None = None,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Build curated rows from the cleansed layer and apply late-arriving corrections.

    Parameters follow the order in which the tables are created. A correction left in both
    ``corrections`` and ``settled`` by an interrupted move is applied only once.
    """
    details = to_curated(cleansed)
    if superseded is not None:
        details = details.join(superseded, "row_id", "left_anti")
    if corrections is not None:
        details = upsert_rows(details, corrections.select(details.columns), REQUEST_KEY)
    if settled is not None:
        masked_corrections = settled.join(corrections, list(ROW_VERSION), "left_anti")
        details = details.union(masked_corrections.select(details.columns))
    return details
