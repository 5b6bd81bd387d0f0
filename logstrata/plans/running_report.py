"""Incrementally update the hourly report from batches of late-arriving requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions.times import date_from_label
from logstrata.operators.hourly import count_across_devices
from logstrata.operators.joins import drop_existing_keys
from logstrata.schemas import REQUEST_KEY
from logstrata.sources.versioned import VersionedTable, day_label


class IncrementalReport:
    """The across-device report and the request keys counted so far, both partitioned by day.

    A batch's new keys are stored first and then aggregated into the report. Each table tracks its
    committed batches, so neither a failure between the two writes nor a replayed batch causes
    double counting.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.keys = VersionedTable(spark, f"{folder}/keys", day_label("datetime"))
        self.report = VersionedTable(
            spark, f"{folder}/report", day_label(date_from_label("day_hour"))
        )

    def start(self, initial_df: DataFrame) -> None:
        """Load the initial rows as batch 0 without deduplicating, skipping tables that exist."""
        if not self.keys.exists:
            self.keys.append(
                _with_batch_no(initial_df.select(*REQUEST_KEY), 0), batches=[0]
            )
        if not self.report.exists:
            self.report.append(_aggregate_batch(initial_df, 0), batches=[0])

    def add(self, batch_df: DataFrame, batch_no: int) -> None:
        """Aggregate the batch's new keys into the report, updating only the affected hours."""
        report_batches = self.report.facts["batches"]
        key_batches = self.keys.facts["batches"]
        if batch_no in report_batches:
            return
        days = self.keys.partitions_of(batch_df)
        if batch_no not in key_batches:
            keys_df = batch_df.select(*REQUEST_KEY).distinct()
            new_keys_df = drop_existing_keys(keys_df, self.keys.read(days), REQUEST_KEY)
            self.keys.append(
                _with_batch_no(new_keys_df, batch_no), batches=[*key_batches, batch_no]
            )
        increments_df = _aggregate_batch(
            self.keys.read(days).where(F.col("batch_no") == batch_no), batch_no
        )
        hourly_df = _sum_hourly_counts(
            self.report.read(days).unionByName(increments_df)
        )
        self.report.replace(days, hourly_df, batches=[*report_batches, batch_no])

    def read(self) -> DataFrame:
        """Return the report, with the last batch that added to each hour as ``last_batch_no``."""
        return self.report.read()


def _with_batch_no(keys_df: DataFrame, batch_no: int) -> DataFrame:
    return keys_df.withColumn("batch_no", F.lit(batch_no).cast("long"))


def _aggregate_batch(batch_df: DataFrame, batch_no: int) -> DataFrame:
    return count_across_devices(batch_df).withColumn(
        "last_batch_no", F.lit(batch_no).cast("long")
    )


def _sum_hourly_counts(hourly_df: DataFrame) -> DataFrame:
    count_columns = hourly_df.drop("day_hour", "last_batch_no").columns
    return hourly_df.groupBy("day_hour").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("last_batch_no").alias("last_batch_no"),
    )
