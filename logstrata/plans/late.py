"""Handle late-arriving requests by upsert, partition backfill or incremental report refresh.

All three strategies read and rewrite only the day partitions affected by a batch, commit
atomically and are idempotent.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.operators.dedup import deduplicate_by_key
from logstrata.operators.joins import null_safe_join, upsert_rows, drop_existing_keys
from logstrata.plans.running_report import IncrementalReport
from logstrata.plans.steps import step
from logstrata.schemas import REQUEST_KEY
from logstrata.sources.scratch import materialize_with_metrics, output_folder, release
from logstrata.sources.tables import read_requests, read_table
from logstrata.sources.versioned import VersionedTable, day_label

log = logging.getLogger(__name__)

# Ordering columns for rows that share a key; the highest values identify the latest version.
ROW_VERSION = ("batch_no", "row_id")


class MergeResult(NamedTuple):
    """Number of rows inserted and replaced by a merge."""

    inserted: int
    replaced: int


def open_details_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the curated details table in ``folder``, partitioned by day."""
    return VersionedTable(spark, folder, day_label("datetime"))


def batches(late_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the number and rows of each batch, oldest first."""
    for (batch_no,) in sorted(late_df.select("batch_no").distinct().collect()):
        yield batch_no, late_df.where(F.col("batch_no") == batch_no)


def iter_all_batches(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the cleansed requests as batch 0, followed by the late-arriving :func:`batches`."""
    late_df = read_table(spark, data_dir, "late_requests")
    initial_df = read_requests(spark, data_dir).withColumn(
        "batch_no", F.lit(0).cast("long")
    )
    yield 0, initial_df.select(late_df.columns)
    yield from batches(late_df)


def get_latest_per_key(requests: DataFrame) -> DataFrame:
    """Return the latest row for each request key, without the ``referer`` column."""
    return deduplicate_by_key(
        requests.drop("referer"), REQUEST_KEY, ROW_VERSION, last=True
    )


def _materialize_with_partitions(
    df: DataFrame, table: VersionedTable
) -> tuple[DataFrame, list[str]]:
    """Materialize ``df`` and return it with the table partitions that its rows belong to."""
    materialized_df, metrics = materialize_with_metrics(
        df, days=F.collect_set(table.partition)
    )
    return materialized_df, sorted(metrics["days"])


def merge_batch(table: VersionedTable, batch_df: DataFrame) -> MergeResult:
    """Upsert a batch, inserting new keys and replacing rows for which it has a newer version."""
    version = F.struct(*ROW_VERSION)
    latest_df, days = _materialize_with_partitions(get_latest_per_key(batch_df), table)
    stored_df = table.read(days, latest_df.schema).select(
        *REQUEST_KEY, version.alias("stored")
    )
    matched_df = null_safe_join(
        stored_df, latest_df.select(*REQUEST_KEY), REQUEST_KEY, "left_semi"
    )
    joined_df = null_safe_join(latest_df, matched_df, REQUEST_KEY, "left")
    changes_df, metrics = materialize_with_metrics(
        joined_df.where(F.col("stored").isNull() | (version > F.col("stored"))),
        replaced=F.count("stored"),
        days=F.collect_set(table.partition),
    )
    if days := sorted(metrics["days"]):
        target_df = table.read(days, latest_df.schema)
        table.replace(
            days, upsert_rows(target_df, changes_df.drop("stored"), REQUEST_KEY)
        )
    release(latest_df, changes_df)
    return MergeResult(metrics["rows"] - metrics["replaced"], metrics["replaced"])


def backfill(table: VersionedTable, late_df: DataFrame) -> list[str]:
    """Insert the latest row for each key missing from the table and return the rewritten days."""
    latest_df, days = _materialize_with_partitions(
        get_latest_per_key(late_df).drop("batch_no"), table
    )
    missing_df, days = _materialize_with_partitions(
        drop_existing_keys(latest_df, table.read(days), REQUEST_KEY), table
    )
    if days:
        table.replace(days, table.read(days).unionByName(missing_df))
    release(latest_df, missing_df)
    return days


def merge_late_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late and corrected requests into the curated table, batch by batch."""
    table = open_details_table(
        spark, f"{output_folder(spark, out_dir, 'merge')}/merged_details"
    )
    if not table.exists:
        with step("store the starting table"):
            initial_df = read_requests(spark, data_dir).withColumn(
                "batch_no", F.lit(0).cast("long")
            )
            table.append(get_latest_per_key(initial_df))
    for batch_no, batch_df in batches(read_table(spark, data_dir, "late_requests")):
        with step(f"merge batch {batch_no}"):
            result = merge_batch(table, batch_df)
            log.info("batch %d: %d inserted, %d replaced", batch_no, *result)
    df = table.read()
    leading_columns = (*REQUEST_KEY, "row_id", "batch_no")
    return df.select(
        *leading_columns, *(name for name in df.columns if name not in leading_columns)
    )


def backfill_day_partitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing requests and return each day partition's row count before and after."""
    table = open_details_table(
        spark, f"{output_folder(spark, out_dir, 'backfill')}/daily_details"
    )
    if not table.exists:
        with step("store the curated details by day"):
            table.append(read_requests(spark, data_dir).drop("referer"))
    snapshot_before = open_details_table(spark, str(table.folder))
    with step("backfill the late requests"):
        days = backfill(table, read_table(spark, data_dir, "late_requests"))
        log.info("days rewritten: %s", days)
    replaced_df = snapshot_before.read(days).withColumn("replaced", F.lit(True))
    is_rewritten = day_label("day").isin(days)
    rows_after = F.count("*") - F.count("replaced")
    return (
        replaced_df.unionByName(table.read(), allowMissingColumns=True)
        .withColumn("day", F.to_date("datetime"))
        .groupBy("day")
        .agg(
            F.when(is_rewritten, F.count("replaced")).otherwise(rows_after),
            rows_after,
            is_rewritten,
        )
        .toDF("day", "rows_before", "rows_after", "rewritten")
    )


def refresh_hourly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored hourly report with late batches, updating only the affected hours."""
    report = IncrementalReport(spark, output_folder(spark, out_dir, "refresh"))
    with step("store the starting report"):
        report.start(read_requests(spark, data_dir))
    for batch_no, batch_df in batches(read_table(spark, data_dir, "late_requests")):
        with step(f"count batch {batch_no}"):
            report.add(batch_df, batch_no)
    return report.read()


MERGE_LATE_REQUESTS_SQL = f"""
SELECT client_ip, datetime, method, row_id, batch_no, request, status_code, size_in_kb,
       user_agent, referer_present
FROM {sql.ALL_DELIVERIES}
QUALIFY row_number() OVER (
    PARTITION BY client_ip, datetime, method ORDER BY batch_no DESC, row_id DESC) = 1
"""

_FIRST_SIGHTINGS_SQL = f"""(
    SELECT * FROM {sql.ALL_DELIVERIES}
    QUALIFY batch_no = 0
         OR row_number() OVER (PARTITION BY client_ip, datetime, method ORDER BY batch_no) = 1)"""

BACKFILL_DAY_PARTITIONS_SQL = f"""
SELECT CAST(datetime AS DATE) AS day, count(*) FILTER (batch_no = 0) AS rows_before,
       count(*) AS rows_after, rows_after > rows_before AS rewritten
FROM {_FIRST_SIGHTINGS_SQL} GROUP BY day
"""

REFRESH_HOURLY_REPORT_SQL = f"""
SELECT {sql.day_hour("datetime")} AS day_hour, count(client_ip) AS no_of_clients,
       count(*) AS count_of_records, {sql.METHOD_COUNTS}, max(batch_no) AS last_batch_no
FROM {_FIRST_SIGHTINGS_SQL} GROUP BY ALL
"""
