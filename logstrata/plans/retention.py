"""Log retention: mask PII after one week and delete requests after three weeks.

Erased values must not remain in superseded files, so this uses a plain catalog table partitioned
by day, which Spark overwrites in place. A daily run rewrites one partition and deletes another.
"""

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions.addresses import IPV4_PATTERN, mask_address
from logstrata.functions.text import NOT_AVAILABLE, tidy
from logstrata.functions.times import parse_log_time
from logstrata.plans.growing import IncrementalLake
from logstrata.plans.lake import LAYERS, RAW, Lake
from logstrata.plans.layers import rebuild_stale_reports
from logstrata.plans.steps import step
from logstrata.session import overridden
from logstrata.sources.files import Location
from logstrata.sources.layer_csv import with_internal_names, with_published_names
from logstrata.sources.scratch import output_folder
from logstrata.sources.tables import attach_table, read_requests, write_table
from logstrata.sources.versioned import NO_DAY, VersionedTable

log = logging.getLogger(__name__)

RETAINED_TABLE = "retained_requests"
MASK_AFTER, DELETE_AFTER = 7, 21
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class RetentionResult(NamedTuple):
    """Day partitions masked and deleted by a run. ``None`` represents rows with no timestamp."""

    masked: list[date | None]
    deleted: list[date]


def store_by_day(requests: DataFrame, table: str, folder: str) -> None:
    """Write the unmasked requests partitioned by day and register them as a table.

    Skip the write if the folder already holds a complete copy, to avoid restoring erased values.
    """
    df = requests.withColumns({"is_masked": F.lit(False), "day": F.to_date("datetime")})
    success_marker = Location(df.sparkSession, folder) / "_stored.json"
    if not success_marker.exists():
        write_table(df, folder, "day")
        success_marker.create_json({"table": table})
    attach_table(df.sparkSession, table, folder, df.schema, "day")


def mask(requests: DataFrame) -> DataFrame:
    """Mask PII: the referer, the user agent and the last octet of the client IP."""
    return requests.withColumns(_masked_fields() | {"is_masked": F.lit(True)})


def _masked_fields() -> dict[str, Column]:
    masked_ip = mask_address(F.col("client_ip"))
    null_string = F.lit(None).cast("string")
    return {"client_ip": masked_ip, "referer": null_string, "user_agent": null_string}


def enforce_retention(
    spark: SparkSession,
    table: str,
    mask_after: int = MASK_AFTER,
    delete_after: int = DELETE_AFTER,
    today: date | None = None,
) -> RetentionResult:
    """Apply the retention policy idempotently to a table created by :func:`store_by_day`.

    Age is measured in days before ``today``, which defaults to the table's latest day. Rows with
    no timestamp are masked because their age is unknown.
    """
    stored_df = spark.table(table)
    masked_by_day = dict(
        stored_df.groupBy("day").agg(F.bool_and("is_masked")).collect()
    )
    days = sorted(day for day in masked_by_day if day)
    age_by_day = {day: ((today or days[-1]) - day).days for day in days}
    expired_days = [day for day in days if age_by_day[day] >= delete_after]
    maskable_days = [
        day for day in days if mask_after <= age_by_day[day] < delete_after
    ]
    days_to_mask = [
        day for day in (*maskable_days, None) if masked_by_day.get(day) is False
    ]

    if days_to_mask:
        needs_masking = F.coalesce(
            F.col("day").isin(days_to_mask),
            F.col("day").isNull() & F.lit(None in days_to_mask),
        )
        with overridden(spark, {_OVERWRITE_MODE: "dynamic"}):
            masked_df = mask(stored_df.where(needs_masking)).hint("rebalance", "day")
            masked_df.write.insertInto(table, overwrite=True)
    empty_query = (
        f"SELECT {', '.join('NULL' for _ in stored_df.drop('day').columns)} WHERE false"
    )
    for day in expired_days:
        partition = f"PARTITION (day = '{day.isoformat()}')"
        spark.sql(f"INSERT OVERWRITE IDENTIFIER(?) {partition} {empty_query}", [table])
        spark.sql(f"ALTER TABLE IDENTIFIER(?) DROP IF EXISTS {partition}", [table])
    log.info(
        "table %s: %d days masked, %d deleted",
        table,
        len(days_to_mask),
        len(expired_days),
    )
    return RetentionResult(days_to_mask, expired_days)


def enforce_on_lake(
    lake: Lake,
    today: date,
    mask_after: int = MASK_AFTER,
    delete_after: int = DELETE_AFTER,
) -> None:
    """Apply the retention policy to every lake layer, including its CSV, and rebuild stale reports.

    A layer with any rows to mask or delete is fully rewritten, as its CSV isn't partitioned by day.
    """
    for layer in LAYERS:
        with step(f"enforce retention on the {layer.name} layer"):
            df = lake.stored(layer)
            timestamp = (
                parse_log_time(tidy(F.col("datetime")))
                if layer == RAW
                else F.col("datetime")
            )
            age = F.coalesce(
                F.date_diff(F.lit(today), F.to_date(timestamp)), F.lit(mask_after)
            )
            mask_exprs = {
                name: F.when(age >= mask_after, value)
                .otherwise(F.col(name))
                .alias(name)
                for name, value in _masked_fields().items()
                if name in df.columns
            }
            needs_rewrite = (age >= delete_after) | (
                F.struct(*mask_exprs.values()) != F.struct(*mask_exprs)
            )
            if not df.where(needs_rewrite).isEmpty():
                lake.revise(layer, df.where(age < delete_after).withColumns(mask_exprs))
            lake.purge(layer)
    rebuild_stale_reports(lake)


def enforce_on_incremental_lake(
    lake: IncrementalLake,
    today: date,
    mask_after: int = MASK_AFTER,
    delete_after: int = DELETE_AFTER,
) -> list[str]:
    """Apply the retention policy to an incremental lake, rewriting only days that need masking.

    Superseded files written by earlier applications are not removed. Their paths are returned, and
    the old values persist until those paths are deleted. Log lines for expired days are never
    reloaded. Other requests that arrive late for an old day are handled by the next run. A
    correction for a masked day cannot match its original request and is inserted as a new row.
    """
    raw = lake.tables[RAW]
    tables = [*lake.inputs, lake.superseded]
    age_by_day = {
        day: mask_after if day == NO_DAY else (today - date.fromisoformat(day)).days
        for table in tables
        for day in table.partitions
    }
    maskable_days = [
        day for day in age_by_day if mask_after <= age_by_day[day] < delete_after
    ]
    expired_through = (today - timedelta(delete_after)).isoformat()
    with step("delete the expired days"):
        if raw.exists and expired_through != raw.facts.get("expired_through"):
            raw.note(expired_through=expired_through)
        for table in tables:
            table.drop([day for day in age_by_day if age_by_day[day] >= delete_after])
    with step("mask the old days"):
        lake.settle(
            maskable_days, lambda late_df: mask(late_df).select(late_df.columns)
        )
        if raw.exists:
            _mask_raw_days(raw, maskable_days)
    lake.refresh()
    return lake.vacuum()


def _mask_raw_days(raw: VersionedTable, days: list[str]) -> None:
    """Mask PII in the given day partitions of the raw table.

    Keep the missing-referer placeholder, as the cleansed layer derives ``referer_present`` from it.
    """
    referer = F.when(tidy(F.col("referer")) == NOT_AVAILABLE, NOT_AVAILABLE)
    mask_exprs = _masked_fields() | {"referer": referer}
    needs_masking = F.struct(
        *(value.alias(name) for name, value in mask_exprs.items())
    ) != F.struct(*mask_exprs)
    if days_to_mask := raw.partitions_of(
        with_internal_names(raw.read(days)).where(needs_masking)
    ):
        masked_df = with_internal_names(raw.read(days_to_mask)).withColumns(mask_exprs)
        masked_days = {*raw.facts.get("masked_days", ()), *days_to_mask} & set(
            raw.partitions
        )
        raw.replace(
            days_to_mask,
            with_published_names(masked_df),
            masked_days=sorted(masked_days),
        )


def anonymize_old_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enforce retention on a copy of the cleansed requests, created on the first run."""
    folder = f"{output_folder(spark, out_dir, 'retention')}/{RETAINED_TABLE}"
    with step("store the requests by day"):
        store_by_day(read_requests(spark, data_dir), RETAINED_TABLE, folder)
    with step("enforce retention"):
        enforce_retention(spark, RETAINED_TABLE)
    return spark.table(RETAINED_TABLE).select(
        "row_id",
        "datetime",
        "client_ip",
        "request",
        "referer",
        "user_agent",
        "is_masked",
    )


ANONYMIZE_OLD_REQUESTS_SQL = f"""
SELECT row_id, datetime,
       CASE WHEN NOT is_masked THEN client_ip
            WHEN regexp_full_match(client_ip, '{IPV4_PATTERN}')
            THEN regexp_replace(client_ip, '[0-9]+$', '0') END AS client_ip,
       request, if(is_masked, NULL, referer) AS referer,
       if(is_masked, NULL, user_agent) AS user_agent, is_masked
FROM (SELECT *, CAST(max(datetime) OVER () AS DATE) - CAST(datetime AS DATE) AS age,
             coalesce(age >= 7, true) AS is_masked
      FROM cleansed_requests)
WHERE age IS NULL OR age < 21
"""
