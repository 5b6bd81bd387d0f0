"""Data quality checks: quarantine invalid lines and rows, and reconcile counts across layers."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logstrata import plain_sql as sql
from logstrata import schemas
from logstrata.functions import times
from logstrata.functions.http import STANDARD_METHODS, status_in_class
from logstrata.functions.text import NOT_AVAILABLE, matches_whole, tidy
from logstrata.operators.joins import null_safe_join
from logstrata.operators.layers import to_cleansed, to_curated, to_raw
from logstrata.operators.parsing import parse_lines, with_column_evaluated_once
from logstrata.plans.lake import ACROSS_DEVICE, CURATED, PER_DEVICE, Lake
from logstrata.plans.layers import publish_reports
from logstrata.plans.steps import step
from logstrata.sources.scratch import (
    materialize_with_metrics,
    materialized,
    output_folder,
)
from logstrata.sources.tables import (
    attach_table,
    read_access_lines,
    summary_frame,
    table_path,
)

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_requests"
VALIDATED_TABLE = "validated_requests"


class QualityError(ValueError):
    """Raised when data fails a quality check and should not be published."""


def with_rejection_reason(lines_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first check each line fails, or null if it is valid."""
    client_ip = F.col("client_ip")
    reason = (
        F.when(F.trim("value") == "", "blank")
        .when(client_ip == "", "no_match")
        .when(~matches_whole(client_ip, " *+[0-9A-Fa-f.:]++ *+"), "bad_client")
        .when(times.parse_log_time(F.col("datetime")).isNull(), "bad_time")
        .when(~matches_whole(F.col("status_code"), "[1-5][0-9]{2}"), "bad_status")
        .when(~matches_whole(F.col("size"), "-|[0-9]++"), "bad_size")
    )
    parsed_df = parse_lines(lines_df, ("client_ip", "datetime", "status_code", "size"))
    return with_column_evaluated_once(parsed_df, "reason", reason).select(
        *lines_df.columns, "reason"
    )


def split_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write bad lines to ``outcome=quarantine`` and the rest to ``outcome=accepted`` in one pass.

    Fails unless the two add up to the input. Returns the stored bad lines.
    """
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    checked_df = with_rejection_reason(lines_df).withColumn("outcome", outcome)
    with step("write accepted and quarantined lines"):
        writer = checked_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(folder, mode="overwrite", partitionBy="outcome")
    with step("check that no line is lost"):
        stored_df = lines_df.sparkSession.read.schema(checked_df.schema).parquet(folder)
        counts = dict(stored_df.groupBy("outcome").count().collect())
        expected = lines_df.count()
        log.info("%d lines: %s", expected, counts)
        if sum(counts.values()) != expected:
            raise QualityError(f"{expected} lines were read, but {counts} stored")
    return stored_df.where(F.col("outcome") == "quarantine").drop("outcome")


def check_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise :class:`QualityError` listing any column name or type mismatches with the schema."""
    expected = {
        (field.name, field.dataType.simpleString()) for field in expected_schema
    }
    if expected != (actual := set(df.dtypes)):
        raise QualityError(
            f"columns missing: {sorted(expected - actual)}; not expected: {sorted(actual - expected)}"
        )


def _rules() -> dict[str, Column]:
    """Map each rule name to the condition a row must satisfy. A null result counts as a failure."""
    no_referer = F.coalesce("referer", F.lit(NOT_AVAILABLE)) == NOT_AVAILABLE
    return {
        "client_missing": F.col("client_ip") != NOT_AVAILABLE,
        "time_missing": F.col("datetime").isNotNull(),
        "method_unknown": F.col("method").isin(*STANDARD_METHODS),
        "status_invalid": status_in_class(1, 5),
        "referer_flag_wrong": F.col("referer_present")
        == F.when(no_referer, "N").otherwise("Y"),
        "key_repeated": F.col("row_id") == F.coalesce("first_row_id", "row_id"),
    }


def find_duplicate_keys(cleansed_df: DataFrame) -> DataFrame:
    """Return each duplicated request key with its lowest ``row_id`` as ``first_row_id``."""
    grouped = cleansed_df.groupBy(*schemas.REQUEST_KEY)
    key_counts_df = grouped.agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("rows")
    )
    return key_counts_df.where(F.col("rows") > 1).drop("rows")


def with_failed_rules(
    cleansed_df: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Add a ``failed_rules`` column listing the rules that each row violates.

    Pass a materialized result of :func:`find_duplicate_keys` so that Spark knows its size. Spark
    broadcasts it if it is small, and otherwise splits skewed keys across several tasks.
    """
    violations = (
        F.when(~condition.eqNullSafe(True), name)
        for name, condition in _rules().items()
    )
    return null_safe_join(
        cleansed_df, duplicate_keys_df, schemas.REQUEST_KEY, "left"
    ).select(
        *cleansed_df.columns,
        F.array_compact(F.array(*violations)).alias("failed_rules"),
    )


def validate(
    cleansed_df: DataFrame, folder: str, max_failure_percent: int = 1
) -> DataFrame:
    """Split rows into quarantine and validated tables and return a summary per rule.

    Both tables are written as partitions of ``folder``. Failures are counted in the same pass.
    """
    spark = cleansed_df.sparkSession
    observation = Observation()
    with step("check the schema"):
        check_schema(cleansed_df, schemas.CLEANSED_REQUESTS)
    duplicate_keys_df = find_duplicate_keys(cleansed_df)
    with step("write validated and quarantined rows"), materialized(
        duplicate_keys_df
    ) as keys_df:
        checked_df = with_failed_rules(cleansed_df, keys_df)
        failure_aggs = (
            F.count_if(F.array_contains("failed_rules", r)).alias(r) for r in _rules()
        )
        observed_df = checked_df.observe(
            observation, F.count("*").alias("rows"), *failure_aggs
        )
        table = F.when(F.size("failed_rules") > 0, QUARANTINE_TABLE).otherwise(
            VALIDATED_TABLE
        )
        writer = observed_df.withColumn("table", table).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(folder, mode="overwrite", partitionBy="table")
        for name, df in (
            (QUARANTINE_TABLE, checked_df),
            (VALIDATED_TABLE, cleansed_df),
        ):
            attach_table(spark, name, f"{folder}/table={name}", df.schema)
    metrics = observation.get
    total = metrics.pop("rows")
    summary = [
        (rule, total, n, n * 100 <= total * max_failure_percent)
        for rule, n in metrics.items()
    ]
    summary_schema = (
        "rule_name string, checked_rows bigint, failed_rows bigint, passed boolean"
    )
    return summary_frame(spark, summary, summary_schema)


def reconcile(lines_df: DataFrame, lake: Lake) -> DataFrame:
    """Return daily counts of log lines and of records in the lake's three curated outputs.

    Raise :class:`QualityError` if the details and the two reports differ in any day's total.
    """
    parsed_df = parse_lines(lines_df, ["datetime"]).withColumn(
        "datetime", tidy(F.col("datetime"))
    )
    report_day = times.date_from_label("day_hour")
    record_count = F.col("count_of_records")
    sources = {
        "line_count": (
            parsed_df,
            F.to_date(times.parse_log_time(F.col("datetime"))),
            F.lit(1),
        ),
        "curated_rows": (lake.read(CURATED), F.to_date("datetime"), F.lit(1)),
        "per_device_total": (lake.read(PER_DEVICE), report_day, record_count),
        "across_device_total": (lake.read(ACROSS_DEVICE), report_day, record_count),
    }
    count_dfs = (
        df.select(day.alias("day"), F.lit(name).alias("source"), count.alias("count"))
        for name, (df, day, count) in sources.items()
    )
    totals = (
        F.sum(F.when(F.col("source") == name, F.col("count")).otherwise(0)).alias(name)
        for name in sources
    )
    curated_columns = list(sources)[1:]
    is_mismatch = F.least(*curated_columns) != F.greatest(*curated_columns)
    daily_df, metrics = materialize_with_metrics(
        reduce(DataFrame.union, count_dfs).groupBy("day").agg(*totals),
        unequal=F.count_if(is_mismatch),
    )
    if metrics["unequal"]:
        example = daily_df.where(is_mismatch).first()
        raise QualityError(
            f"the outputs disagree on {metrics['unequal']} days, such as {example}"
        )
    dropped = F.col("line_count") - F.col("curated_rows")
    return daily_df.select(
        "day", "line_count", dropped.alias("dropped_lines"), *curated_columns
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed log lines with a reason instead of collapsing them into one record."""
    folder = f"{output_folder(spark, out_dir, 'quarantine')}/checked_lines"
    quarantined_df = split_lines(read_access_lines(spark, data_dir), folder)
    return quarantined_df.select("line_id", "server", "reason", "value")


def validate_cleansed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the cleansed layer against the quality rules and quarantine failing rows."""
    cleansed_df = spark.read.parquet(table_path(data_dir, "cleansed_requests"))
    return validate(
        cleansed_df, f"{output_folder(spark, out_dir, 'validation')}/checked_requests"
    )


def reconcile_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the curated details and both reports, and reconcile their counts with the log lines."""
    lines_df = read_access_lines(spark, data_dir)
    lake = Lake(spark, output_folder(spark, out_dir, "lake"))
    lake.publish(CURATED, to_curated(to_cleansed(to_raw(lines_df))), data_dir)
    publish_reports(lake)
    with step("reconcile the outputs"):
        return reconcile(lines_df, lake)


QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, server,
       CASE WHEN regexp_full_match(value, ' *') THEN 'blank'
            WHEN client_ip = '' THEN 'no_match'
            WHEN NOT regexp_full_match(trim(client_ip, ' '), '[0-9A-Fa-f.:]+') THEN 'bad_client'
            WHEN {sql.log_time("datetime")} IS NULL THEN 'bad_time'
            WHEN NOT regexp_full_match(status_code, '[1-5][0-9][0-9]') THEN 'bad_status'
            WHEN size <> '-' AND NOT regexp_full_match(size, '[0-9]+') THEN 'bad_size'
       END AS reason, value
FROM {sql.PARSED_LINES} WHERE reason IS NOT NULL
"""

VALIDATE_CLEANSED_ROWS_SQL = f"""
SELECT rule_name, checked_rows, failed_rows, failed_rows * 100 <= checked_rows AS passed
FROM (UNPIVOT (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (client_ip IS NULL OR client_ip = 'NA') AS client_missing,
           count(*) FILTER (datetime IS NULL) AS time_missing,
           count(*) FILTER (method IS NULL OR method NOT IN {STANDARD_METHODS}) AS method_unknown,
           count(*) FILTER (coalesce(status_code, 0) NOT BETWEEN 100 AND 599) AS status_invalid,
           count(*) FILTER (referer_present <> if(referer IS NULL OR referer = 'NA', 'N', 'Y'))
               AS referer_flag_wrong,
           count(*) - count(DISTINCT (client_ip, datetime, method)) AS key_repeated
    FROM cleansed_requests)
    ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule_name VALUE failed_rows)
"""

RECONCILE_LAYERS_SQL = f"""
SELECT day, line_count, line_count - records AS dropped_lines, records AS curated_rows,
       records AS per_device_total, records AS across_device_total
FROM (SELECT CAST({sql.log_time(sql.trim_to_null("datetime"))} AS DATE) AS day, count(*) AS line_count,
             count(DISTINCT (client_ip, datetime, method)) AS records
      FROM {sql.PARSED_LINES} GROUP BY day)
"""
