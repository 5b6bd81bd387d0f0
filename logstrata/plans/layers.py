"""Layer jobs: log files to raw, raw to cleansed, cleansed to curated and the hourly reports.

Each job can run independently, overwrites its outputs and returns row counts by output name.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from logstrata import plain_sql as sql
from logstrata import schemas
from logstrata.operators.hourly import count_across_devices, count_per_device
from logstrata.operators.layers import (
    to_cleansed,
    to_curated,
    to_raw,
    cast_cleansed_columns,
)
from logstrata.operators.profiling import missing_counts
from logstrata.plans.lake import (
    ACROSS_DEVICE,
    CLEANSED,
    CURATED,
    PER_DEVICE,
    RAW,
    Lake,
    Output,
)
from logstrata.plans.steps import step
from logstrata.sources.layer_csv import read_layer_csv
from logstrata.sources.log_files import to_access_lines, read_lines, tasks_sized_for
from logstrata.sources.scratch import output_folder
from logstrata.sources.tables import read_requests, table_path

log = logging.getLogger(__name__)

RowCounts = dict[str, int]
REPORTS = {PER_DEVICE: count_per_device, ACROSS_DEVICE: count_across_devices}


def load_raw(lake: Lake, log_folder: str) -> RowCounts:
    """Build the raw layer from a folder of log files and log missing value counts per column."""
    with step("read the log files"):
        lines_df = read_lines(lake.spark, log_folder)
    with step("parse, deduplicate and clean the lines"):
        raw_df = to_raw(lines_df)
    with step("store the raw layer"), tasks_sized_for(lines_df, log_folder):
        row_count, missing_by_column = lake.publish(
            RAW, raw_df, log_folder, missing_counts(raw_df)
        )
    log.info("missing values: %s", missing_by_column)
    return {RAW.name: row_count}


def load_cleansed(
    lake: Lake, raw_csv: str | None = None, *, line_breaks: bool = True
) -> RowCounts:
    """Build the cleansed layer from a raw CSV folder, defaulting to the lake's raw table."""
    with step("read the raw layer"):
        if raw_csv:
            raw_df = read_layer_csv(
                lake.spark, raw_csv, schemas.RAW_REQUESTS, line_breaks=line_breaks
            )
        else:
            raw_df = lake.read(RAW)
    with step("read times and flag referers"):
        cleansed_df = to_cleansed(raw_df)
    return {CLEANSED.name: lake.publish(CLEANSED, cleansed_df, raw_csv).row_count}


def load_curated_details(
    lake: Lake, cleansed_csv: str | None = None, *, line_breaks: bool = True
) -> RowCounts:
    """Build the curated details from a cleansed CSV folder, defaulting to the lake's table."""
    with step("read the cleansed layer"):
        if cleansed_csv:
            cleansed_df = read_layer_csv(
                lake.spark, cleansed_csv, schemas.CLEANSED_CSV, line_breaks=line_breaks
            )
        else:
            cleansed_df = lake.read(CLEANSED)
    with step("type the columns and drop the referer"):
        curated_df = to_curated(cleansed_df)
    return {CURATED.name: lake.publish(CURATED, curated_df, cleansed_csv).row_count}


def publish_reports(
    lake: Lake,
    details_df: DataFrame | None = None,
    reports: Iterable[Output] = tuple(REPORTS),
) -> RowCounts:
    """Publish hourly reports. By default, build both from the lake's curated details."""
    with step("read the curated details"):
        details_df = lake.read(CURATED) if details_df is None else details_df
    return {
        out.name: lake.publish(out, REPORTS[out](details_df)).row_count
        for out in reports
    }


def rebuild_stale_reports(lake: Lake) -> None:
    """Recompute both reports if the curated details changed, and purge older report versions."""
    version = lake.table(CURATED).receipt["version"]
    for report, aggregate in REPORTS.items():
        with step(f"correct the {report.name} report"):
            if lake.table(report).receipt.get("details_version") != version:
                lake.revise(
                    report, aggregate(lake.stored(CURATED)), details_version=version
                )
            lake.purge(report, details_version=version)


def load_curated(
    lake: Lake, cleansed_csv: str | None = None, *, line_breaks: bool = True
) -> RowCounts:
    """Build the whole curated layer: the details, then both hourly reports."""
    return load_curated_details(
        lake, cleansed_csv, line_breaks=line_breaks
    ) | publish_reports(lake)


def run_layers(lake: Lake, log_folder: str, *, resume: bool = False) -> RowCounts:
    """Run the full pipeline, building each layer from the previous layer's stored output.

    With ``resume``, skip the jobs that an interrupted run over the same log folder completed and
    only count the rows in their outputs.
    """
    jobs = (
        ((RAW,), log_folder, lambda: load_raw(lake, log_folder)),
        ((CLEANSED,), None, lambda: load_cleansed(lake)),
        ((CURATED,), None, lambda: load_curated_details(lake)),
        ((PER_DEVICE, ACROSS_DEVICE), None, lambda: publish_reports(lake)),
    )
    counts: RowCounts = {}
    for outputs, source, job in jobs:
        if resume and all(lake.is_finished(output, source) for output in outputs):
            counts |= {output.name: lake.count(output) for output in outputs}
        else:
            counts |= job()
    return counts


def export_report_inputs(lake: Lake, log_folder: str, data_dir: str) -> None:
    """Export the log lines and the raw and cleansed layers as Parquet inputs for the reports."""
    tables = {
        "access_lines": to_access_lines(read_lines(lake.spark, log_folder)),
        "raw_requests": lake.read(RAW),
        "cleansed_requests": cast_cleansed_columns(lake.read(CLEANSED)),
    }
    for name, df in tables.items():
        with step(f"write table {name}"):
            df.write.parquet(table_path(data_dir, name), mode="overwrite")


def agg_per_device(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish request counts per hour and client IP, split into GET, POST and HEAD."""
    lake = Lake(spark, output_folder(spark, out_dir, "lake"))
    publish_reports(lake, read_requests(spark, data_dir), [PER_DEVICE])
    return lake.read(PER_DEVICE)


def agg_across_device(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish request counts per hour across all clients, split into GET, POST and HEAD."""
    lake = Lake(spark, output_folder(spark, out_dir, "lake"))
    publish_reports(lake, read_requests(spark, data_dir), [ACROSS_DEVICE])
    return lake.read(ACROSS_DEVICE)


AGG_PER_DEVICE_SQL = f"""
SELECT {sql.day_hour("datetime")} AS day_hour, client_ip, count(*) AS count_of_records,
       {sql.METHOD_COUNTS}
FROM cleansed_requests GROUP BY ALL
"""

AGG_ACROSS_DEVICE_SQL = f"""
SELECT {sql.day_hour("datetime")} AS day_hour, count(client_ip) AS no_of_clients,
       count(*) AS count_of_records, {sql.METHOD_COUNTS}
FROM cleansed_requests GROUP BY ALL
"""
