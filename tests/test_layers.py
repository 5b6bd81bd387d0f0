"""Tests for the raw, cleansed and curated layers and the hourly reports. All log lines are synthetic."""

import csv
import gzip
import logging
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from logstrata import schemas
from logstrata.operators import hourly
from logstrata.operators.dedup import deduplicate_by_key
from logstrata.operators.layers import to_cleansed, to_curated, to_raw
from logstrata.plans import layers
from logstrata.plans.lake import (
    ACROSS_DEVICE,
    CLEANSED,
    CURATED,
    OUTPUTS,
    PER_DEVICE,
    RAW,
    Lake,
)
from logstrata.plans.steps import StepFailed
from logstrata.schemas import REQUEST_KEY_WITH_URL
from logstrata.sources import log_files
from logstrata.sources.tables import read_access_lines, read_requests
from tests import naive
from tests.support import (
    START_TIME,
    assert_rows_equal,
    time_at,
    get_data_file_mtimes,
    collect_dicts,
    frame,
    make_access_lines_df,
    make_log_line,
    get_physical_plan,
    stopping_at,
    read_table_rows,
    collect_sorted_tuples,
)

LOG_LINES = [
    make_log_line(url="/filter/27|13?a=1&b=%20x-y", size=30577),
    make_log_line(url="/other"),
    make_log_line(
        "  10.0.0.2",
        time_at(5),
        "POST",
        size="-",
        referer="http://a.example/",
        agent='u\\"a',
    ),
    make_log_line(time=time_at(hours=13), method="PUT"),
    make_log_line(time="31/Feb/2024:03:00:00 +0000", method="HEAD"),
    make_log_line().replace("- -", "- alex"),
    make_log_line(referer=""),
    "",
]
EXPECTED_ROW_COUNTS = {
    "raw": 5,
    "cleansed": 5,
    "curated": 5,
    "per_device": 5,
    "across_device": 3,
}
EXPECTED_HOURLY_ROWS = [
    ("2024-03-04 0", 2, 2, 1, 1, 0),
    ("2024-03-04 13", 1, 1, 0, 0, 0),
    (None, 1, 2, 0, 0, 1),
]


def write_logs(log_dir: Path, lines: list[str]) -> str:
    """Write alternating lines to a plain log file and a gzipped one in a subdirectory."""
    (log_dir / "rotated").mkdir(parents=True)
    current, rotated = (
        "".join(f"{line}\n" for line in lines[offset::2]).encode() for offset in (0, 1)
    )
    (log_dir / "access.log").write_bytes(current)
    (log_dir / "rotated" / "access.log.1.gz").write_bytes(gzip.compress(rotated))
    return str(log_dir)


def read_csv_rows(csv_dir: object) -> list[dict]:
    files = Path(str(csv_dir)).glob("*.csv")
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def logs(tmp_path) -> str:
    return write_logs(tmp_path / "logs", LOG_LINES)


def test_to_raw_cleans_fields_and_deduplicates_malformed_lines(spark):
    raw_df = to_raw(make_access_lines_df(spark, LOG_LINES[:3] + LOG_LINES[5:]))
    assert raw_df.dtypes == [(name, "string") for name in schemas.RAW_REQUESTS.names]
    assert collect_sorted_tuples(raw_df.drop("row_id", "datetime")) == [
        ("", "", "", "", None, "", ""),
        ("  10.0.0.2", "POST", "/", "200", None, "http://a.example/", "u\\"),
        ("10.0.0.1", "GET", "/filter/2713a1b20xy", "200", "29.86", "NA", "Browser/1.0"),
    ]


def test_deduplication_key_can_include_url(spark):
    assert (
        to_raw(
            make_access_lines_df(spark, LOG_LINES[:2] * 2), REQUEST_KEY_WITH_URL
        ).count()
        == 2
    )


def test_to_raw_keeps_one_intact_record_per_key(spark, awkward_dir):
    lines = [row["value"] for row in read_table_rows(awkward_dir, "access_lines")]
    candidates = naive.group_by(map(naive.cleaned, lines), naive.request_key)
    raw_rows = collect_dicts(to_raw(read_access_lines(spark, awkward_dir)))

    assert len(raw_rows) == len(
        {naive.request_key(naive.fields(line)) for line in lines}
    )
    assert len({int(row.pop("row_id")) for row in raw_rows}) == len(raw_rows)
    assert set(map(naive.request_key, raw_rows)) == set(candidates)
    for row in raw_rows:
        size = row["size_in_kb"] and float(row["size_in_kb"])
        assert row | {"size_in_kb": size} in candidates[naive.request_key(row)]


def test_deduplication_is_deterministic_and_idempotent(spark, awkward_dir):
    requests_df = read_requests(spark, awkward_dir)
    deduped_df = deduplicate_by_key(requests_df)
    assert_rows_equal(
        deduplicate_by_key(requests_df.union(requests_df).repartition(7)),
        collect_sorted_tuples(deduped_df),
    )
    assert_rows_equal(deduplicate_by_key(deduped_df), collect_sorted_tuples(deduped_df))


def test_to_curated_casts_non_numeric_status_to_null(spark):
    curated_df = to_curated(
        to_cleansed(to_raw(make_access_lines_df(spark, [make_log_line(status="-")])))
    )
    assert collect_sorted_tuples(curated_df.drop("row_id")) == [
        ("10.0.0.1", START_TIME, "GET", "/", None, 1.0, "Browser/1.0", "N")
    ]


def test_per_device_counts_sum_to_hourly_totals_for_custom_methods(spark, awkward_dir):
    requests_df = read_requests(spark, awkward_dir)
    methods = ("GET", "PUT")
    totals_df = hourly.count_across_devices(requests_df, methods)
    assert totals_df.columns[-2:] == ["no_get", "no_put"]
    rolled_up_df = (
        hourly.count_per_device(requests_df, methods).groupBy("day_hour").sum()
    )
    assert_rows_equal(
        rolled_up_df, collect_sorted_tuples(totals_df.drop("no_of_clients"))
    )


def test_run_publishes_all_outputs_as_table_and_csv(spark, lake, logs, caplog):
    with caplog.at_level(logging.INFO, "logstrata"):
        assert layers.run_layers(lake, logs) == EXPECTED_ROW_COUNTS

    assert (
        collect_sorted_tuples(spark.sql("SELECT * FROM log_agg_across_device"))
        == EXPECTED_HOURLY_ROWS
    )
    assert {"client/ip", "size_in_KB", "referer_present(Y/N)"} < set(
        spark.table("curate_log_details").columns
    )
    for output in OUTPUTS:
        rows = read_csv_rows(lake.csv_folder(output))
        assert len(rows) == lake.count(output) == EXPECTED_ROW_COUNTS[output.name]
        assert list(rows[0]) == spark.table(output.table).drop("day").columns
        assert f"table {output.table} holds {len(rows)} rows" in caplog.text
    assert "10.0.0.2" in {
        row["client/ip"] for row in read_csv_rows(lake.csv_folder(RAW))
    }
    assert "'size_in_kb': 2" in caplog.text


def test_large_csv_export_is_gzipped_unless_compression_is_disabled(
    spark, lake, tmp_path
):
    df = spark.range(40_000).selectExpr(
        "string(id) AS row_id",
        "sha2(string(id), 256) AS request",
        "repeat('a', 200) AS user_agent",
    )
    uncompressed_lake = Lake(spark, str(tmp_path / "plain"), compression="none")
    assert (
        lake.publish(RAW, df).row_count
        == uncompressed_lake.publish(RAW, df).row_count
        == 40_000
    )

    files = Path(str(lake.csv_folder(RAW))).glob("*.csv.gz")
    texts = (gzip.decompress(path.read_bytes()).decode() for path in files)
    exported_rows = [row for text in texts for row in csv.DictReader(text.splitlines())]
    assert sorted(exported_rows, key=lambda row: int(row["row_id"])) == collect_dicts(
        df
    )
    assert len(read_csv_rows(uncompressed_lake.csv_folder(RAW))) == 40_000
    assert (
        4 * lake.csv_folder(RAW).total_bytes()
        < uncompressed_lake.csv_folder(RAW).total_bytes()
    )
    assert lake.is_finished(RAW)


def test_rerun_with_new_input_overwrites_all_outputs(lake, logs, tmp_path, awkward_dir):
    lines = [row["value"] for row in read_table_rows(awkward_dir, "access_lines")]
    deduped_by_key = {
        naive.request_key(naive.fields(line)): naive.cleaned(line) for line in lines
    }
    records = [
        {
            "client_ip": naive.tidy(row["client_ip"]),
            "datetime": naive.parse_local_timestamp(naive.tidy(row["datetime"])),
            "method": naive.tidy(row["method"]),
        }
        for row in deduped_by_key.values()
    ]
    layers.run_layers(lake, logs)
    counts = layers.run_layers(lake, write_logs(tmp_path / "other", lines), resume=True)

    assert_rows_equal(lake.read(PER_DEVICE), naive.per_device(records))
    assert_rows_equal(lake.read(ACROSS_DEVICE), naive.across_device(records))
    assert len(read_csv_rows(lake.csv_folder(ACROSS_DEVICE))) == counts["across_device"]


def test_compressed_input_per_task_is_bounded(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(log_files, "COMPRESSED_BYTES_PER_TASK", 1)
    monkeypatch.setattr(
        layers,
        "to_raw",
        lambda lines_df: lines_df.selectExpr("string(spark_partition_id()) AS task"),
    )
    log_dir = tmp_path / "logs"
    num_files = 3 * spark.sparkContext.defaultParallelism
    log_dir.mkdir()
    for i in range(num_files):
        (log_dir / f"access.log.{i}.gz").write_bytes(
            gzip.compress(make_log_line().encode())
        )

    assert layers.load_raw(lake, str(log_dir)) == {"raw": num_files}
    assert lake.read(RAW).distinct().count() == num_files
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_empty_logs_produce_empty_outputs(lake, tmp_path):
    assert set(layers.run_layers(lake, write_logs(tmp_path / "logs", [])).values()) == {
        0
    }


def test_layers_can_load_from_upstream_csv_exports(spark, lake, logs, tmp_path):
    cleansed_lake, curated_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("second", "third")
    )
    layers.load_raw(lake, logs)
    layers.load_cleansed(cleansed_lake, str(lake.csv_folder(RAW)))
    layers.load_curated(
        curated_lake, str(cleansed_lake.csv_folder(CLEANSED)), line_breaks=False
    )
    assert (
        collect_sorted_tuples(curated_lake.read(ACROSS_DEVICE)) == EXPECTED_HOURLY_ROWS
    )


def test_cleansed_csv_allows_timezone_offsets_and_non_numeric_status(lake, tmp_path):
    header = (
        schemas.PUBLISHED_NAMES.get(name, name)
        for name in schemas.CLEANSED_REQUESTS.names
    )
    (tmp_path / "cleansed.csv").write_text(
        f"{','.join(header)}\n"
        "0,10.0.0.1,2024-03-04T00:00:00.000Z,GET,/,NA,1.0,NA,a,N\n"
        "8589934592,10.0.0.2,2024-03-04T00:00:00.000+03:30,GET,/,200,,NA,a,N\n"
    )
    layers.load_curated_details(lake, str(tmp_path / "cleansed.csv"))
    curated_df = lake.read(CURATED).select("row_id", "datetime", "status_code")
    assert collect_sorted_tuples(curated_df) == [
        (0, START_TIME, None),
        (2**33, START_TIME, 200),
    ]


def test_resume_skips_completed_layers_and_rebuilds_partial_layer(spark, lake, logs):
    with stopping_at(Lake, "export_csv", call=2):
        layers.run_layers(lake, logs)
    restarted_lake = Lake(spark, str(lake.root))
    raw_mtimes = get_data_file_mtimes(str(lake.table_folder(RAW)))
    spark.sql("DROP TABLE raw_log_details")
    with pytest.raises(FileNotFoundError):
        restarted_lake.read(CLEANSED)

    assert layers.run_layers(restarted_lake, logs, resume=True) == EXPECTED_ROW_COUNTS
    assert get_data_file_mtimes(str(lake.table_folder(RAW))) == raw_mtimes
    assert (
        collect_sorted_tuples(restarted_lake.read(ACROSS_DEVICE))
        == EXPECTED_HOURLY_ROWS
    )


def test_failed_load_preserves_previous_table_and_csv(spark, lake, logs, tmp_path):
    layers.run_layers(lake, logs)
    original_rows = collect_sorted_tuples(spark.table("curate_log_details"))
    header = (
        schemas.PUBLISHED_NAMES.get(name, name)
        for name in schemas.CLEANSED_REQUESTS.names
    )
    (tmp_path / "bad.csv").write_text(
        f"{','.join(header)}\n0,,,,,,1.0,,,N\n1,,,,,,no size,,,N\n"
    )
    for _ in range(2):
        with pytest.raises(StepFailed, match="replace table curate_log_details"):
            layers.load_curated(lake, str(tmp_path / "bad.csv"))

    assert collect_sorted_tuples(spark.table("curate_log_details")) == original_rows
    assert (
        len(read_csv_rows(lake.csv_folder(CURATED)))
        == lake.count(CURATED)
        == len(original_rows)
    )
    assert not lake.is_finished(CURATED)
    assert len(lake.table_folder(CURATED).names()) <= 2


def test_day_filter_prunes_partitions(spark, lake, awkward_dir):
    lake.publish(CURATED, to_curated(read_requests(spark, awkward_dir)))
    timestamps = (
        row["datetime"] for row in read_table_rows(awkward_dir, "cleansed_requests")
    )
    days = [ts.date() for ts in timestamps if ts]
    for path in get_data_file_mtimes(str(lake.table_folder(CURATED))):
        if path.parent.name != f"day={days[0]}":
            path.write_text("made unreadable on purpose")

    day_df = spark.sql("SELECT * FROM curate_log_details WHERE day = ?", [days[0]])
    assert len(collect_sorted_tuples(day_df)) == days.count(days[0]) < len(days)
    assert "PartitionFilters" in get_physical_plan(day_df)
    assert "day" not in lake.read(CURATED).columns


def test_rebuilding_layer_invalidates_downstream_layers(lake, logs):
    layers.load_raw(lake, logs)
    layers.load_cleansed(lake)
    layers.load_raw(lake, logs)
    with pytest.raises(StepFailed, match="read the cleansed layer"):
        layers.load_curated(lake)


def test_lake_reads_own_data_after_table_name_collision(spark, lake, logs, tmp_path):
    layers.load_raw(lake, logs)
    layers.load_raw(
        Lake(spark, str(tmp_path / "other")),
        write_logs(tmp_path / "few", LOG_LINES[:1]),
    )
    assert Lake(spark, str(lake.root)).count(RAW) == EXPECTED_ROW_COUNTS["raw"]


def test_failed_step_name_is_logged(lake, tmp_path, caplog):
    with pytest.raises(StepFailed):
        layers.run_layers(lake, str(tmp_path / "missing"))
    assert "step failed: read the log files" in caplog.text


def test_input_logs_in_output_directory_are_not_overwritten(lake):
    log_dir = write_logs(Path(str(lake.csv_folder(RAW))) / "logs", LOG_LINES)
    with pytest.raises(StepFailed, match="prepare the raw output"):
        layers.load_raw(lake, log_dir)
    assert Path(log_dir, "access.log").exists()


def test_task_retries_do_not_duplicate_rows(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    raw_df = to_raw(make_access_lines_df(spark, LOG_LINES))
    assert (
        lake.publish(
            RAW, raw_df.mapInArrow(fail_first_attempt, raw_df.schema)
        ).row_count
        == 5
    )
    assert_rows_equal(lake.read(RAW), collect_sorted_tuples(raw_df))
