"""End-to-end tests for the CLI. All log lines are synthetic."""

import json
import os

import pyarrow.parquet as pq
import pytest

from logstrata.cli import main
from logstrata.jobs import STREAM_JOBS, TABLE_JOBS
from logstrata.schemas import LATE_REQUESTS
from tests.support import (
    make_arrow_table,
    time_at,
    get_data_file_mtimes,
    make_request,
    make_log_line,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def logs(tmp_path):
    log_dir = tmp_path / "logs" / "web07"
    log_dir.mkdir(parents=True)
    lines = [
        make_log_line(referer="https://a.example/"),
        make_log_line("::1", referer="http://b.example"),
    ]
    (log_dir / "access.log").write_text("\n".join([*lines, "garbled"]))
    return log_dir


def test_list_shows_every_job_with_description(run):
    listed_jobs = [line.split(maxsplit=2) for line in run("list").splitlines()]
    assert [name for _, name, _ in listed_jobs] == [*TABLE_JOBS, *STREAM_JOBS]


def test_builds_each_layer_separately_from_amplified_log(spark, run, logs, tmp_path):
    lake_args = (tmp_path / "lake", "--database", "shop", "--compression", "gzip")
    run("amplify", logs / "access.log", tmp_path / "big", "--thousands", 2)
    assert spark.read.text(str(tmp_path / "big")).count() == 6000

    run("raw", tmp_path / "big", *lake_args)
    assert list((tmp_path / "lake" / "raw_log_details").glob("*.csv.gz"))
    run("cleansed", *lake_args, "--csv", tmp_path / "lake" / "raw_log_details")
    run("curated", *lake_args)
    output = run("show", *lake_args, "per_device")
    assert (
        "client/ip: string" in output
        and "2024-03-04 0" in output
        and "3 rows" in output
    )
    assert spark.table("shop.curate_log_details").count() == 3


def test_report_runs_on_layers_with_custom_site_config(spark, run, logs, tmp_path):
    tables_dir = tmp_path / "tables"
    site_path = tmp_path / "site.json"
    site_path.write_text(json.dumps({"origin": "https://a.example"}))
    run("layers", logs, tmp_path / "lake")
    run("tables", logs, tmp_path / "lake", tables_dir)
    run(
        "run",
        "referer_hosts",
        tables_dir,
        tmp_path,
        "--site",
        site_path,
        "--format",
        "csv",
    )
    hosts_df = spark.read.csv(str(tmp_path / "referer_hosts"), header=True)
    assert collect_sorted_tuples(hosts_df.select("host", "request_count")) == [
        ("b.example", "1")
    ]


def test_accepts_relative_paths_and_paths_with_spaces(
    spark, run, logs, tmp_path, awkward_dir
):
    lake_dir = os.path.relpath(tmp_path / "my lake")
    run("raw", os.path.relpath(logs), lake_dir)
    run("cleansed", lake_dir)
    spark.sql("DROP TABLE cleansed_log_details")
    assert "3 rows" in run("show", lake_dir, "cleansed")
    run("run", "validate_cleansed_rows", os.path.relpath(awkward_dir), lake_dir)
    assert spark.table("validated_requests").count() > 0


def test_incremental_loads_and_late_batch_update_hourly_report(
    spark, run, logs, tmp_path
):
    lake_args = (tmp_path / "growing", "--database", "live")
    late_path = tmp_path / "late.parquet"
    late_requests = [
        make_request(status_code=500),
        make_request("10.0.0.3", time_at(hours=1), method="POST"),
    ]
    rows = [
        row | {"batch_no": 1, "row_id": row_id}
        for row_id, row in enumerate(late_requests)
    ]
    pq.write_table(make_arrow_table(rows, LATE_REQUESTS), late_path)

    run("drops", logs, *lake_args)
    run("late", late_path, *lake_args)
    mtimes_before = get_data_file_mtimes(lake_args[0])
    (logs / "next.log").write_text(
        f"{make_log_line()}\n{make_log_line(time=time_at(days=1))}"
    )
    run("drops", logs, *lake_args)

    assert collect_sorted_tuples(
        spark.sql("SELECT * FROM live.log_agg_across_device")
    ) == [
        ("2024-03-04 0", 2, 2, 2, 0, 0),
        ("2024-03-04 1", 1, 1, 0, 1, 0),
        ("2024-03-05 0", 1, 1, 1, 0, 0),
        (None, 0, 1, 0, 0, 0),
    ]
    status_query = (
        "SELECT status_code FROM live.curate_log_details WHERE `client/ip` = '10.0.0.1'"
    )
    assert collect_sorted_tuples(spark.sql(status_query)) == [(200,), (500,)]
    assert {
        path.parent.name
        for path in get_data_file_mtimes(lake_args[0]).keys() - mtimes_before
    } == {"part=2024-03-05"}


def test_erasure_and_retention_apply_to_all_layers(spark, run, logs, tmp_path):
    old_lines = [
        make_log_line(f"10.0.{days}.9", time_at(days=-days), agent=f"Old{days}")
        for days in (7, 21)
    ]
    (logs / "old.log").write_text("\n".join(old_lines))
    (tmp_path / "addresses.txt").write_text("::1\n")
    run("layers", logs, tmp_path / "lake")
    run("erase", tmp_path / "lake", tmp_path / "addresses.txt")
    run("retain", tmp_path / "lake", "2024-03-04")

    for table in ("raw_log_details", "curate_log_details", "log_agg_per_device"):
        addresses_df = spark.sql(
            f"SELECT `client/ip` FROM {table} WHERE `client/ip` <> ''"
        )
        assert collect_sorted_tuples(addresses_df) == [("10.0.0.1",), ("10.0.7.0",)]
    file_mtimes = get_data_file_mtimes(tmp_path / "lake")
    assert not any(
        "Old" in path.read_text() for path in file_mtimes if path.suffix == ".csv"
    )
    run("retain", tmp_path / "lake", "2024-03-04")
    assert get_data_file_mtimes(tmp_path / "lake") == file_mtimes


def test_failed_step_returns_exit_code_one(spark, tmp_path, caplog):
    assert main(["cleansed", str(tmp_path)]) == 1
    assert "step failed: read the raw layer" in caplog.text
