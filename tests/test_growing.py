"""Tests for the incremental lake: full-load parity, erasure and retention. Lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logstrata.cli import main
from logstrata.plans.growing import IncrementalLake
from logstrata.plans.lake import ACROSS_DEVICE, CURATED, Lake
from logstrata.plans.layers import REPORTS, run_layers
from logstrata.plans.retention import enforce_on_incremental_lake
from logstrata.schemas import LATE_REQUESTS
from tests.support import (
    time_at,
    get_data_file_mtimes,
    frame,
    make_request,
    make_log_line,
    add_row_numbers,
    stopping_at,
    read_table_rows,
    collect_sorted_tuples,
)

IP_TO_DELETE = "10.9.9.9"
LATE_ROWS = add_row_numbers(
    [make_request(batch_no=1), make_request(IP_TO_DELETE, time_at(days=3), batch_no=1)]
)
REMAINING_ROWS = [
    ("2024-03-04 0", "10.0.0.1"),
    ("2024-03-05 0", "10.0.0.1"),
    (None, None),
]


@pytest.fixture
def lake(spark, tmp_path) -> IncrementalLake:
    """Build an incremental lake containing the client to erase.

    That client has a request on a day shared with another client, one on a day with no other
    clients, one with an invalid timestamp and one that arrives late.
    """
    lines = [
        *(make_log_line(time=time_at(days=day)) for day in (0, 1)),
        *(
            make_log_line(IP_TO_DELETE, time)
            for time in (time_at(), time_at(days=2), "no time")
        ),
        "garbled",
    ]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text("\n".join(lines))
    incremental_lake = IncrementalLake(spark, str(tmp_path / "lake"), "growing")
    incremental_lake.load_drops(str(tmp_path / "logs"))
    incremental_lake.merge_late(frame(spark, LATE_ROWS, LATE_REQUESTS))
    return incremental_lake


def find_files_containing_ip(directory: Path, address: str) -> list[Path]:
    tables = {
        path: pq.ParquetFile(path).read() for path in get_data_file_mtimes(directory)
    }
    return [path for path, table in tables.items() if address in str(table.to_pylist())]


def test_incremental_loads_produce_same_reports_as_full_load(spark, shop_dir, tmp_path):
    lines = sorted(
        read_table_rows(shop_dir, "access_lines"), key=lambda row: row["arrived_at"]
    )
    log_dir = tmp_path / "logs"
    midpoint = len(lines) // 2
    log_dir.mkdir()
    incremental_lake = IncrementalLake(spark, str(tmp_path / "lake"), "growing")
    for filename, batch in (
        ("first.log", lines[:midpoint]),
        ("second.log", lines[midpoint:]),
    ):
        (log_dir / filename).write_text(
            "".join(f"{row['value']}\n" for row in batch), "utf-8"
        )
        incremental_lake.load_drops(str(log_dir))
    full_load_lake = Lake(spark, str(tmp_path / "whole"))
    run_layers(full_load_lake, str(log_dir))
    for report in REPORTS:
        assert collect_sorted_tuples(
            spark.table(f"growing.{report.table}")
        ) == collect_sorted_tuples(full_load_lake.read(report))


def test_retention_handles_masked_key_collisions_interruptions_and_redelivery(
    spark, tmp_path
):
    log_dir = tmp_path / "logs"
    lake_dir = tmp_path / "lake"
    today = time_at(days=21).date()
    # The partitions are 21, 20, 7 and 6 days old. After masking, the request from the other client
    # in the same subnet has the same key as the corrected request.
    old_lines = [
        *(make_log_line(IP_TO_DELETE, time_at(days=day)) for day in (0, 1, 14)),
        make_log_line(IP_TO_DELETE, "no time"),
    ]
    other_lines = [
        make_log_line("10.9.9.8", time_at(days=1)),
        make_log_line(time=time_at(days=15)),
    ]
    correction = make_request(
        IP_TO_DELETE, time_at(days=1), batch_no=1, status_code=500
    )
    late_df = frame(spark, add_row_numbers([correction]), LATE_REQUESTS)
    log_dir.mkdir()
    (log_dir / "first.log").write_text("\n".join(old_lines + other_lines))
    lake = IncrementalLake(spark, str(lake_dir), "growing")
    lake.load_drops(str(log_dir))
    lake.merge_late(late_df)

    def collect_curated_rows() -> list[tuple]:
        columns = (
            "client_ip",
            "datetime",
            "status_code",
            "user_agent",
            "referer_present",
        )
        return collect_sorted_tuples(lake.tables[CURATED].read().select(*columns))

    with stopping_at(lake.corrections, "commit"):
        enforce_on_incremental_lake(lake, today)
    lake.refresh()
    assert len(collect_curated_rows()) == 5
    assert enforce_on_incremental_lake(lake, today) == []
    assert collect_curated_rows() == [
        ("10.0.0.1", time_at(days=15), 200, "Browser/1.0", "N"),
        ("10.9.9.0", time_at(days=1), 200, None, "N"),
        ("10.9.9.0", time_at(days=1), 500, None, "N"),
        ("10.9.9.0", time_at(days=14), 200, None, "N"),
        ("10.9.9.0", None, 200, None, "N"),
    ]
    file_mtimes = get_data_file_mtimes(lake_dir)
    masked_rows = collect_curated_rows()
    assert (
        main(["retain", str(lake_dir), today.isoformat(), "--database", "growing"]) == 0
    )
    assert get_data_file_mtimes(lake_dir) == file_mtimes

    (log_dir / "again.log").write_text(
        "\n".join([*old_lines, make_log_line("10.9.9.7", time_at(days=1), url="/a")])
    )
    lake.merge_late(late_df)
    lake.load_drops(str(log_dir))
    assert collect_curated_rows() == [
        *masked_rows,
        ("10.9.9.7", time_at(days=1), 200, "Browser/1.0", "N"),
    ]
    assert not find_files_containing_ip(lake_dir, IP_TO_DELETE)
    report_df = spark.table(f"growing.{ACROSS_DEVICE.table}")
    assert collect_sorted_tuples(report_df.select("day_hour", "count_of_records")) == [
        ("2024-03-05 0", 3),
        ("2024-03-18 0", 1),
        ("2024-03-19 0", 1),
        (None, 1),
    ]
