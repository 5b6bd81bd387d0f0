"""Test streaming jobs against brute-force results, with failures and batch replays. All data is synthetic."""

import itertools
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from logstrata.jobs import STREAM_JOBS
from logstrata.session import overridden
from logstrata.sources.files import Location
from logstrata.sources.scratch import shared_folder
from logstrata.sources.tables import stream_table
from logstrata.streaming.errors import ErrorAlerts, ErrorRetries
from logstrata.streaming.hourly import LiveHourlyReport, LivePerDeviceReport
from logstrata.streaming.job import StreamJob
from logstrata.streaming.lateness import LateLines
from logstrata.streaming.sessions import LiveSessions
from tests import naive
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    time_at,
    make_access_line_rows,
    get_data_file_mtimes,
    make_request,
    make_log_line,
    add_row_numbers,
    stopping_at,
    read_table_rows,
    collect_sorted_tuples,
)


class StreamingJobHarness:
    """Run a streaming job on an input directory, using a new job instance for each run."""

    def __init__(self, spark, folder: Path, kind: type[StreamJob], **settings) -> None:
        self.spark = spark
        self.kind = kind
        self.settings = settings
        self.inbox = folder / "inbox"
        self.folder = folder / "job"
        self.inbox.mkdir()
        self._numbers = itertools.count()

    def job(self) -> StreamJob:
        return self.kind(self.spark, str(self.folder), **self.settings)

    def stream(self) -> DataFrame:
        return stream_table(self.spark, str(self.inbox), self.kind.input_schema)

    def run(self) -> None:
        self.job().catch_up(self.stream())

    def drop(self, rows: list[dict]) -> None:
        table = make_arrow_table(rows, self.kind.input_schema)
        pq.write_table(table, self.inbox / f"{next(self._numbers)}.parquet")

    def deliver(self, rows: list[dict]) -> StreamJob:
        self.drop(rows)
        self.run()
        return self.job()

    def rows_written(self, table_name: str, rows: list[dict]) -> list[dict]:
        """Process a batch, assert no scratch directories leak, and return the rows in the table's new files."""
        files_before = get_data_file_mtimes(self.folder / table_name)
        scratch_before = shared_folder(self.spark).names()
        self.deliver(rows)
        assert shared_folder(self.spark).names() == scratch_before
        new_files = get_data_file_mtimes(self.folder / table_name).keys() - files_before
        return [
            row for path in new_files for row in pq.ParquetFile(path).read().to_pylist()
        ]

    def replay_last_batch(self) -> None:
        """Rerun the last batch, simulating a crash between the output write and the checkpoint commit."""
        commit_file = max((self.folder / "checkpoint" / "commits").glob("[0-9]"))
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        self.run()

    def deliver_in_thirds(self, rows: list[dict]) -> StreamJob:
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        self.deliver(rows[batch_size : 2 * batch_size])
        self.replay_last_batch()
        return self.deliver(rows[2 * batch_size :])


@pytest.fixture
def feed(spark, tmp_path):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda kind, **settings: StreamingJobHarness(
            spark, tmp_path, kind, **settings
        )


@pytest.fixture(scope="module")
def lines(awkward_dir) -> list[dict]:
    return sorted(
        read_table_rows(awkward_dir, "access_lines"), key=lambda row: row["arrived_at"]
    )


@pytest.fixture(scope="module")
def requests(awkward_dir) -> list[dict]:
    return read_table_rows(awkward_dir, "cleansed_requests")


@pytest.mark.parametrize("remember_for", [None, "30 days"])
def test_streaming_hourly_report_counts_each_record_once(feed, lines, remember_for):
    keys = {naive.request_key(naive.fields(line["value"])) for line in lines}
    records = [
        {
            "client_ip": naive.tidy(client),
            "datetime": naive.parse_local_timestamp(timestamp),
            "method": method,
        }
        for client, timestamp, method in keys
        if naive.parse_local_timestamp(timestamp)
    ]
    job = feed(LiveHourlyReport, remember_for=remember_for).deliver_in_thirds(lines)
    assert_rows_equal(job.result(), naive.across_device(records))


def test_streaming_per_device_report_counts_each_record_once(feed, requests):
    records = {naive.request_key(row): row for row in requests}.values()
    job = feed(LivePerDeviceReport).deliver_in_thirds(requests)
    assert_rows_equal(job.result(), naive.per_device(records))


def test_streaming_sessions_are_independent_of_arrival_order(feed, lines):
    client_lines = (
        (line["value"].lstrip(" ").split(" ")[0], line["value"]) for line in lines
    )
    events = (
        (client, event_time)
        for client, line in client_lines
        if (event_time := naive.parse_utc_timestamp(line))
    )
    sessions = []
    for client, event_time in sorted(events):
        if (
            sessions
            and sessions[-1][0] == client
            and event_time - sessions[-1][2] <= timedelta(minutes=30)
        ):
            sessions[-1][2:] = event_time, sessions[-1][3] + 1
        else:
            sessions.append([client, event_time, event_time, 1])
    job = feed(LiveSessions).deliver_in_thirds(
        random.Random(0).sample(lines, len(lines))
    )
    assert_rows_equal(job.result(), sessions)


def test_new_line_writes_only_affected_session(feed):
    harness = feed(LiveSessions)
    harness.deliver(
        make_access_line_rows(
            make_log_line(f"c{i}", time_at(hours=hour))
            for i in range(3000)
            for hour in (0, 5)
        )
    )
    written_rows = harness.rows_written(
        "sessions", make_access_line_rows([make_log_line("c7", time_at(60))])
    )
    assert sorted((row["client_ip"], row["_removed"]) for row in written_rows) == [
        ("c7", 0),
        ("c7", 1),
    ]
    assert harness.job().result().count() == 6000


def test_new_record_writes_only_affected_per_device_row(feed):
    harness = feed(LivePerDeviceReport)
    harness.deliver([make_request(f"c{i}") for i in range(3000)])
    written_rows = harness.rows_written(
        "report", [make_request("c7", time_at(1)), make_request("c8")]
    )
    assert [(row["client_ip"], row["count_of_records"]) for row in written_rows] == [
        ("c7", 2)
    ]


def test_successful_retry_writes_only_affected_outcome(feed):
    harness = feed(ErrorRetries)
    harness.deliver(
        add_row_numbers(make_request(f"c{i}", status_code=500) for i in range(3000))
    )
    successes = [
        make_request("c6"),
        make_request("c7", time_at(300)),
        make_request("c8", time_at(301)),
    ]
    assert [row["row_id"] for row in harness.rows_written("outcomes", successes)] == [7]


def test_late_line_merges_multi_day_session_with_next_across_midnight(feed):
    harness = feed(LiveSessions)
    long_session_lines = [
        make_log_line(time=time_at(minutes=30 * i)) for i in range(144)
    ]
    next_session_line = make_log_line(time=time_at(days=3, minutes=30))
    assert (
        harness.deliver(make_access_line_rows([*long_session_lines, next_session_line]))
        .result()
        .count()
        == 2
    )
    merged_df = harness.deliver(
        make_access_line_rows([make_log_line(time=time_at(days=3))])
    ).result()
    assert collect_sorted_tuples(merged_df) == [
        ("10.0.0.1", time_at(), time_at(days=3, minutes=30), 146)
    ]


def test_alerts_match_brute_force_sliding_window_counts(feed, requests):
    windows = {}
    for row in requests:
        if event_time := row["datetime"]:
            for offset_minutes in (0, 15, 30, 45):
                start = event_time.replace(second=0) - timedelta(
                    minutes=event_time.minute % 15 + offset_minutes
                )
                windows.setdefault(start, []).append(
                    row["status_code"] in range(500, 600)
                )
    expected = [
        (
            start,
            start + timedelta(hours=1),
            len(error_flags),
            sum(error_flags),
            sum(error_flags) / len(error_flags),
        )
        for start, error_flags in windows.items()
        if sum(error_flags) >= max(3, len(error_flags) / 10)
    ]
    assert_rows_equal(feed(ErrorAlerts).deliver_in_thirds(requests).result(), expected)


def test_late_successes_retract_alert(feed):
    harness = feed(ErrorAlerts)
    assert (
        harness.deliver([make_request(status_code=503)] * 3 + [make_request()] * 27)
        .result()
        .count()
        == 4
    )
    assert harness.deliver([make_request()]).result().count() == 0


def test_job_can_switch_between_catch_up_and_processing_time_trigger(feed):
    harness = feed(ErrorAlerts)
    harness.deliver([make_request(status_code=500)])
    harness.drop([make_request(status_code=501)])
    query = harness.job().start(harness.stream(), "1 second")
    query.processAllAvailable()
    query.stop()
    assert (
        harness.deliver([make_request(status_code=502)]).result().first().error_count
        == 3
    )


def test_retry_matching_is_independent_of_arrival_order(feed, requests):
    attempts_by_key = naive.group_by(
        (row for row in requests if row["datetime"]),
        lambda row: (row["client_ip"], row["method"], row["request"]),
    )
    expected = []
    for join_key, rows in attempts_by_key.items():
        success_times = sorted(
            row["datetime"] for row in rows if row["status_code"] in range(200, 400)
        )
        for row in rows:
            if None not in join_key and row["status_code"] in range(500, 600):
                failed_at = row["datetime"]
                recovery_times = (
                    time
                    for time in success_times
                    if 1 <= (time - failed_at).total_seconds() <= 300
                )
                expected.append(
                    (row["row_id"], *join_key, failed_at, next(recovery_times, None))
                )
    assert_rows_equal(feed(ErrorRetries).deliver_in_thirds(requests).result(), expected)


def test_retry_across_midnight_is_matched_after_failure_between_table_commits(feed):
    harness = feed(ErrorRetries)
    error, later_success, earlier_success = add_row_numbers(
        [
            make_request(time=time_at(-9), status_code=500),
            make_request(time=time_at(291)),
            make_request(),
        ]
    )
    harness.deliver([later_success])
    assert harness.deliver([error]).result().first().recovered_at == time_at(291)
    with stopping_at(Location, "create_json", call=2):
        harness.deliver([earlier_success])
    harness.run()
    assert collect_sorted_tuples(
        harness.job().result().select("failed_at", "recovered_at")
    ) == [(time_at(-9), time_at())]


def test_lateness_is_measured_against_strictly_earlier_arrivals(feed, lines):
    high_watermarks, expected = {}, []
    timestamped_lines = (
        line | {"at": event_time}
        for line in lines
        if (event_time := naive.parse_utc_timestamp(line["value"]))
    )
    lines_by_arrival = naive.group_by(
        timestamped_lines, lambda line: (line["server"], line["arrived_at"])
    )
    for (server, _), group in lines_by_arrival.items():
        for line in group:
            if (
                lag_seconds := (
                    high_watermarks.get(server, line["at"]) - line["at"]
                ).total_seconds()
            ) > 3600:
                expected.append(
                    (
                        line["line_id"],
                        server,
                        line["at"],
                        int(lag_seconds),
                        line["value"],
                    )
                )
        high_watermarks[server] = max(
            max(line["at"], high_watermarks.get(server, line["at"])) for line in group
        )
    assert_rows_equal(
        feed(LateLines).deliver_in_thirds(lines).result().drop("arrived_at"), expected
    )


def test_lines_with_same_arrival_time_are_not_compared_across_batches(feed):
    def make_line_row(arrival_seconds: int, event_hour: float) -> dict:
        log_line = make_log_line(time=time_at(hours=event_hour))
        return {
            "line_id": int(event_hour),
            "server": "a",
            "arrived_at": time_at(arrival_seconds),
            "value": log_line,
        }

    harness = feed(LateLines)
    harness.deliver([make_line_row(0, 3), make_line_row(1, 9)])
    with stopping_at(Location, "create_json", call=2):
        harness.deliver([make_line_row(1, 2), make_line_row(1, 1), make_line_row(2, 7)])
    harness.run()
    assert collect_sorted_tuples(
        harness.job().result().select("line_id", "behind_s")
    ) == [(1, 7200), (7, 7200)]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_empty_batch_produces_empty_output(feed, name):
    assert feed(STREAM_JOBS[name]).deliver([]).result().count() == 0
