"""Jobs that change stored tables can be repeated, stopped and resumed. All rows are made up."""

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logstrata import schemas
from logstrata.operators.hourly import count_across_devices, count_per_device
from logstrata.plans import late, quality, retention
from logstrata.plans.drops import IncrementalLoader
from logstrata.plans.lake import ACROSS_DEVICE, CURATED, PER_DEVICE, Lake
from logstrata.plans.running_report import IncrementalReport
from logstrata.plans.steps import StepFailed
from logstrata.sources.files import Location
from tests import naive
from tests.support import (
    time_at,
    get_data_file_mtimes,
    collect_dicts,
    frame,
    make_request,
    make_access_lines_df,
    make_log_line,
    add_row_numbers,
    make_requests_df,
    stopping_at,
    read_table_rows,
    collect_sorted_tuples,
)

TUESDAY = time_at(days=1)


def make_late_batch_df(spark, batch_no: int, *rows: dict):
    rows = add_row_numbers(row | {"batch_no": batch_no} for row in rows)
    return frame(spark, rows, schemas.LATE_REQUESTS)


def drop(inbox: Path, name: str, lines: list[str]) -> None:
    inbox.mkdir(exist_ok=True)
    content = "".join(f"{line}\n" for line in lines)
    (inbox / f"{name}.log.gz").write_bytes(gzip.compress(content.encode()))


def test_a_merge_replaces_whole_rows_and_ignores_older_batches(spark, tmp_path):
    table = late.open_details_table(spark, str(tmp_path))
    first = make_late_batch_df(
        spark, 1, make_request(), make_request(None, None), make_request("b", TUESDAY)
    )
    second = make_late_batch_df(
        spark,
        2,
        make_request(request="/x"),
        make_request(request=None),
        make_request(None, None),
        make_request("c"),
    )

    assert late.merge_batch(table, first) == (3, 0)
    assert late.merge_batch(table, second) == (1, 2)
    files = get_data_file_mtimes(tmp_path)
    assert late.merge_batch(table, second) == late.merge_batch(table, first) == (0, 0)
    assert get_data_file_mtimes(tmp_path) == files
    assert collect_sorted_tuples(
        table.read().select("client_ip", "batch_no", "request")
    ) == [
        ("10.0.0.1", 2, None),
        ("b", 1, "/"),
        ("c", 2, "/"),
        (None, 2, "/"),
    ]


def test_a_stopped_merge_leaves_the_last_state_and_can_be_redone(spark, tmp_path):
    late.merge_batch(
        late.open_details_table(spark, str(tmp_path)),
        make_late_batch_df(spark, 1, make_request()),
    )
    second = make_late_batch_df(spark, 2, make_request(), make_request(time=TUESDAY))
    with stopping_at(Location, "create_json"):
        late.merge_batch(late.open_details_table(spark, str(tmp_path)), second)

    table = late.open_details_table(spark, str(tmp_path))
    assert collect_sorted_tuples(table.read().select("batch_no")) == [(1,)]
    assert late.merge_batch(table, second) == (1, 1)


def test_a_backfill_rewrites_only_the_days_that_gain_rows(spark, tmp_path):
    table = late.open_details_table(spark, str(tmp_path))
    table.append(
        make_requests_df(
            spark, [make_request(), make_request(), make_request(time=TUESDAY)]
        ).drop("referer")
    )
    untouched = table.read(["2024-03-05"]).inputFiles()
    rows = make_late_batch_df(
        spark,
        1,
        make_request("b"),
        make_request("b", request="/new"),
        make_request(time=TUESDAY),
        make_request(time=None),
    )

    assert late.backfill(table, rows) == ["2024-03-04", "none"]
    assert late.backfill(table, rows) == []
    assert table.read(["2024-03-05"]).inputFiles() == untouched
    assert collect_sorted_tuples(table.read(["2024-03-04"]).select("request")) == [
        ("/",),
        ("/",),
        ("/new",),
    ]


@pytest.mark.parametrize("commit", [1, 2])
def test_a_refresh_stopped_at_either_commit_counts_its_batch_once(
    spark, tmp_path, commit
):
    IncrementalReport(spark, str(tmp_path)).start(
        make_requests_df(
            spark, [make_request(), make_request(), make_request(time=None)]
        )
    )
    rows = make_late_batch_df(
        spark,
        3,
        make_request(),
        make_request(None),
        make_request(None),
        make_request(time=None),
    )
    with stopping_at(Location, "create_json", commit):
        IncrementalReport(spark, str(tmp_path)).add(rows, 3)

    for _ in range(2):
        IncrementalReport(spark, str(tmp_path)).add(rows, 3)
    assert collect_sorted_tuples(IncrementalReport(spark, str(tmp_path)).read()) == [
        ("2024-03-04 0", 2, 3, 3, 0, 0, 3),
        (None, 1, 1, 1, 0, 0, 0),
    ]


def test_drops_add_each_file_and_each_request_once(spark, tmp_path, awkward_dir):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "raw")
    lines = [row["value"] for row in read_table_rows(awkward_dir, "access_lines")]
    keys = [naive.request_key(naive.cleaned(line)) for line in lines]
    early = len(set(keys[:1000]))
    total = len(set(keys))

    drop(inbox, "first", lines[:1000])
    assert IncrementalLoader(spark, folder).load(str(inbox)) == (1000, early, early)
    assert IncrementalLoader(spark, folder).load(str(inbox)) == (0, 0, early)
    drop(inbox, "all", lines)
    with stopping_at(Location, "create_json"):
        IncrementalLoader(spark, folder).load(str(inbox))
    assert IncrementalLoader(spark, folder).load(str(inbox)) == (
        len(lines),
        total - early,
        total,
    )

    stored = collect_dicts(IncrementalLoader(spark, folder).result())
    assert set(map(naive.request_key, stored)) == set(keys)
    assert len({row["row_id"] for row in stored}) == len(stored) == total


def test_retention_leaves_nothing_personal_in_any_file(spark, tmp_path):
    def aged(days: int | None) -> dict:
        time = None if days is None else time_at(days=-days)
        return make_request(
            f"10.0.0.{days or 99}",
            time,
            referer=f"from {days}",
            user_agent=f"by {days}",
        )

    requests = make_requests_df(spark, map(aged, (0, 6, 7, 20, 21, 400, None)))
    retention.store_by_day(requests, "kept", str(tmp_path))
    masked, deleted = retention.enforce_retention(spark, "kept")

    assert masked == [date(2024, 2, 13), date(2024, 2, 26), None]
    assert deleted == [date(2023, 1, 29), date(2024, 2, 12)]
    files = get_data_file_mtimes(tmp_path)
    personal = ["row_id", "client_ip", "referer", "user_agent"]
    assert sorted(
        row
        for path in files
        for row in collect_sorted_tuples(pq.ParquetFile(path).read(personal))
    ) == [
        (0, "10.0.0.99", "from 0", "by 0"),
        (1, "10.0.0.6", "from 6", "by 6"),
        *((row_id, "10.0.0.0", None, None) for row_id in (2, 3, 6)),
    ]
    assert retention.enforce_retention(spark, "kept") == ([], [])
    assert get_data_file_mtimes(tmp_path) == files
    next_day = retention.enforce_retention(spark, "kept", today=date(2024, 3, 5))
    assert next_day == ([date(2024, 2, 27)], [date(2024, 2, 13)])


def test_a_second_retention_job_brings_nothing_back_wherever_it_stops(
    spark, tmp_path, awkward_dir
):
    def run():
        return retention.anonymize_old_requests(spark, awkward_dir, str(tmp_path))

    with stopping_at(Location, "create_json"):
        run()
    rows = collect_sorted_tuples(run())
    files = get_data_file_mtimes(tmp_path)
    for step in ("store_by_day", "attach_table", "enforce_retention"):
        with stopping_at(retention, step):
            run()
        assert get_data_file_mtimes(tmp_path) == files
    spark.sql(f"DROP TABLE {retention.RETAINED_TABLE}")
    assert (
        collect_sorted_tuples(run()) == rows and get_data_file_mtimes(tmp_path) == files
    )


def test_a_bad_line_gets_its_first_reason_and_good_ones_are_stored_apart(
    spark, tmp_path
):
    # Each line is corrupted on purpose.
    bad = {
        "blank": "  ",
        "no_match": "\t",
        "bad_client": make_log_line("host.example", "never"),
        "bad_time": make_log_line(time="never", status=600),
        "bad_status": make_log_line(status=600, size="x"),
        "bad_size": make_log_line(size=-1),
    }
    good = [make_log_line("  ::1", size="-"), make_log_line(), make_log_line()]
    quarantined = quality.split_lines(
        make_access_lines_df(spark, [*bad.values(), *good]), str(tmp_path)
    )

    assert dict(collect_sorted_tuples(quarantined.select("reason", "value"))) == bad
    accepted = spark.read.parquet(str(tmp_path / "outcome=accepted"))
    assert collect_sorted_tuples(accepted.select("value")) == [(line,) for line in good]


def test_a_failing_row_is_quarantined_once_with_all_its_rules(spark, tmp_path):
    rows = [
        make_request(),
        make_request(),
        make_request(None, None, method=None),
        make_request(None, None, method=None, referer="x"),
    ]
    quality.validate(make_requests_df(spark, rows), str(tmp_path))

    missing = ["client_missing", "time_missing", "method_unknown"]
    assert collect_sorted_tuples(
        spark.table(quality.QUARANTINE_TABLE).select("row_id", "failed_rules")
    ) == [
        (1, ["key_repeated"]),
        (2, missing),
        (3, [*missing, "referer_flag_wrong", "key_repeated"]),
    ]
    assert collect_dicts(spark.table(quality.VALIDATED_TABLE)) == add_row_numbers(
        rows[:1]
    )


def test_a_column_of_the_wrong_type_fails_validation(spark, tmp_path):
    rows = make_requests_df(spark, [make_request()]).withColumn(
        "status_code", F.lit("200")
    )
    with pytest.raises(StepFailed, match="check the schema") as failure:
        quality.validate(rows, str(tmp_path))
    assert "('status_code', 'string')" in str(failure.value.__cause__)


def test_reconciling_fails_when_a_report_has_lost_a_record(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    details = make_requests_df(spark, [make_request(), make_request("b")])
    lake.publish(CURATED, details)
    lake.publish(PER_DEVICE, count_per_device(details))
    lake.publish(ACROSS_DEVICE, count_across_devices(details.where("client_ip = 'b'")))
    with pytest.raises(quality.QualityError, match="disagree on 1 days"):
        quality.reconcile(
            make_access_lines_df(spark, [make_log_line(), make_log_line("b")]), lake
        )
