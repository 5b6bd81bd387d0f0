"""Boundary tests for each report, with explicit expected rows. All data is synthetic."""

import random
from datetime import date, timedelta

import pytest

from logstrata.jobs import TABLE_JOBS
from logstrata.reports.caching import cache_savings
from logstrata.session import overridden
from tests.support import (
    START_TIME,
    assert_rows_equal,
    time_at,
    make_access_line_rows,
    make_request,
    make_log_line,
    add_row_numbers,
    make_requests_df,
    collect_sorted_tuples,
    write_tables,
)

MONDAY = START_TIME.date()


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, requests=(), lines=(), **tables):
        tables |= {
            "cleansed_requests": add_row_numbers(requests),
            "access_lines": make_access_line_rows(lines),
        }
        return TABLE_JOBS[name](spark, write_tables(tmp_path / name, **tables))

    return run_job


def test_full_format_unescapes_quotes_and_preserves_spaces_in_urls(run):
    lines = [
        r'  ::1 - al [t] "GET /a b HTTP/2" 200 2147483648 "" "say \"hi\" \\" "::2" more',
        '- - - [t] "GET /" 2147483648 +1 "-" "x"',
        '::1 - - [t]  "GET / HTTP/2" 200 1 "-" "two spaces"',
    ]
    assert collect_sorted_tuples(run("parse_full_format", lines=lines)) == [
        (
            0,
            "::1",
            "al",
            "t",
            "GET",
            "/a b",
            "HTTP/2",
            200,
            2**31,
            None,
            r'say "hi" \\',
            "::2",
        ),
        (1, None, None, "t", None, None, None, None, None, None, "x", None),
    ]


def test_repairs_timestamps_and_rejects_offsets_over_eighteen_hours(run):
    timestamps = [
        "4/MAR/2024:010:00:00 -1800",
        "Mar/04/2024:00:00:00 +1801",
        "30/Feb/2024:00:00:00 +0059",
    ]
    raw_rows = [
        {"row_id": str(i), "datetime": timestamp}
        for i, timestamp in enumerate(timestamps)
    ]
    assert collect_sorted_tuples(run("repair_timestamps", raw_requests=raw_rows)) == [
        ("0", time_at(hours=10), -1080, time_at(hours=28)),
        ("1", START_TIME, None, None),
        ("2", None, 59, None),
    ]


def test_inferred_types_widen_past_32_and_64_bit_limits(run):
    cases = {
        "row_id": ("2147483647", 0, "int"),
        "client_ip": ("2147483648", 0, "bigint"),
        "datetime": ("-9223372036854775808", 0, "bigint"),
        "method": ("9223372036854775808", 0, "double"),
        "request": ("+1.5e-3", 0, "double"),
        "status_code": (" 1", 1, "string"),
        "size_in_kb": ("NaN", 1, "string"),
        "referer": ("-2147483648", 0, "int"),
    }
    raw_rows = [{name: value for name, (value, *_) in cases.items()}]
    expected = [(name, 1, *inferred) for name, (_, *inferred) in cases.items()]
    expected.append(("user_agent", 0, 0, "string"))
    assert_rows_equal(run("infer_layer_types", raw_requests=raw_rows), expected)


def test_null_profile_counts_only_nulls_and_missing_flags(run):
    rows = [
        make_request("NA", request=""),
        make_request(None, None, method="get"),
        make_request(method=None, size_in_kb=None),
    ]
    null_counts = (0, 1, 1, 1, 0, 0, 1, 0, 0, 0, 2, 3, 3, 1, 1, 1)
    assert collect_sorted_tuples(run("curated_null_profile", rows)) == [null_counts]


def test_dedup_keeps_distinct_urls_in_same_second_and_audit_reports_loss(run):
    lines = (
        [make_log_line(url=url) for url in ("/a", "/A", "/a")]
        + [make_log_line("b")] * 2
        + ["garbled"]
    )
    deduplicated_df = run("dedup_with_request", lines=lines).select(
        "line_id", "request", "copies"
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        (0, "/a", 2),
        (1, "/A", 1),
        (3, "/", 2),
    ]
    assert collect_sorted_tuples(run("dedup_loss_audit", lines=lines)) == [
        ("10.0.0.1", 3, 2, 1, 1)
    ]


def test_server_silence_requires_gap_over_one_hour(run):
    lines = [make_log_line(time=time_at(second)) for second in (0, 3600, 7201)]
    assert collect_sorted_tuples(run("server_silences", lines=lines)) == [
        ("web00", time_at(3600), time_at(7201), 3601)
    ]


def test_counts_distinct_clients_per_hour_and_method(run):
    rows = [
        make_request(),
        make_request(time=time_at(3599)),
        make_request(method="POST"),
        make_request("NA", method="get"),
    ]
    rows.append(make_request(None, time_at(3600)))
    assert collect_sorted_tuples(run("hourly_distinct_clients", rows)) == [
        ("2024-03-04 0", 4, 1, 2, 1, 1, 0),
        ("2024-03-04 1", 1, 0, 0, 0, 0, 0),
    ]


def test_rollup_distinguishes_null_method_from_subtotal(run):
    rows = [
        make_request(),
        make_request(method=None, size_in_kb=None),
        make_request("b", time_at(hours=1)),
        make_request(time=None),
    ]
    assert collect_sorted_tuples(run("traffic_rollup", rows)) == [
        ("day", MONDAY, None, None, 3, 2, 2.0),
        ("hour", MONDAY, 0, None, 2, 1, 1.0),
        ("hour", MONDAY, 1, None, 1, 1, 1.0),
        ("method", MONDAY, 0, "GET", 1, 1, 1.0),
        ("method", MONDAY, 0, None, 1, 1, 0.0),
        ("method", MONDAY, 1, "GET", 1, 1, 1.0),
        ("total", None, None, None, 3, 2, 2.0),
    ]


def test_status_classes_span_x00_to_x99(run):
    codes = [None, 199, 200, 299, 300, 399, 400, 499, 500, 599, 600]
    classes_df = run(
        "hourly_status_classes", [make_request(status_code=code) for code in codes]
    )
    assert_rows_equal(classes_df, [(START_TIME, 11, 2, 2, 2, 2, 3, 2 / 11)])


def test_spikes_and_drops_must_exceed_five_deviations(run):
    counts = [10, 10, 10, 15, 16, 5, 4, 10, 10]
    rows = [
        make_request(time=time_at(days=offset))
        for offset, count in enumerate(counts)
        for _ in range(count)
    ]
    assert collect_sorted_tuples(run("traffic_spikes", rows)) == [
        (time_at(days=4), 16, 10.0, 0.0, "spike"),
        (time_at(days=6), 4, 10.0, 0.0, "drop"),
    ]


def test_peak_load_uses_274th_slot_as_percentile_and_earliest_peak_on_ties(run):
    rows = [
        make_request(time=time_at(300 * slot + 299), size_in_kb=slot + 1.0)
        for slot in range(16)
    ]
    assert collect_sorted_tuples(run("daily_peak_load", rows)) == [
        (MONDAY, time_at(299), 1, time_at(240), 1, 2.0)
    ]


def test_top_pages_returns_ten_and_breaks_ties_by_code_point(run):
    pages = [*(f"/{i}" for i in range(7)), "/Z", "/a", "/ｚ", "/😀"]
    ignored_rows = [
        make_request(request="/static/a"),
        make_request(status_code=302),
        make_request(method="POST"),
    ]
    top_df = run(
        "top_pages_per_day",
        [*(make_request(request=p, status_code=304) for p in pages), *ignored_rows],
    )
    assert collect_sorted_tuples(top_df) == [
        (MONDAY, rank, page, 1, 1) for rank, page in enumerate(pages[:10], 1)
    ]


def test_top_clients_returns_100_with_share_of_total(run):
    top_df = run(
        "top_clients_by_volume",
        [make_request(None), *(make_request(f"c{n:03}") for n in range(125))],
    )
    assert_rows_equal(
        top_df,
        [(n + 1, f"c{n:03}", 1, 1.0, 0.008, 0.008 * (n + 1)) for n in range(100)],
    )


def test_agent_rules_match_case_insensitive_literals_and_prefer_lowest_id(run):
    rules = [
        {"rule_id": 2, "marker": "ä", "agent_family": "Plain", "is_bot": False},
        {"rule_id": 1, "marker": "ä_b", "agent_family": "Robot", "is_bot": True},
    ]
    rows = [make_request(user_agent=agent) for agent in ("Ä_B", "äxb", "other", None)]
    assert collect_sorted_tuples(
        run("agent_family_share", rows, agent_rules=rules)
    ) == [
        (MONDAY, "Plain", False, 1, 1, 0.25),
        (MONDAY, "Robot", True, 1, 1, 0.25),
        (MONDAY, "Unknown", None, 2, 1, 0.5),
    ]


def test_weekly_active_clients_use_seven_day_rolling_window(run):
    rows = [
        make_request("a"),
        make_request("a", time_at(days=8)),
        make_request("b", time_at(days=8)),
    ]
    assert collect_sorted_tuples(run("daily_active_clients", rows)) == [
        (day(0), 1, 1, 0, 1),
        *((day(offset), 0, 0, 0, 1) for offset in range(1, 7)),
        (day(7), 0, 0, 0, 0),
        (day(8), 2, 1, 1, 2),
    ]


def test_cohort_week_ends_on_sunday(run):
    rows = [
        make_request("a", time_at(-1)),
        make_request("b", time_at(days=-7)),
        make_request("a"),
        make_request("c"),
    ]
    assert collect_sorted_tuples(run("weekly_retention", rows)) == [
        (day(-7), 0, 2, 2, 1.0),
        (day(-7), 1, 2, 1, 0.5),
        (day(0), 0, 1, 1, 1.0),
    ]


def test_broken_links_require_referer_and_report_last_success(run):
    internal = "https://shop.example/"
    external = "https://shop.example.org/"
    responses = [
        (404, internal),
        (410, external),
        (403, internal),
        (404, "NA"),
        (299, None),
        (300, None),
    ]
    rows = [
        make_request(time=time_at(n), status_code=code, referer=referer)
        for n, (code, referer) in enumerate(responses)
    ]
    assert collect_sorted_tuples(run("broken_links", rows)) == [
        (external, "/", 1, 1, time_at(1), time_at(1), False, time_at(4)),
        (internal, "/", 1, 1, time_at(0), time_at(0), True, time_at(4)),
    ]


def test_21st_request_within_one_minute_breaches_rate_limit(run):
    rows = [make_request(client) for client in "abc" * 20] + [
        make_request("b", time_at(59)),
        make_request("c", time_at(60)),
    ]
    assert collect_sorted_tuples(run("rate_limit_breaches", rows)) == [
        ("b", 1, time_at(59), 21, time_at(59))
    ]


def test_login_burst_requires_five_failures_at_most_300_seconds_apart(run):
    def make_logins(client: str, status: int, *seconds: int) -> list[dict]:
        fields = {"method": "POST", "request": "/login", "status_code": status}
        return [make_request(client, time_at(second), **fields) for second in seconds]

    rows = [
        *make_logins("a", 401, 0, 300, 600, 900, 1200),
        *make_logins("a", 399, 1500),
        *make_logins("b", 401, 0, 0, 0, 0, 0),
        *make_logins("b", 200, -1, 301),
        *make_logins("c", 401, 0, 1, 2, 3, 304),
    ]
    assert collect_sorted_tuples(run("login_guessing", rows)) == [
        ("a", START_TIME, time_at(1200), 5, time_at(1500)),
        ("b", START_TIME, START_TIME, 5, None),
    ]


def test_scanner_requires_five_rejected_paths_and_50_percent_rejection_rate(run):
    rows = [make_request(None, None, request="/0")]
    for client, rejected_count, success_count in (
        ("a", 5, 5),
        ("b", 5, 6),
        ("c", 4, 0),
    ):
        rows += [
            make_request(client, request=f"/{n}", status_code=403 + n % 2)
            for n in range(rejected_count)
        ]
        rows += [make_request(client)] * success_count
    assert collect_sorted_tuples(run("path_scanners", rows)) == [
        (MONDAY, "a", 10, 5, 5, 4)
    ]


def test_poller_requires_eight_intervals_with_75_percent_equal(run):
    seconds_by_client = {
        "a": [*range(0, 70, 10), 71, 75],
        "b": [*range(0, 60, 10), 61, 73, 75],
        "c": range(0, 80, 10),
    }
    rows = [
        make_request(client, time_at(second))
        for client, seconds in seconds_by_client.items()
        for second in seconds
    ]
    assert collect_sorted_tuples(run("periodic_pollers", rows * 2)) == [
        ("a", "/", 8, 10, 6)
    ]


def test_utc_hourly_report_applies_timezone_offsets(run):
    timestamps = [
        "04/Mar/2024:03:29:59 +0330",
        "04/Mar/2024:03:30:00 +0330",
        "03/Mar/2024:16:00:00 -0800",
    ]
    lines = [
        make_log_line(time=timestamp)
        for timestamp in (*timestamps, *timestamps, "04/Mar/2024:00:00:00")
    ]
    report_df = run("utc_hourly_report", lines=lines).select(
        "day_hour", "count_of_records"
    )
    assert collect_sorted_tuples(report_df) == [
        ("2024-03-03 23", 1),
        ("2024-03-04 0", 2),
        (None, 1),
    ]


def test_daily_drift_is_total_variation_distance(run):
    rows = [make_request()] * 3 + [make_request(time=time_at(days=1), method="odd")]
    assert collect_sorted_tuples(run("daily_field_drift", rows).where("drift > 0")) == [
        (day(0), "method", 3, 0.25, "GET", 1.0, 0.75),
        (day(1), "method", 1, 0.75, "other", 1.0, 0.25),
    ]


def test_cache_entry_expires_at_ttl_and_hits_do_not_extend_it(run):
    seconds = (0, 0, 59, 60, 3600)
    rows = [
        make_request(time=time_at(second), size_in_kb=2.0**n)
        for n, second in enumerate(seconds)
    ]
    assert collect_sorted_tuples(
        run(
            "replay_cache_lifetimes",
            [*rows, make_request(time=time_at(-1), status_code=304)],
        )
    ) == [
        (60, "", 5, 2, 31.0, 6.0),
        (3600, "", 5, 3, 31.0, 14.0),
        (86400, "", 5, 4, 31.0, 30.0),
    ]


def test_cache_entries_persist_across_arrow_batches(spark):
    rng = random.Random(0)
    requests = sorted((rng.choice("abc"), rng.randrange(3000)) for _ in range(600))
    expiry_by_url, hits = {}, 0
    for url, second in requests:
        if second < expiry_by_url.get(url, 0):
            hits += 1
        else:
            expiry_by_url[url] = second + 90
    requests_df = make_requests_df(
        spark,
        [make_request(time=time_at(second), request=url) for url, second in requests],
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert collect_sorted_tuples(cache_savings(requests_df, [90])) == [
            (90, None, 600, hits, 600.0, hits)
        ]


def test_first_forwarded_address_identifies_origin_client(run):
    lines = [f'{make_log_line()} "{chain}"' for chain in ("a, x", " a", "b", "-")] + [
        make_log_line("direct")
    ]
    assert collect_sorted_tuples(run("clients_behind_proxies", lines=lines)) == [
        ("10.0.0.1", 4, 3, 2)
    ]
