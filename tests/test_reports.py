"""Tests for reports with no reference SQL query, and edge cases of the others. All rows are synthetic."""

import itertools
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from urllib.parse import unquote_plus

import pytest

from logstrata.reports import audience, estimates, orders, referers
from logstrata.sources.tables import read_requests
from tests import naive
from tests.support import (
    assert_rows_equal,
    time_at,
    make_request,
    make_requests_df,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture(params=["busy_shop", "awkward", "empty"])
def data_dir(request) -> str:
    """Use the larger shop dataset, since sketches are exact at low cardinality."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def requests(data_dir) -> list[dict]:
    return read_table_rows(data_dir, "cleansed_requests")


def distinct(rows: list[dict], column: str) -> set:
    return {row[column] for row in rows} - {None}


def is_close_to_distinct_count(estimate: int, rows: list[dict], column: str) -> bool:
    return estimate == pytest.approx(len(distinct(rows, column)), rel=0.05, abs=2)


def extract_search_term(url: str) -> str:
    search_params = (
        param for param in url.removeprefix("/search/?").split("&") if param[:2] == "q="
    )
    encoded = next(search_params, "")[2:]
    if not url.startswith("/search/?") or re.search("%(?![0-9A-Fa-f]{2})", encoded):
        return ""
    try:
        return re.sub(
            " +", " ", unquote_plus(encoded, errors="strict").lower().strip(" ")
        )
    except UnicodeDecodeError:
        return ""


def test_search_terms(spark, data_dir):
    lines = (
        naive.fields(row["value"]) for row in read_table_rows(data_dir, "access_lines")
    )
    deduped_lines = {
        (*naive.request_key(line), line["request"]): line for line in lines
    }.values()
    rows_by_term = naive.group_by(
        deduped_lines, lambda line: extract_search_term(line["request"])
    )
    assert_rows_equal(
        referers.search_terms(spark, data_dir),
        [
            (term, len(rows), len(distinct(rows, "client_ip")))
            for term, rows in rows_by_term.items()
            if term
        ],
    )


def test_hourly_estimates(spark, data_dir, requests):
    rows_by_hour = naive.group_by(requests, lambda row: naive.day_hour(row["datetime"]))
    for hour, record_count, client_count, url_count in collect_sorted_tuples(
        estimates.approx_hourly_clients(spark, data_dir)
    ):
        rows = rows_by_hour.pop(hour)
        assert record_count == len(rows)
        assert is_close_to_distinct_count(
            client_count, rows, "client_ip"
        ) and is_close_to_distinct_count(url_count, rows, "request")
    assert not rows_by_hour


def test_reach_is_rolled_up_from_compact_stored_sketches(
    spark, data_dir, requests, tmp_path
):
    groups = {}
    for row in requests:
        if row["client_ip"] is not None and row["datetime"]:
            url = row["request"] or ""
            day = row["datetime"].date()
            section = url.split("/")[1] if url.startswith("/") else None
            for period in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("total", None),
            ):
                groups.setdefault((section, *period), []).append(row)

    reach_df = estimates.approx_reach_rollup(spark, data_dir, str(tmp_path))
    assert all(str(tmp_path) in path for path in reach_df.inputFiles())
    for *period, request_count, client_count in collect_sorted_tuples(reach_df):
        rows = groups.pop(tuple(period))
        assert request_count == len(rows) and is_close_to_distinct_count(
            client_count, rows, "client_ip"
        )
    assert not groups
    assert (
        spark.read.parquet(f"{tmp_path}/daily_reach")
        .where("length(clients) > 9000")
        .isEmpty()
    )


def test_size_quantiles_have_bounded_rank_error(spark, data_dir, requests):
    valid_rows = (
        row for row in requests if row["datetime"] and row["size_in_kb"] is not None
    )
    groups = naive.group_by(
        valid_rows, lambda row: (row["datetime"].date(), row["method"])
    )
    for day, method, count, *quantiles in collect_sorted_tuples(
        estimates.approx_size_quantiles(spark, data_dir)
    ):
        sizes = sorted(row["size_in_kb"] for row in groups.pop((day, method)))
        tolerance = count / 500
        assert count == len(sizes) and quantiles == sorted(quantiles)
        for level, size in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance - 1
                <= level * count
                <= max_rank + tolerance + 1
            )
    assert not groups


def test_heavy_hitters_include_all_frequent_items(spark, data_dir, requests):
    heavy_hitters = collect_sorted_tuples(
        estimates.approx_heavy_hitters(spark, data_dir)
    )
    for field in ("client_ip", "request", "referer"):
        counts = Counter(row[field] for row in requests if row[field] is not None)
        total = counts.total()
        estimated_counts = {
            item: count for name, item, count in heavy_hitters if name == field
        }
        assert {
            item for item, count in counts.items() if count >= 0.005 * total
        } <= set(estimated_counts)
        for item, estimate in estimated_counts.items():
            assert counts[item] >= 0.004 * total
            assert abs(estimate - counts[item]) <= 0.001 * total


def test_sample_keeps_all_rows_for_ten_percent_of_clients(spark, data_dir, requests):
    sample_df = audience.client_sample(spark, data_dir)
    sampled_clients = {row[1] for row in collect_sorted_tuples(sample_df)}
    total_clients = len(distinct(requests, "client_ip"))
    assert None not in sampled_clients
    assert (
        abs(len(sampled_clients) - total_clients / 10)
        <= 1.2 * math.sqrt(total_clients) + 1
    )
    columns = sample_df.columns
    rows = (row for row in requests if row["client_ip"] in sampled_clients)
    assert_rows_equal(sample_df, ([row[name] for name in columns] for row in rows))


def test_sampling_depends_only_on_seed_and_client_ip(spark, shop_dir):
    def get_sampled_clients(df, seed: int) -> set:
        return set(
            collect_sorted_tuples(
                audience.sample_clients(df, seed=seed).select("client_ip")
            )
        )

    df = read_requests(spark, shop_dir)
    assert (
        get_sampled_clients(df.select("client_ip").distinct(), 1)
        == get_sampled_clients(df, 1)
        != get_sampled_clients(df, 2)
    )


def test_funnel_is_correct_for_all_five_step_sequences(spark):
    steps = ["/product/1/x", "/cart/add", "/checkout", "/order/confirm"]
    rows, expected = [], []
    for day, visit in enumerate(itertools.product(steps, repeat=5)):
        steps_completed = 0
        for i, url in enumerate(visit):
            rows.append(
                make_request(time=time_at(i // 2 * 1800, days=day), request=url)
            )
            steps_completed += url in steps[steps_completed : steps_completed + 1]
        expected.append(
            (time_at(days=day).date(), 1, *(int(steps_completed > n) for n in range(4)))
        )
    assert_rows_equal(orders.funnel_by_day(make_requests_df(spark, rows)), expected)
