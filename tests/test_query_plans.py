"""Tests for physical plan properties that affect performance at scale but are not visible in results."""

import re

import pytest

from logstrata.jobs import TABLE_JOBS
from logstrata.models.anomalies import rank_scores
from logstrata.operators.layers import to_cleansed, to_curated, to_raw
from logstrata.plans.quality import find_duplicate_keys, with_failed_rules
from logstrata.sources.scratch import materialized
from logstrata.sources.tables import read_access_lines, read_requests
from tests.support import get_physical_plan


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_physical_plan(TABLE_JOBS[name](spark, awkward_dir))


def test_layers_use_one_regex_match_one_shuffle_and_no_python_udfs(spark, awkward_dir):
    plan = get_physical_plan(
        to_curated(to_cleansed(to_raw(read_access_lines(spark, awkward_dir))))
    )
    assert plan.count("regexp_replace(value") == 1
    assert extract_operators(plan).count("Exchange") == 1
    assert "partial_min" in plan and "Python" not in plan
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize(
    "name", ["extract_fields", "clean_line_fields", "parse_full_format"]
)
def test_parsing_uses_one_regex_match_and_no_shuffle(plan, name):
    assert plan(name).count("regexp_replace(value") == 1
    assert "Exchange" not in extract_operators(plan(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("client_sessions", "row_id client_ip datetime request size_in_kb"),
        ("daily_field_drift", "datetime method status_code size_in_kb referer_present"),
        ("daily_peak_load", "datetime size_in_kb"),
        ("hourly_distinct_clients", "client_ip datetime method"),
        ("hourly_status_classes", "datetime status_code"),
        ("rate_limit_breaches", "client_ip datetime"),
        ("referer_hosts", "client_ip request referer"),
        ("server_silences", "server value"),
        ("traffic_rollup", "client_ip datetime method size_in_kb"),
    ],
)
def test_single_column_pruned_scan_is_aggregated_before_first_shuffle(
    plan, name, columns
):
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan(name))
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    operators = extract_operators(plan(name))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_top_n_queries_push_down_filters_and_limit_per_partition(plan):
    top_pages_plan = plan("top_pages_per_day")
    assert re.search(
        r"PushedFilters: .*EqualTo\(method,GET\).*In\(status_code", top_pages_plan
    )
    assert extract_operators(top_pages_plan).count("WindowGroupLimit") == 2
    assert "TakeOrderedAndProject" in extract_operators(plan("top_clients_by_volume"))


def test_size_quantiles_merge_counts_by_size_instead_of_daily_sketches(plan):
    quantiles_plan = plan("approx_size_quantiles")
    assert "percentile_approx" not in quantiles_plan
    assert "size_in_kb" in re.search(r"hashpartitioning\((.*)\)", quantiles_plan)[1]


def test_validation_shuffles_table_at_most_twice(spark, awkward_dir, as_if_huge):
    requests_df = read_requests(spark, awkward_dir)
    with materialized(find_duplicate_keys(requests_df)) as duplicate_keys_df:
        plans = get_physical_plan(find_duplicate_keys(requests_df)) + get_physical_plan(
            with_failed_rules(requests_df, duplicate_keys_df)
        )
    # The third shuffle contains only the duplicate keys.
    assert plans.count("cleansed_requests.parquet") == 2
    assert extract_operators(plans).count("Exchange") == 3


def test_score_ranking_avoids_single_partition_window(spark):
    ranking_plan = get_physical_plan(
        rank_scores(spark.range(100).selectExpr("id / 7 AS anomaly_score"))
    )
    assert (
        "Window" in extract_operators(ranking_plan)
        and "SinglePartition" not in ranking_plan
    )
