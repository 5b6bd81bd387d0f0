"""Tests that each job with a ``*_SQL`` constant matches that query's result in DuckDB."""

import sys
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from logstrata.jobs import TABLE_JOBS
from logstrata.session import overridden
from tests.support import assert_matches_sql

SQL_STATEMENTS = {
    name: statement
    for name, job in TABLE_JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}

# These jobs use one strategy for small inputs and another for large inputs or skewed keys.
SIZE_DEPENDENT_JOBS = [
    "agent_family_share",
    "click_depth",
    "client_agent_history",
    "frequent_product_sets",
    "page_rank",
    "page_transitions",
    "periodic_pollers",
    "scanner_rings",
    "traffic_by_network",
]

# These jobs cast strings to numbers or timestamps.
TYPE_CASTING_JOBS = [
    "clean_line_fields",
    "delivery_lag",
    "infer_layer_types",
    "parse_full_format",
    "quarantine_bad_lines",
    "repair_timestamps",
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, shop_dir, awkward_dir, empty_dir
) -> dict[tuple, Future]:
    """Run the selected cases of ``test_job_matches_reference_sql`` and return their futures.

    Cases mostly wait on small Spark jobs, so they run concurrently, each with its own session
    and database.
    """
    data_dirs = {"shop": shop_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_comparison(dataset: str, name: str) -> None:
        session = spark.newSession()
        data_dir = data_dirs[dataset]
        session.sql(f"CREATE DATABASE {dataset}_{name}")
        session.catalog.setCurrentDatabase(f"{dataset}_{name}")
        assert_matches_sql(
            TABLE_JOBS[name](session, data_dir), SQL_STATEMENTS[name], data_dir
        )

    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_comparison, *case) for case in cases}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["shop", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_input_strategy_matches_reference_sql(
    spark, awkward_dir, as_if_huge, name
):
    assert_matches_sql(
        TABLE_JOBS[name](spark, awkward_dir), SQL_STATEMENTS[name], awkward_dir
    )


@pytest.mark.parametrize("name", TYPE_CASTING_JOBS)
def test_legacy_session_config_does_not_change_results(spark, awkward_dir, name):
    legacy_config = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with overridden(spark, legacy_config):
        assert_matches_sql(
            TABLE_JOBS[name](spark, awkward_dir), SQL_STATEMENTS[name], awkward_dir
        )
