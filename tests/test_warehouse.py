"""Test that star schema surrogate keys stay stable across hash collisions and interrupted loads."""

import pytest
from pyspark.sql import functions as F

from logstrata.plans import warehouse
from logstrata.plans.steps import StepFailed
from logstrata.plans.warehouse import DIMENSIONS, Warehouse, load_request_warehouse
from logstrata.sources.files import Location
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    collect_dicts,
    make_request,
    make_requests_df,
    stopping_at,
    collect_sorted_tuples,
)


def assert_one_key_per_value(facts: list[dict]) -> None:
    for dimension, column in DIMENSIONS.items():
        pairs = {(fact[f"{dimension}_key"], fact[column]) for fact in facts}
        assert (
            len(pairs)
            == len({key for key, _ in pairs})
            == len({value for _, value in pairs})
        )


def test_each_request_has_fact_row_with_matching_dimension_values(spark, data_dir):
    facts_df = load_request_warehouse(spark, data_dir)
    without_keys_df = facts_df.drop(*(f"{dimension}_key" for dimension in DIMENSIONS))
    assert_matches_sql(without_keys_df, warehouse.FACTS_WITH_THEIR_VALUES_SQL, data_dir)
    assert_one_key_per_value(rows := collect_dicts(facts_df))
    join_query = "SELECT request FROM fact_request JOIN dim_page USING (page_key)"
    assert spark.sql(join_query).count() == len(rows)


def test_hash_collisions_resolve_to_unique_stable_surrogate_keys(
    spark, tmp_path, monkeypatch
):
    original_key_of = warehouse.key_of
    monkeypatch.setattr(
        warehouse,
        "key_of",
        lambda value, attempt=0: (
            original_key_of(value, attempt)
            if attempt
            else F.pmod(original_key_of(value), 2)
        ),
    )
    first_batch_df = make_requests_df(
        spark, [make_request(client) for client in (None, "", "NA", "z")]
    )
    second_batch_df = make_requests_df(
        spark, [make_request(client, request=client) for client in ("z", "a", None)]
    )
    Warehouse(spark, str(tmp_path)).load(first_batch_df, 0)
    initial_rows = collect_sorted_tuples(Warehouse(spark, str(tmp_path)).joined())
    with stopping_at(Location, "create_json", call=2):
        Warehouse(spark, str(tmp_path)).load(second_batch_df, 1)

    request_warehouse = Warehouse(spark, str(tmp_path))
    request_warehouse.load(second_batch_df.union(second_batch_df), 1)
    file_mtimes = get_data_file_mtimes(tmp_path)
    request_warehouse.load(second_batch_df, 1)
    assert get_data_file_mtimes(tmp_path) == file_mtimes
    assert collect_sorted_tuples(request_warehouse.joined())[:4] == initial_rows
    assert_one_key_per_value(collect_dicts(request_warehouse.joined()))
    assert request_warehouse.publish() == {
        "fact_request": 7,
        "dim_client": 5,
        "dim_page": 4,
        "dim_agent": 1,
    }


def test_fact_load_fails_on_duplicate_dimension_keys(spark, tmp_path):
    request_warehouse = Warehouse(spark, str(tmp_path))
    request_warehouse.load(make_requests_df(spark, [make_request()]), 0)
    request_warehouse.values.append(request_warehouse.values.read(["agent"]))
    with pytest.raises(StepFailed, match="facts of batch 1"):
        request_warehouse.load(make_requests_df(spark, [make_request()]), 1)
    assert request_warehouse.requests.read().count() == 1
