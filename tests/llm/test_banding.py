"""Test LSH banding on synthetic signatures, with one hot bucket holding a third of all texts."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import Ragged
from logstrata.llm.banding import (
    build_bucket_members,
    assign_shards,
    salted_bucket_join,
)
from logstrata.llm.runtime import ship_library, materialize_table
from logstrata.session import overridden
from logstrata.sources.tables import summary_frame
from tests.support import collect_sorted_tuples

HOT, TEXTS = -1, 3000
# The first band is hot or unique, the second is shared by two texts and the third by three.
BANDS = {
    id_: [id_ if id_ % 3 else HOT, 10**6 + id_ // 2, -(2**62) + id_ // 3]
    for id_ in range(TEXTS)
}


@pytest.fixture
def members(spark, tiny_tasks) -> Iterator[DataFrame]:
    """Build bucket members with broadcast joins and AQE skew handling disabled."""
    ship_library(spark)
    rows = [(id_, 10, bands) for id_, bands in BANDS.items()]
    sketches = summary_frame(
        spark, rows, "id long, size long, bands array<long>"
    ).repartition(3)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield build_bucket_members(materialize_table(sketches))


def test_lists_each_shared_bucket_member_once(members):
    sizes = Counter(bucket for bands in BANDS.values() for bucket in bands)
    assert collect_sorted_tuples(
        members.select("bucket", "id", ~F.col("is_pair"))
    ) == sorted(
        (bucket, id_, sizes[bucket] > 2)
        for id_, bands in BANDS.items()
        for bucket in bands
        if sizes[bucket] > 1
    )


def test_binary_encoded_bands_produce_same_buckets(spark, members):
    keys = Ragged.of_sizes(np.ravel(list(BANDS.values())), np.full(TEXTS, 3))
    rows = [(id_, 10, bands) for id_, bands in zip(BANDS, keys.to_bytes().to_pylist())]
    binary_members = build_bucket_members(
        materialize_table(
            summary_frame(spark, rows, "id long, size long, bands binary")
        )
    )
    assert collect_sorted_tuples(binary_members) == collect_sorted_tuples(members)


def test_hot_bucket_is_split_across_tasks(members):
    representatives = members.groupBy("bucket", "lanes").agg(
        F.min("id").alias("circle")
    )
    written = members.select("bucket", "_metadata.file_name")
    joined = salted_bucket_join(members, representatives).select(
        "bucket", F.spark_partition_id()
    )
    for assignments in (written, joined):
        rows_per_task = Counter(
            task for bucket, task in collect_sorted_tuples(assignments) if bucket == HOT
        )
        assert rows_per_task.total() == TEXTS // 3
        assert max(rows_per_task.values()) < rows_per_task.total() / 3


@given(st.lists(st.integers(-3, 3), min_size=1, max_size=80).map(sorted))
def test_split_buckets_have_at_least_three_members_in_primary_and_overflow_shards(
    buckets,
):
    num_shards = 16
    shard_ids = assign_shards(np.array(buckets), np.arange(len(buckets)), num_shards)
    member_counts = Counter(zip(buckets, shard_ids.tolist()))
    for (bucket, _), count in member_counts.items():
        assert min(count, member_counts[bucket, bucket % num_shards]) >= min(
            buckets.count(bucket), 3
        )


def test_hot_bucket_is_distributed_evenly_across_shards():
    shard_sizes = np.bincount(
        assign_shards(np.full(30_000, HOT), np.arange(30_000), 10)
    )
    assert len(shard_sizes) == 10 and shard_sizes.max() < 3500
