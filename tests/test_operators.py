"""Tests that compare the skew-resistant operators with naive single-machine implementations."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logstrata.functions.times import DAY
from logstrata.operators import joins, sequences
from logstrata.operators.asof import asof_join_backward, asof_join_forward
from logstrata.operators.enrich import with_ip_block
from logstrata.operators.itemsets import find_frequent_itemsets
from logstrata.operators.percentiles import percentile, rank_histogram
from logstrata.operators.series import fill_gaps, with_trailing_window
from logstrata.operators.sessions import activity_spans, merge_spans
from logstrata.sources.tables import summary_frame
from tests.naive import group_by
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_tuples

EVENT_SCHEMA = "key string, second bigint, id bigint"


def generate_skewed_events(seed: int, count: int, seconds: list[int]) -> list[tuple]:
    """Generate random events, about half of which share one hot key."""
    rng = random.Random(seed)
    return [
        (rng.choice(["hot", "hot", "", "ü"]), rng.choice(seconds), n)
        for n in range(count)
    ]


def group_events_by_key(events: list[tuple]) -> list[list[tuple]]:
    return list(group_by(sorted(events), lambda event: event[0]).values())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    events_df = summary_frame(
        spark, [*generate_skewed_events(0, 300, [0]), (None, 0, -1)], EVENT_SCHEMA
    )
    lookup_df = summary_frame(
        spark, [("hot", 1), ("hot", 2), ("", 3), (None, 4)], "key string, n int"
    )
    joined_df = joins.salted_join(events_df, lookup_df, ["key"], joins.salt("id"), how)
    assert_rows_equal(
        joined_df, collect_sorted_tuples(events_df.join(lookup_df, "key", how))
    )


def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    for length, is_broadcast in ((10, True), (1000, False)):
        table = joins.LookupTable.scanned(
            spark.range(20).withColumn("text", F.lit("x" * length))
        )
        plan = get_physical_plan(
            table.join_to(spark.range(5), ["id"], joins.salt("id"))
        )
        assert ("BroadcastExchange" in plan) == is_broadcast


@pytest.mark.parametrize(
    "seconds", [[7], list(range(-50, 50))], ids=["one second", "spread"]
)
def test_sequences_preserve_adjacency_and_runs_across_slices(
    spark, as_if_huge, seconds
):
    events = generate_skewed_events(1, 1500, seconds)
    expected_pairs = []
    expected_runs = []
    for key_events in group_events_by_key(events):
        expected_pairs += itertools.pairwise(
            [*(event[2] for event in key_events), None]
        )
        groups = [
            (v, list(run))
            for v, run in itertools.groupby(key_events, lambda e: e[2] % 700 < 9)
        ]
        starts = [*(run[0][1] for _, run in groups), None]
        expected_runs += [
            (run[0][0], i + 1, value, len(run), *starts[i : i + 2])
            for i, (value, run) in enumerate(groups)
        ]
    events_df = summary_frame(spark, events, EVENT_SCHEMA).withColumn(
        "value", F.col("id") % 700 < 9
    )
    key_sequences = sequences.KeySequences(events_df, ["key"], ["second", "id"])

    assert sum(boundary["key"] == "hot" for boundary in key_sequences.cuts) > 10
    assert_rows_equal(
        key_sequences.with_next("id").select("id", "next_id"), expected_pairs
    )
    assert_rows_equal(key_sequences.runs("value"), expected_runs)


def test_slice_boundary_count_is_capped(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(sequences, "MOST_SLICES", 6)
    events_df = summary_frame(spark, generate_skewed_events(2, 3000, [0]), EVENT_SCHEMA)
    assert 0 < len(sequences.KeySequences(events_df, ["key"], ["id"]).cuts) <= 6


@pytest.mark.parametrize("within", [1, 300, DAY, 3 * DAY + 1])
def test_asof_joins_match_across_day_boundaries_in_both_directions(spark, within):
    seconds = [
        day * DAY + offset
        for day in range(-6, 7)
        for offset in (-300, -1, 0, 1, 300, 40000)
    ]
    left_events = generate_skewed_events(3, 300, seconds)
    right_events = generate_skewed_events(4, 70, seconds)
    dfs = [
        summary_frame(spark, events, EVENT_SCHEMA)
        for events in (left_events, right_events)
    ]

    def find_matches(key: str, start: int, end: int) -> list[tuple]:
        return [
            event[1:]
            for event in right_events
            if event[0] == key and start <= event[1] <= end
        ]

    assert_rows_equal(
        asof_join_backward(*dfs, ["key"], within, "id").select(
            "id", "mark.second", "mark.id"
        ),
        [
            (n, *max(find_matches(key, ts - within, ts), default=(None, None)))
            for key, ts, n in left_events
        ],
    )
    assert_rows_equal(
        asof_join_forward(*dfs, ["key"], (1, within), "id").select(
            "id", "second", "mark_second"
        ),
        [
            (n, ts, min(find_matches(k, ts + 1, ts + within), default=[None])[0])
            for k, ts, n in left_events
        ],
    )


def test_sessions_split_exactly_when_inactivity_exceeds_gap(spark):
    events = generate_skewed_events(5, 400, list(range(-900, 900)))
    gap = 10
    expected = []
    for key_events in group_events_by_key(events):
        new_session_flags = (
            curr[1] - prev[1] > gap for prev, curr in itertools.pairwise(key_events)
        )
        session_ids = dict(
            zip(key_events, itertools.accumulate(new_session_flags, initial=1))
        )
        expected += [
            (session[0][0], session_id, session[0][1], session[-1][1], len(session))
            for session_id, session in group_by(key_events, session_ids.get).items()
        ]
    spans_df = activity_spans(
        summary_frame(spark, events, EVENT_SCHEMA), gap, keys=["key"]
    )
    assert_rows_equal(merge_spans(spans_df, gap, keys=["key"]), expected)


def test_banded_percentiles_are_exact(spark):
    events = generate_skewed_events(6, 1000, list(range(-200, 200)))
    levels = (1, 50, 99, 100)
    events_df = summary_frame(
        spark, [*events, ("hot", None, -1), (None, None, -2)], EVENT_SCHEMA
    )
    ranked_df = rank_histogram(
        events_df.groupBy("key", "second").count(), ["key"], "second", band=16
    )
    expected = [
        (
            key_events[0][0],
            *(
                key_events[math.ceil(len(key_events) * level / 100) - 1][1]
                for level in levels
            ),
        )
        for key_events in group_events_by_key(events)
    ]
    percentiles_df = ranked_df.groupBy("key").agg(
        *(percentile("second", level) for level in levels)
    )
    assert_rows_equal(percentiles_df, [*expected, [None] * 5])


def test_gap_filling_and_trailing_window_span_chunk_boundaries(spark):
    counts = {-5000: 1, -1: 2, 0: 4, 4095: 8, 4097: 16, 9000: 32}
    series_df = fill_gaps(
        summary_frame(spark, list(counts.items()), "tick bigint, n bigint"), "tick"
    )
    rolling_sum_df = with_trailing_window(
        series_df,
        "tick",
        2,
        lambda window: {"recent": F.sum("n").over(window.rangeBetween(-2, 0))},
    )
    expected = [
        (tick, counts.get(tick, 0), sum(counts.get(tick - lag, 0) for lag in range(3)))
        for tick in range(-5000, 9001)
    ]
    assert_rows_equal(rolling_sum_df, expected)


def test_ip_lookup_matches_blocks_of_all_sizes_at_boundaries(spark):
    rng = random.Random(7)
    starts = [
        (2**31 - rng.randrange(2**bits + 1), bits)
        for bits in range(32)
        for _ in range(3)
    ]
    blocks = [
        (n, first, first + 2**bits - n % 3, n) for n, (first, bits) in enumerate(starts)
    ]
    ip_ints = {
        bound + offset
        for block in blocks
        for bound in block[1:3]
        for offset in (-1, 0, 1)
    }
    addresses = {".".join(map(str, ip_int.to_bytes(4))): ip_int for ip_int in ip_ints}

    def find_narrowest_block(ip_int: int) -> int | None:
        matches = (
            (last - first, n) for n, first, last, _ in blocks if first <= ip_int <= last
        )
        return min(matches, default=(0, None))[1]

    enriched_df = with_ip_block(
        summary_frame(spark, [(address,) for address in addresses], "client_ip string"),
        summary_frame(
            spark, blocks, "block_id long, first_ip long, last_ip long, holder int"
        ),
    )
    assert_rows_equal(
        enriched_df,
        [
            (address, find_narrowest_block(ip_int))
            for address, ip_int in addresses.items()
        ],
    )


def test_finds_itemsets_that_need_large_baskets_to_reach_min_support(spark):
    rng = random.Random(8)
    items = [f"{i:02d}" for i in range(25)]
    baskets = [
        sorted(rng.sample(items[:12], rng.randint(1, 4))) for _ in range(120)
    ] + [items] * 3
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for n in (2, 3)
        for itemset in itertools.combinations(basket, n)
    )
    basket_items_df = summary_frame(spark, basket_items * 2, "basket int, item string")
    assert_rows_equal(
        find_frequent_itemsets(
            basket_items_df, ["basket"], least_baskets=6, one_in=500
        ),
        [
            (list(itemset), n, n / len(baskets))
            for itemset, n in counts.items()
            if n >= 6
        ],
    )
