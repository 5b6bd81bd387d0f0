"""Test graph algorithms and near-duplicate search against brute force on adversarial inputs."""

import itertools
import random
from unittest import mock

import numpy as np

from logstrata.operators import similarity
from logstrata.operators.graphs import (
    connected_components,
    compute_pagerank,
    compute_shortest_paths,
)
from logstrata.operators.similarity import best_confirmed
from logstrata.reports.rings import similar_clients, find_similar_clients
from logstrata.sources.tables import summary_frame
from tests.naive import group_by
from tests.support import (
    assert_rows_equal,
    make_request,
    make_requests_df,
    read_table_rows,
    collect_sorted_tuples,
)

EDGE_SCHEMA = "source string, target string"


def test_pagerank_matches_power_iteration_with_dangling_nodes(spark):
    weights = np.random.default_rng(0).integers(0, 3, (12, 12))
    weights[:3] = 0
    edges = [
        (str(i), str(j), int(weight))
        for (i, j), weight in np.ndenumerate(weights)
        if weight
    ]
    weights[:3] = 1
    scores = np.full(12, 1 / 12)
    for _ in range(7):
        scores = 0.15 / 12 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = compute_pagerank(
        summary_frame(spark, edges, f"{EDGE_SCHEMA}, weight bigint"), iterations=7
    )
    assert_rows_equal(
        ranks_df, [(str(node), score) for node, score in enumerate(scores.tolist())]
    )


def test_shortest_paths_on_long_chain_with_back_edges(spark):
    chain = [f"p{i:02d}" for i in range(13)]
    edges = [
        *itertools.pairwise(chain),
        *((page, "p01") for page in chain[2:]),
        ("apart", "p03"),
    ]
    expected = zip(chain, itertools.count(), [None, *chain])
    paths_df = compute_shortest_paths(summary_frame(spark, edges, EDGE_SCHEMA), "p00")
    assert_rows_equal(paths_df, [*expected, ("apart", None, None)])


def test_connected_components_separates_chain_star_and_pair(spark):
    chain = [f"c{i:03d}" for i in random.Random(1).sample(range(300), 300)]
    leaves = [f"s{i:03d}" for i in range(200)]
    edges = [
        *itertools.pairwise(chain),
        *(("star", leaf) for leaf in leaves),
        ("y", "x"),
        ("x", "y"),
    ]
    components = (chain, [*leaves, "star"], ["x", "y"])
    assert_rows_equal(
        connected_components(summary_frame(spark, edges, EDGE_SCHEMA)),
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def assert_near_duplicates_found(result_df, rows: list[dict]) -> None:
    valid_rows = (row for row in rows if None not in (row["client_ip"], row["request"]))
    url_sets = {
        client: urls
        for client, client_rows in group_by(
            valid_rows, lambda row: row["client_ip"]
        ).items()
        if len(urls := {row["request"] for row in client_rows}) >= 10
    }
    expected_pairs = {
        (left, right): jaccard
        for left, right in itertools.permutations(url_sets, 2)
        if (
            jaccard := len(url_sets[left] & url_sets[right])
            / len(url_sets[left] | url_sets[right])
        )
        >= 0.8
    }
    actual = collect_sorted_tuples(result_df)
    expected_clients = {client for client, _ in expected_pairs}
    assert all(
        expected_pairs[client, similar_client] == jaccard
        for client, similar_client, jaccard in actual
    )
    assert len({row[0] for row in actual}) == len(actual)
    assert len(expected_clients) - len(actual) <= 0.01 * len(expected_clients)


def test_similar_clients_has_no_false_positives_and_high_recall(spark, data_dir):
    assert_near_duplicates_found(
        similar_clients(spark, data_dir), read_table_rows(data_dir, "cleansed_requests")
    )


def test_finds_near_duplicates_among_many_identical_and_below_threshold_sets(
    spark, as_if_huge
):
    url_sets = {f"copy{i}": range(10) for i in range(60)}
    url_sets |= {f"few{i}": range(9) for i in range(2)}
    # All share 14 URLs, which is below the threshold. Each shares 16 of 20 with exactly one other.
    for i in range(400):
        extra_urls = [
            f"{prefix}{n}" for prefix in (f"pair{i // 2}-", f"own{i}-") for n in (0, 1)
        ]
        url_sets[f"near{i}"] = [*range(100, 114), *extra_urls]
    rows = [
        make_request(client, request=f"/{url}")
        for client, urls in url_sets.items()
        for url in urls
    ]
    assert_near_duplicates_found(
        find_similar_clients(make_requests_df(spark, rows * 2)), rows
    )


def test_shared_assets_produce_few_candidate_pairs_for_verification(spark):
    rng = random.Random(0)
    assets = [f"/static/{i}" for i in range(12)]
    for client_count in (500, 2000):
        rows = [
            make_request(f"c{client}", request=url)
            for client in range(client_count)
            for url in (*assets, *(f"/page/{i}" for i in rng.sample(range(200), 6)))
        ]
        with mock.patch.object(
            similarity, "best_confirmed", wraps=best_confirmed
        ) as verify_spy:
            similar_df = find_similar_clients(make_requests_df(spark, rows))
        assert (
            sum(call.args[0].row_count for call in verify_spy.call_args_list)
            < client_count / 5
        )
    assert_near_duplicates_found(similar_df, rows)
