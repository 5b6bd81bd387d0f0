"""Tests that evaluate the models on held-out data and on patterns injected into synthetic rows."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from logstrata.models import anomalies, bots, forecast, next_page, routes, segments
from logstrata.sources.tables import read_requests, read_table, summary_frame
from tests import naive
from tests.support import (
    assert_rows_equal,
    time_at,
    collect_dicts,
    make_request,
    make_access_lines_df,
    make_log_line,
    make_requests_df,
    read_table_rows,
    collect_sorted_tuples,
)


def read_timestamped_rows_by_client(data_dir: str) -> dict[str, list[dict]]:
    rows = read_table_rows(data_dir, "cleansed_requests")
    valid_rows = [
        row for row in rows if row["client_ip"] is not None and row["datetime"]
    ]
    valid_rows.sort(key=lambda row: (row["datetime"], row["row_id"]))
    return naive.group_by(valid_rows, lambda row: row["client_ip"])


class TestRobots:
    def test_scores_each_client_once(self, spark, data_dir):
        clients = {
            row["client_ip"] for row in read_table_rows(data_dir, "cleansed_requests")
        } - {None}
        split_by_client = {
            label["client_ip"]: (
                "train" if label["reviewed_at"].date() < bots.TEST_FROM else "test"
            )
            for label in read_table_rows(data_dir, "bot_labels")
            if label["is_bot"] is not None
        }
        scored_rows = collect_sorted_tuples(bots.bot_classifier(spark, data_dir))
        assert [row[:2] for row in scored_rows] == sorted(
            (c, split_by_client.get(c, "none")) for c in clients
        )
        assert all(
            0 <= score <= 1 and is_bot == (score >= 0.5)
            for *_, score, is_bot in scored_rows
        )

    def test_predicts_holdout_labels_without_leakage(self, spark, shop_dir, tmp_path):
        requests_df = read_requests(spark, shop_dir)
        labels_df = read_table(spark, shop_dir, "bot_labels")
        scored_df = bots.score_clients(requests_df, labels_df, str(tmp_path / "one"))
        holdout_by_label = naive.group_by(
            collect_dicts(scored_df.where("label_use = 'test'")),
            lambda row: row["is_bot"],
        )
        bot_scores, human_scores = (
            np.array([row["bot_score"] for row in holdout_by_label[label]])
            for label in (True, False)
        )
        auc = (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2
        assert auc > 0.85
        assert bots.evaluate_holdout(scored_df).auc == pytest.approx(auc)

        is_held_out = F.to_date("reviewed_at") >= bots.TEST_FROM
        flipped_labels_df = labels_df.withColumn(
            "is_bot", F.col("is_bot") != is_held_out
        )
        rescored_df = bots.score_clients(
            requests_df, flipped_labels_df, str(tmp_path / "other")
        )
        assert_rows_equal(
            rescored_df.drop("is_bot"), collect_sorted_tuples(scored_df.drop("is_bot"))
        )


class TestSegments:
    def test_profiles_are_exact_and_every_client_has_a_segment(self, spark, data_dir):
        def build_profile(client: str, rows: list[dict]) -> tuple:
            count, _, posts, heads = naive.count_requests(rows)
            errors = sum((row["status_code"] or 0) >= 400 for row in rows)
            hours = {naive.day_hour(row["datetime"]) for row in rows}
            return (
                client,
                count,
                len(hours),
                posts / count,
                heads / count,
                errors / count,
            )

        segmented_df = segments.client_segments(spark, data_dir).where(
            "segment BETWEEN 0 AND 4"
        )
        expected = itertools.starmap(
            build_profile, read_timestamped_rows_by_client(data_dir).items()
        )
        assert_rows_equal(segmented_df.drop("segment"), expected)

    def test_finds_five_compact_clusters_and_saves_centroids(
        self, spark, shop_dir, tmp_path
    ):
        rows = collect_sorted_tuples(
            segments.client_segments(spark, shop_dir, str(tmp_path))
        )
        features, labels = np.array([row[1:-1] for row in rows]), np.array(
            [r[-1] for r in rows]
        )
        features[:, :2] = np.log(features[:, :2])
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/segment_centres"),
            [
                (n, (labels == n).sum(), *features[labels == n].mean(axis=0))
                for n in range(5)
            ],
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array([features[labels == n].mean(axis=0) for n in range(5)])
        nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == labels).mean() >= 0.95
        assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * (features**2).sum()

    def test_identical_clients_share_segment_with_few_distinct_profiles(self, spark):
        rows = [
            make_request(f"{method}{n}", method=method)
            for method in ("GET", "POST")
            for n in range(4)
        ]
        segmented_df = segments.segment_clients(make_requests_df(spark, rows))
        assert segmented_df.select("post_share", "segment").distinct().count() == 2


class TestForecast:
    @staticmethod
    def hourly(spark, counts: list[int]):
        hours = (hour for hour, count in enumerate(counts) for _ in range(count))
        return make_requests_df(
            spark,
            [
                make_request(time=None),
                *(make_request(time=time_at(hours=n)) for n in hours),
            ],
        )

    @pytest.mark.parametrize("shop", ["shop_dir", "busy_shop_dir"])
    def test_outperforms_seasonal_naive_baseline(self, spark, request, shop):
        data_dir = request.getfixturevalue(shop)
        timestamps = (
            row["datetime"] for row in read_table_rows(data_dir, "cleansed_requests")
        )
        counts = Counter(ts.replace(minute=0, second=0) for ts in timestamps if ts)
        result = forecast.backtest(read_requests(spark, data_dir))
        hours, actual, predicted = zip(*collect_sorted_tuples(result.hours))

        assert list(hours) == [
            max(counts) - timedelta(hours=n) for n in reversed(range(168))
        ]
        assert list(actual) == [counts[hour] for hour in hours]
        baseline = [counts[hour - timedelta(weeks=1)] for hour in hours]
        errors = [
            np.abs(np.subtract(prediction, actual)).mean()
            for prediction in (predicted, baseline)
        ]
        assert [result.error, result.last_week_error] == pytest.approx(errors)
        assert errors[0] < errors[1] and min(predicted) >= 0

    def test_predicts_weekly_seasonality_regardless_of_holdout_values(self, spark):
        weekly_pattern = random.Random(0).choices(range(1, 6), k=168)
        result = forecast.backtest(self.hourly(spark, weekly_pattern * 3 + [9] * 168))
        assert [row[2] for row in collect_sorted_tuples(result.hours)] == pytest.approx(
            weekly_pattern
        )

    @pytest.mark.parametrize(("hours", "forecasts"), [(0, 0), (335, 0), (336, 168)])
    def test_requires_two_weeks_of_history(self, spark, hours, forecasts):
        result = forecast.backtest(self.hourly(spark, [1] * hours))
        assert result.hours.dropna().count() == forecasts


class TestNextPage:
    @staticmethod
    def moves(data_dir: str) -> tuple[list[tuple], list[tuple]]:
        timestamps = (
            row["datetime"] for row in read_table_rows(data_dir, "cleansed_requests")
        )
        latest = max(filter(None, timestamps), default=None)
        train = []
        test = []
        for rows in read_timestamped_rows_by_client(data_dir).values():
            rows_with_url = (row for row in rows if row["request"] is not None)
            page_views = (
                row
                for row in rows_with_url
                if not row["request"].startswith(("/static/", "/image/"))
            )
            for view, next_view in itertools.pairwise(page_views):
                gap = next_view["datetime"] - view["datetime"]
                if (
                    gap <= timedelta(minutes=30)
                    and view["request"] != next_view["request"]
                ):
                    is_test = (latest.date() - next_view["datetime"].date()).days < 7
                    (test if is_test else train).append(
                        (view["request"], next_view["request"])
                    )
        return train, test

    def test_recommends_three_other_known_destinations_per_page(self, spark, data_dir):
        train, _ = self.moves(data_dir)
        destinations = {destination for _, destination in train}
        rows_by_page = naive.group_by(
            collect_sorted_tuples(next_page.next_page_model(spark, data_dir)),
            lambda r: r[0],
        )
        assert set(rows_by_page) == {page for page, _ in train}
        for page, rows in rows_by_page.items():
            _, ranks, recommended = zip(*rows)
            assert (
                ranks == (1, 2, 3)
                and len(set(recommended) - {page} & destinations) == 3
            )

    def test_outperforms_popularity_baseline_on_holdout_transitions(
        self, spark, shop_dir
    ):
        train, test = self.moves(shop_dir)
        known_pages = {page for page, _ in train}
        counts = Counter(page for _, page in train)
        test = [transition for transition in test if transition[0] in known_pages]
        popular_pages = sorted(counts, key=lambda page: (-counts[page], page))[:3]
        prefetch = next_page.propose_next_pages(read_requests(spark, shop_dir))
        recommended = set(collect_sorted_tuples(prefetch.proposals.drop("rank_no")))

        assert prefetch.test_moves == len(test)
        assert prefetch.covered == sum(transition in recommended for transition in test)
        assert prefetch.covered_by_popular == sum(
            page in popular_pages for _, page in test
        )
        assert prefetch.covered > prefetch.covered_by_popular


class TestUnusualHours:
    def test_injected_spikes_rank_first_with_correct_reason(self, spark):
        rng = random.Random(1)
        rows = [
            make_request(f"c{rng.randrange(40)}", time_at(hours=rng.randrange(24)))
            for _ in range(2000)
        ]
        rows += [make_request("guesser", method="POST")] * 30 + [
            make_request("scraper")
        ] * 300
        ranked_df = anomalies.rank_client_hours(make_requests_df(spark, rows))
        top_rows = collect_dicts(ranked_df.where("rank_no <= 2"))
        assert {row["client_ip"]: row["main_reason"] for row in top_rows} == {
            "guesser": "POST requests",
            "scraper": "GET requests",
        }

    def test_many_injected_anomalies_all_rank_first(self, spark, as_if_huge):
        rows = [make_request(f"c{i}", time_at(hours=i % 24)) for i in range(6000)]
        anomalous_clients = {f"guesser{i}" for i in range(150)}
        rows += [
            make_request(client, method="POST")
            for client in anomalous_clients
            for _ in range(20)
        ]
        ranked_df = anomalies.rank_client_hours(make_requests_df(spark, rows))
        assert {
            row["client_ip"] for row in collect_dicts(ranked_df.where("rank_no <= 150"))
        } == anomalous_clients

    def test_ranks_all_client_hours_by_descending_score(self, spark, data_dir):
        expected = naive.per_device(
            itertools.chain(*read_timestamped_rows_by_client(data_dir).values())
        )
        ranked_rows = collect_sorted_tuples(
            anomalies.unusual_client_hours(spark, data_dir)
        )
        negated_scores = np.sort([-row[7] for row in ranked_rows])
        assert Counter(row[1:7] for row in ranked_rows) == Counter(expected)
        assert all(
            row[7] >= 0 and row[0] == negated_scores.searchsorted(-row[7]) + 1
            for row in ranked_rows
        )


class TestRoutes:
    PATHS = [
        *(f"/product/{i}/item-{i}" for i in range(40)),
        *(f"/image/{i}/{size}.jpg" for i in range(30) for size in ("small", "large")),
        *["/product/7/item-7"] * 500,
        *["/cart/add", "/cart/remove", "/"] * 20,
    ]

    def test_variable_segments_become_placeholders_even_for_frequent_paths(self, spark):
        lines_df = make_access_lines_df(
            spark, ["", *(make_log_line(url=f"{path}?a=/b") for path in self.PATHS)]
        )
        assert dict(
            collect_sorted_tuples(
                routes.traffic_by_route(lines_df).select("route", "request_count")
            )
        ) == {
            "/product/{number}/{name}": 540,
            "/image/{number}/small.jpg": 30,
            "/image/{number}/large.jpg": 30,
            "/cart/add": 20,
            "/cart/remove": 20,
            "/": 20,
        }

    def test_scanner_only_routes_have_zero_served_share(self, spark):
        responses = [
            ("/db/dump.sql", 404),
            *(("/", status) for status in (200, 399, 400, "-")),
        ]
        lines_df = make_access_lines_df(
            spark, [make_log_line(url=url, status=status) for url, status in responses]
        )
        shares_df = routes.traffic_by_route(lines_df).select("route", "served_share")
        assert collect_sorted_tuples(shares_df) == [("/", 0.5), ("/db/dump.sql", 0.0)]

    def test_maps_unseen_paths_to_routes(self, spark):
        counts_df = summary_frame(
            spark, list(Counter(self.PATHS).items()), "path string, count long"
        )
        expected = {
            "/product/999/new": "/product/{number}/{name}",
            "/new/1": "/{name}/{number}",
        }
        unseen_df = summary_frame(spark, [(path,) for path in expected], "path string")
        fitted_routes = routes.fit_routes(counts_df, len(self.PATHS))
        assert (
            dict(collect_sorted_tuples(routes.with_route(unseen_df, fitted_routes)))
            == expected
        )

    def test_maps_all_logged_paths_to_small_set_of_routes(self, spark, data_dir):
        lines = (
            naive.fields(row["value"])
            for row in read_table_rows(data_dir, "access_lines")
        )
        counts = [
            row[1]
            for row in collect_sorted_tuples(
                routes.learn_url_templates(spark, data_dir)
            )
        ]
        assert sum(counts) == sum(line["request"].startswith("/") for line in lines)
        assert len(counts) < 100
