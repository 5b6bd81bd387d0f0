"""Tests for memory-mapped URL digest lookups against a full rule scan. URLs are synthetic."""

import random
import re

import duckdb
import pytest

from logstrata.llm import url_filter
from logstrata.llm.url_filter import (
    RULE_COLUMNS,
    DigestTable,
    build_digest_table,
    apply_url_rules,
)
from logstrata.sources.tables import summary_frame
from tests.llm.samples import lower, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_tuples

VERDICT_COLUMNS = ["host", "path", "rule", "verdict"]


def brute_force(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def make_pages(spark, urls):
    return summary_frame(spark, [(url,) for url in urls], "url string")


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_applies_longest_matching_rule_despite_digest_collisions(
    spark, tmp_path, monkeypatch, digest_bits
):
    monkeypatch.setattr(url_filter, "RULES_PER_FILE", 12)
    rng = random.Random(0)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randrange(4)))

    rules = [(*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = [
        f"http://{''.join(make_host_and_path())}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(1000)
    ]
    urls += [None, None, "", "a/x", "://", "HTTP://B.A/X", "x://É/x\n://b/"]
    urls.append(f"s://{'a.' * 50_000}b/x")
    build_digest_table(
        summary_frame(spark, rules * 2, RULE_COLUMNS), str(tmp_path), digest_bits
    )
    table = DigestTable.load(spark, str(tmp_path))
    verdicts_df = apply_url_rules(
        with_conflicting_columns(make_pages(spark, urls), "host", "rule"), table
    )
    assert len(table.files) > 3
    assert_rows_equal(
        verdicts_df.select(VERDICT_COLUMNS), [brute_force(url, rules) for url in urls]
    )


def test_invalid_rules_fall_back_to_default_verdict(spark, tmp_path):
    invalid_rules = [
        (None, "/", "allow"),
        ("a", "x", "allow"),
        ("a/x", "", "allow"),
        ("a", "/", None),
    ]
    table = build_digest_table(
        summary_frame(spark, invalid_rules, RULE_COLUMNS), str(tmp_path)
    )
    verdicts_df = apply_url_rules(
        make_pages(spark, ["s://a/x"]), table, default="block"
    )
    assert collect_sorted_tuples(verdicts_df.select(VERDICT_COLUMNS)) == [
        ("a", "/x", None, "block")
    ]
    assert collect_sorted_tuples(apply_url_rules(make_pages(spark, []), table)) == []


def test_sample_verdicts_match_sql_without_shuffling_or_reading_html(spark, shop_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{shop_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(url_filter.URL_VERDICTS_SQL).fetchall()
    verdicts_df = url_filter.url_verdicts(spark, shop_dir)
    assert_rows_equal(verdicts_df, expected)
    assert not re.search("Exchange|html", get_physical_plan(verdicts_df))
