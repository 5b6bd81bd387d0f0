"""Tests for text counts, quantile sketches and adaptive thresholds, using synthetic text."""

import random
from collections import Counter

import numpy as np
import pytest

from logstrata.llm import quality_rules, quantile_sketch
from logstrata.llm.quality_rules import filter_by_quality_rules, with_text_counts
from logstrata.sources.tables import summary_frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import (
    collect_dicts,
    get_physical_plan,
    read_table_rows,
    collect_sorted_tuples,
)

COLUMNS = "doc_id long, text string, lang string, source string"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_counts_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = (
        "".join(rng.choices("ab#<   \n\r", k=rng.randrange(60))) for _ in range(300)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "x " * 100_000,
        prose(0, 50_000) * 2,
    ]
    counts_df = with_text_counts(
        with_conflicting_columns(make_documents(spark, texts), "n_words")
    )
    expected = [(id_, *brute_force(text)) for id_, text in enumerate(texts)]
    assert collect_sorted_tuples(counts_df.select("doc_id", *COUNTS)) == expected


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 4001).round(2)
    rows = [(i % 7, "all", value) for i, value in enumerate([*values.tolist(), None])]
    df = summary_frame(spark, rows, "part int, whole string, value double")
    sketches_df = quantile_sketch.build_sketch(df, ["part", "whole"], "value")
    merged_df = quantile_sketch.merge_sketches(sketches_df, ["whole"])
    levels = {"lowest": 0.001, "middle": 0.5, "high": 0.99}
    ((_, count, *estimates),) = collect_sorted_tuples(
        quantile_sketch.estimate_quantiles(merged_df, ["whole"], levels)
    )
    exact = np.quantile(values, list(levels.values()), method="inverted_cdf")
    assert count == 4001 and estimates == pytest.approx(exact, rel=0.0051, abs=1e-4)


def test_outlier_thresholds_adapt_to_each_source(spark, as_if_huge):
    def make_table_text(seed: int) -> str:
        return prose(seed).replace("a ", "a| ")

    rows = [
        *((id_, prose(id_), "en", "news") for id_ in range(400)),
        *((id_, make_table_text(id_), "en", None) for id_ in range(400, 500)),
        *[(None, make_table_text(0), None, "news")] * 2,
        # Two outliers: the first for its source, the second for its language.
        (500, make_table_text(1), "en", "news"),
        (501, make_table_text(2), "en", "tiny"),
    ]
    docs_df = with_conflicting_columns(
        summary_frame(spark, rows, COLUMNS), "kept", "row", "_group", "n_words"
    )
    filtered_df = filter_by_quality_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df) == [
        (*row, *["mine"] * 6) for row in rows[:-2]
    ]


def test_base_rule_thresholds_are_inclusive(spark):
    def make_repetitive_text(n_unique: int) -> str:
        return " ".join(["same"] * 30 + [f"w{i:03}" for i in range(n_unique)])

    texts = [
        prose(0, 50),
        prose(1, 49),
        make_repetitive_text(30),
        make_repetitive_text(29),
        None,
    ]
    rows = [(id_, text, str(id_), "s") for id_, text in enumerate(texts)]
    filtered_df = filter_by_quality_rules(summary_frame(spark, rows, COLUMNS))
    assert [row[0] for row in collect_sorted_tuples(filtered_df)] == [0, 2]
    assert "Python" not in get_physical_plan(filtered_df)


def test_sample_corpus_filtering_matches_quality_labels(spark, shop_dir):
    report_df = quality_rules.quality_rule_report(spark, shop_dir)
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(report_df)}
    for doc in read_table_rows(shop_dir, "documents"):
        assert tuple(rows_by_id[doc["doc_id"]][name] for name in COUNTS) == brute_force(
            doc["text"]
        )
    labeled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read_table_rows(shop_dir, "labels")
    ]
    is_correct = [
        row["kept"] == (label and not row["base_failed"]) for row, label in labeled_rows
    ]
    assert np.mean(is_correct) > 0.99


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            filter_by_quality_rules(summary_frame(spark, [], COLUMNS))
        )
        == []
    )
