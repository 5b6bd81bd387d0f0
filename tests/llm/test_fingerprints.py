"""Test Lempel-Ziv phrase fingerprints. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from logstrata.llm.fingerprints import likeness, phrases, with_fingerprint
from logstrata.sources.tables import summary_frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import collect_dicts, collect_sorted_tuples


def test_each_phrase_extends_an_earlier_one_by_a_character():
    assert phrases("abababaabaa") == {"a", "b", "ab", "aba", "abaa"}
    assert phrases("aa") == {"a"} and phrases("") == set()


def test_fingerprints_estimate_jaccard_similarity_of_phrase_sets(spark):
    text = prose(0, 600)
    candidates = [
        text,
        text[:3000],
        text[:1000],
        replace_random_words(text, 5, 0),
        prose(1, 600),
        text.upper(),
        "",
    ]
    pairs = summary_frame(
        spark, [(text, candidate) for candidate in candidates], "a string, b string"
    )
    fingerprinted = with_fingerprint(with_fingerprint(pairs, "a", "one"), "b", "other")
    estimates = dict(
        collect_sorted_tuples(
            fingerprinted.select("b", likeness(F.col("one"), F.col("other")))
        )
    )
    for candidate in candidates:
        jaccard = len(phrases(text) & phrases(candidate)) / len(
            phrases(text) | phrases(candidate)
        )
        std_error = (jaccard * (1 - jaccard) / 128) ** 0.5
        assert estimates[candidate] == pytest.approx(jaccard, abs=3.5 * std_error)
    assert collect_sorted_tuples(
        fingerprinted.select(likeness(F.col("one"), F.lit(None).cast("binary")))
    )[0] == (None,)


def test_only_identical_texts_share_a_fingerprint(spark):
    long_text = prose(0, 100_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + prose(1, 30_000)]
    docs = make_documents_with_ids(
        spark, [(id_, text) for id_ in (1, 1, None) for text in texts]
    )
    rows = collect_dicts(
        with_fingerprint(with_conflicting_columns(docs, "fingerprint"))
    )
    assert len(rows) == 3 * len(texts) and {
        len(row["fingerprint"]) for row in rows
    } == {256}
    distinct = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert len(distinct) == len({row["fingerprint"] for row in rows}) == len(texts) - 1


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(with_fingerprint(make_documents(spark, []))) == []
