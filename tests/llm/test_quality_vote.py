"""Tests for the k-NN quality classifier, using synthetic high- and low-quality text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from logstrata.llm import quality_vote
from logstrata.llm.quality_vote import (
    drop_low_quality,
    fit_quality_model,
    quality_scores,
)
from logstrata.sources.tables import summary_frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import collect_dicts, read_table_rows, collect_sorted_tuples


def junk(seed: int) -> str:
    words = prose(seed).split()
    return " ".join(
        [f"{word.upper()}!!" for word in words] if seed % 2 else sorted(words[:4] * 30)
    )


TEXTS = [*map(prose, range(100)), *map(junk, range(100, 200))]
LABELS = [(id_, int(id_ < 100)) for id_ in range(200)]


def labels(spark, rows=LABELS):
    return summary_frame(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def vote(spark):
    return fit_quality_model(make_documents(spark, TEXTS), labels(spark))


def test_predicts_held_out_labels(spark, busy_shop_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(quality_scores(spark, busy_shop_dir))
    }
    assert len(rows_by_id) == len(read_table_rows(busy_shop_dir, "documents"))
    for id_, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(id_).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out = [
        r
        for r in read_table_rows(busy_shop_dir, "labels")
        if rows_by_id[r["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        doc_ids = (row["doc_id"] for row in held_out if row["quality"] == label)
        is_correct = [rows_by_id[id_]["predicted"] == label for id_ in doc_ids]
        assert np.mean(is_correct) >= min_recall


def test_blockwise_scores_match_brute_force_knn(vote):
    mixed_texts = [
        f"{prose(seed, seed)} {junk(seed)[: 2000 - 6 * seed]}" for seed in range(1, 300)
    ]
    expected = []
    for vector in vote.place(pa.array(mixed_texts)).astype(float):
        cosines = sorted(
            zip(vote.examples.astype(float) @ vector, vote.labels), reverse=True
        )
        neighbours = [
            (c**8, label)
            for c, label in cosines
            if c >= cosines[vote.neighbours - 1][0]
        ]
        expected.append(
            sum(w * label for w, label in neighbours) / sum(w for w, _ in neighbours)
        )
    assert vote.scores(pa.array(mixed_texts)).tolist() == pytest.approx(expected)
    assert 0 in expected and 1 in expected and any(0 < score < 1 for score in expected)


def test_scores_are_independent_of_batching(vote):
    texts = [*EDGE_CASE_TEXTS[1:], "a b a b a", "b a b a b", *TEXTS[95:105]]
    assert vote.scores(pa.array(texts)).tolist() == [
        vote.scores(pa.array([t]))[0] for t in texts
    ]


def test_scores_long_texts_without_truncation(vote):
    texts = [prose(0, 50_000), prose(0, 500) + f" {junk(1)}" * 400]
    assert vote.scores(pa.array(texts)).round().tolist() == [1, 0]


def test_training_caps_sample_size_and_ignores_duplicate_or_invalid_labels(spark):
    dirty_labels_df = labels(spark, [*LABELS * 2, (None, 1), (3, None), (999, 0)])
    assert (
        len(fit_quality_model(make_documents(spark, TEXTS), dirty_labels_df).labels)
        == 200
    )
    assert (
        len(
            fit_quality_model(
                make_documents(spark, TEXTS), dirty_labels_df, most_examples=40
            ).labels
        )
        == 40
    )


def test_training_excludes_held_out_labels(spark):
    held_out = [(id_, 0) for id_, _ in LABELS if zlib.crc32(str(id_).encode()) % 4 == 2]
    assert (
        drop_low_quality(make_documents(spark, TEXTS), labels(spark, held_out)).count()
        == 200
    )


def test_preserves_high_quality_rows_and_drops_null_or_blank_texts(spark):
    extra_rows = [(0, TEXTS[0]), (None, prose(300)), (301, None), (302, " ")]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, [*enumerate(TEXTS), *extra_rows]),
        "score",
        "quality",
        "label",
    )
    filtered_rows = collect_sorted_tuples(drop_low_quality(docs_df, labels(spark)))
    assert [row[0] for row in filtered_rows] == [0, *range(100), None]
    assert {row[2:] for row in filtered_rows} == {("mine",) * 5}


def test_empty_input_returns_no_rows(spark, vote):
    empty_df = make_documents(spark, [])
    assert drop_low_quality(empty_df, labels(spark)).count() == 0
    assert empty_df.select(quality_vote.quality_score(spark, vote)).count() == 0
