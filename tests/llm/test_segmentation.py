"""Tests for subword sampling: distribution, determinism and encode/decode round trips."""

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from logstrata.llm import segmentation
from logstrata.llm.arrays import splitmix64
from logstrata.llm.piece_lattice import Vocabulary
from logstrata.llm.segmentation import decode, decoded, encode, sample_pieces
from logstrata.llm.tokens import vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import (
    collect_dicts,
    get_physical_plan,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def model() -> str:
    return vocabulary_path(segmentation.MODEL)


@pytest.fixture(scope="module")
def vocabulary(model) -> Vocabulary:
    return Vocabulary(Path(model).read_bytes())


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


def seeds(count: int) -> np.ndarray:
    return splitmix64(np.arange(count)).view(np.int64)


def segmentations(
    processor: SentencePieceProcessor, text: str
) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (id_ := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from ((id_, *rest) for rest in segmentations(processor, text[end:]))


@pytest.mark.parametrize("alpha", [0, 0.2, 50])
def test_samples_segmentations_in_proportion_to_weight(vocabulary, library, alpha):
    scores = {
        ids: alpha * vocabulary.log_probabilities[list(ids)].sum()
        for ids in segmentations(library, "▁there▁is")
    }
    weights = {
        ids: math.exp(score - max(scores.values())) for ids, score in scores.items()
    }
    samples = encode(vocabulary, pa.array(["there is"] * 40_000), seeds(40_000), alpha)
    counts = Counter(tuple(row.tolist()) for row in samples)
    assert set(counts) <= set(weights)
    for ids, weight in weights.items():
        expected = 40_000 * weight / sum(weights.values())
        assert abs(counts[ids] - expected) <= 4.5 * math.sqrt(expected) + 1


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁ab\n"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(vocabulary, texts):
    ids = encode(vocabulary, pa.array(texts), seeds(len(texts)), 0.1)
    assert decode(vocabulary, ids.to_arrow()).to_pylist() == texts


def test_chunking_long_texts_does_not_change_samples(vocabulary, monkeypatch):
    texts = pa.array([prose(0, 500), "short", prose(1, 500)])
    unchunked = encode(vocabulary, texts, seeds(3), 0.1).to_arrow()
    monkeypatch.setattr(segmentation, "CHARACTERS_PER_LATTICE", 700)
    assert encode(vocabulary, texts, seeds(3), 0.1).to_arrow() == unchunked


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model):
    rows = [
        (1, prose(0)),
        (1, prose(0)),
        (2, prose(0)),
        (3, prose(1)),
        (None, prose(0)),
    ]

    def collect_samples(docs_df, seed=0):
        return [
            row[-1]
            for row in collect_sorted_tuples(sample_pieces(docs_df, model, seed=seed))
        ]

    baseline = collect_samples(make_documents_with_ids(spark, rows))
    assert baseline == collect_samples(
        make_documents_with_ids(spark, rows[::-1]).coalesce(1)
    )
    assert baseline[0] == baseline[1] != baseline[2] != baseline[4]
    assert (
        baseline[0] != collect_samples(make_documents_with_ids(spark, rows), seed=1)[0]
    )


def test_edge_case_and_long_texts_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "a" * 30_000, " " * 5000, prose(0, 300_000)]
    sampled_df = sample_pieces(
        with_conflicting_columns(make_documents(spark, texts), "piece_ids"), model
    )
    rows = collect_sorted_tuples(
        sampled_df.select(
            "doc_id", decoded(spark, sampled_df.piece_ids, model), "`a.b`"
        )
    )
    assert rows == [(id_, text, "mine") for id_, text in enumerate(texts)]


def test_sentencepiece_decodes_encoded_sample_corpus(spark, shop_dir, library):
    sampled_df = segmentation.sampled_segmentations(spark, shop_dir)
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(sampled_df)}
    for doc in read_table_rows(shop_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert row["lossless"] and library.decode(row["piece_ids"]) == doc["text"]
    assert get_physical_plan(sampled_df).count("apply(") == 1


def test_empty_input_returns_no_rows(spark, model):
    assert collect_dicts(sample_pieces(make_documents(spark, []), model)) == []
