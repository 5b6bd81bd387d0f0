"""Test near-duplicate grouping against an all-pairs comparison. All texts are synthetic."""

import pytest
from pyspark.sql import DataFrame

from logstrata.llm import near_dedup, verification
from logstrata.llm.crowds import split_oversized_groups, prune_candidates
from logstrata.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from logstrata.llm.verification import Circles, verify_candidates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    brute_force_similarity_components,
    make_documents,
    replace_random_words,
    lower,
    prose,
    shingles,
    with_conflicting_columns,
    make_documents_with_ids,
    words,
)
from tests.support import read_table_rows, collect_sorted_tuples


def brute_force(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingle_sets = {
        id_: shingles(words(lower(text or "")), width) for id_, text in texts.items()
    }
    components = brute_force_similarity_components(shingle_sets)
    return sorted(
        (id_, len(shingle_sets[id_]), root, id_ == root)
        for id_, root in components.items()
    )


def make_numbered_words(start: int, stop: int, prefix: str) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1)
    passage = prose(2, 60)
    long_text = prose(3, 60_000)
    return [
        *EDGE_CASE_TEXTS * 2,
        *[base, base.upper(), base.replace(" ", " \t")] * 10,
        # Two large groups: one straddles the similarity threshold, the other only shares a passage.
        *(replace_random_words(base, 1 + seed % 4, seed) for seed in range(120)),
        *(f"{passage} {prose(100 + seed, 3 + seed % 25)}" for seed in range(100)),
        # A transitive chain whose first and last texts share no shingles.
        *(
            make_numbered_words(start, start + 100, "link")
            for start in range(0, 200, 8)
        ),
        # Jaccard similarity of exactly 80%, and just below it.
        *(make_numbered_words(0, 84, "at"), make_numbered_words(0, 104, "at")),
        *(make_numbered_words(0, 84, "below"), make_numbered_words(0, 105, "below")),
        # Long texts that differ at the start, or only after a common prefix.
        *(
            long_text,
            f"Other start. {long_text}",
            long_text[: len(long_text) // 2] + prose(4, 30_000),
        ),
    ]


def test_groups_match_brute_force(spark, texts):
    groups = group_near_duplicates(make_documents(spark, texts))
    assert collect_sorted_tuples(groups) == brute_force(dict(enumerate(texts)), 5)


def test_oversized_groups_match_brute_force(spark, texts, tiny_tasks):
    groups = group_near_duplicates(make_documents(spark, texts))
    assert collect_sorted_tuples(groups) == brute_force(dict(enumerate(texts)), 5)


def test_sample_corpus_groups_match_brute_force(spark, shop_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(shop_dir, "documents")
    }
    assert collect_sorted_tuples(
        near_dedup.near_duplicate_groups(spark, shop_dir)
    ) == brute_force(texts, 4)


def make_candidate_group(spark, texts: list[str]) -> tuple[Circles, DataFrame]:
    docs = make_documents(spark, texts).toDF("id", "text")
    members = docs.selectExpr(
        "0L circle", "id", "100 size", "id component", "true probe"
    )
    return Circles.of(members), docs


def test_prunes_candidates_with_too_many_unique_shingles(spark, tiny_tasks):
    passage = prose(0, 60)
    base_words = prose(1, 104).split()
    shared_passage_texts = [f"{passage} {prose(seed, 20)}" for seed in range(2, 30)]
    # Replacing three words changes 15 of 100 shingles, too many for equal-length texts to match.
    template = " ".join(
        "{0}" if i % 30 == 29 else word for i, word in enumerate(base_words)
    )
    noisy_texts = [template.format(number) for number in range(9)]
    candidates, docs = make_candidate_group(
        spark, [passage, f"{passage} more", *shared_passage_texts, *noisy_texts]
    )
    remaining = prune_candidates(candidates, docs, NearDedupConfig().likeness)
    assert candidates.crowding() and not remaining.crowding()
    assert collect_sorted_tuples(remaining.members.select("id")) == [(0,), (1,)]


def test_random_blocking_links_most_loosely_similar_texts_without_replication(
    spark, monkeypatch
):
    monkeypatch.setattr(verification, "CROWDED_BLOCKS", 2)
    candidates, docs = make_candidate_group(
        spark, [replace_random_words(prose(0, 150), 1 + n % 2, n) for n in range(2000)]
    )
    blocks = split_oversized_groups(candidates, seed=0)
    assert blocks.members.count() == 2000 and blocks.layout.row_count == 0
    assert verify_candidates(blocks, docs, NearDedupConfig().likeness).count() > 1950


def test_keeps_one_full_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, replace_random_words(a, 1, 0)),
        (6, b),
        (6, c),
        (None, d),
        (8, None),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "key", "_key", "kept", "id", "size"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert {row[:2] for row in collect_sorted_tuples(deduplicated)} == {
        (5, a),
        (6, b),
        (6, c),
        (None, d),
        (8, None),
    }
    assert [set(row[2:]) for row in collect_sorted_tuples(deduplicated)] == [
        {"mine"}
    ] * 5


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_tuples(group_near_duplicates(make_documents(spark, []))) == []
