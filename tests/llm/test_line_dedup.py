"""Test fuzzy line deduplication against an all-pairs comparison. All texts are synthetic."""

import random

from logstrata.llm.line_dedup import dedup_lines, drop_duplicate_lines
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
from tests.support import collect_sorted_tuples


def brute_force(texts: list[str | None]) -> list[tuple]:
    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    shingle_sets = {
        (id_, line_no): shingles(lower(line), 8) if words(line) else set()
        for id_, lines in enumerate(lines_by_doc)
        for line_no, line in enumerate(lines)
    }
    representatives = brute_force_similarity_components(shingle_sets)
    retained_by_doc = [
        [
            line
            for line_no, line in enumerate(lines)
            if representatives[id_, line_no] == (id_, line_no)
        ]
        for id_, lines in enumerate(lines_by_doc)
    ]
    return [
        (
            id_,
            "\n".join(retained) if lines else None,
            len(lines),
            len(lines) - len(retained),
        )
        for id_, (lines, retained) in enumerate(zip(lines_by_doc, retained_by_doc))
    ]


def test_keeps_first_line_of_each_component(spark):
    rng = random.Random(0)
    footer = prose(0, 30, 30)
    long_line = prose(1, 20_000, 20_000)
    lines = [
        *[footer, footer.upper(), "", "  ", "ok", "OK", "ok."] * 8,
        *(replace_random_words(footer, 1 + seed % 3, seed) for seed in range(90)),
        *prose(2, 2000).split("\n"),
        *(long_line, f"{long_line} and an end", long_line[:60_000]),
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)),
    ]
    assert collect_sorted_tuples(
        dedup_lines(make_documents(spark, texts))
    ) == brute_force(texts)


def test_drops_duplicate_rows_prefers_non_null_ids_and_preserves_columns(
    spark, tiny_tasks
):
    a, b, c, d = (prose(seed, 15) for seed in range(4))
    rows = [(2, f"{a}\n{a}\n{b}")] * 2 + [
        (None, f"{a}\n{c}"),
        (2, d),
        (3, f"{b}!\n"),
        (4, None),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows),
        "n_chars",
        "key",
        "_lines",
        "_kept",
        "line_no",
    )
    deduplicated = drop_duplicate_lines(docs)
    assert deduplicated.columns == docs.columns
    assert set(collect_sorted_tuples(deduplicated)) == {
        (id_, text, len(text), *["mine"] * 6)
        for id_, text in ((2, f"{a}\n{b}"), (2, d), (None, c))
    }
    assert deduplicated.count() == 3


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(dedup_lines(make_documents(spark, []))) == []
