"""Tests for exact Jaccard verification within cells against pure Python. Texts are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa

from logstrata.llm import verification
from logstrata.llm.arrays import Ragged, ranges
from logstrata.llm.line_dedup import LineDedupConfig
from tests.llm.samples import replace_random_words, lower, prose, shingles


def test_verifies_template_variants_exactly_with_few_comparisons(monkeypatch):
    texts = [
        replace_random_words(prose(0, 40, 40), 1 + seed % 3, seed)
        for seed in range(160)
    ]
    row_ids = np.arange(len(texts))
    comparison_counts = []
    cell, is_probe = row_ids // 100, row_ids % 3 > 0
    batch = pa.record_batch(
        {"cell": cell, "component": row_ids, "probe": is_probe, "text": texts}
    )

    def spy_on_ranges(starts, sizes):
        comparison_counts.append(sizes.sum())
        return ranges(starts, sizes)

    monkeypatch.setattr(verification, "ranges", spy_on_ranges)
    chunks = verification._find_similar_pairs(batch, LineDedupConfig().likeness)
    actual = {(a, b) for chunk in chunks for a, b in zip(*chunk) if a != b}

    sets = [shingles(lower(text), 8) for text in texts]
    pairs = [
        (a, b)
        for a, b in product(row_ids[is_probe], row_ids)
        if a != b and cell[a] == cell[b]
    ]
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in pairs}
    assert actual == {
        (a, b) for a, b in pairs if 100 * overlaps[a, b] >= 80 * len(sets[a] | sets[b])
    }
    assert 0 < len(actual) < len(pairs)
    assert sum(comparison_counts) < sum(overlaps.values()) / 20


def test_shingles_differing_only_in_lowest_bit_are_grouped_separately():
    sets = Ragged.of_sizes(np.array([8, 9, 8, 9, 8], np.uint64), np.array([2, 2, 1]))
    order, is_group_start = verification.group_equal_shingles(sets, np.array([5, 5, 6]))
    groups = np.split(order, np.flatnonzero(is_group_start)[1:])
    assert [sorted(group) for group in groups] == [[0, 2], [1, 3], [4]]
