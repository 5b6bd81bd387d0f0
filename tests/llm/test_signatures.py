"""Tests for shingles and MinHash signatures against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logstrata.llm.arrays import Ragged, splitmix64, odd_constants
from logstrata.llm.signatures import (
    character_shingles,
    minhash,
    superminhash,
    word_shingles,
)
from tests.llm.samples import lower, shingles, words


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\0", max_size=25), max_size=5), st.integers(1, 8))
def test_hashing_shingles_preserves_intersection_sizes(texts, width):
    for hash_shingles, tokenize in ((word_shingles, words), (character_shingles, list)):
        hashed_sets = [
            set(row)
            for row in hash_shingles(pa.array(texts, pa.string()), width).distinct()
        ]
        raw_sets = [shingles(tokenize(lower(text)), width) for text in texts]
        overlaps = [
            [len(a & b) for a in sets for b in sets] for sets in (hashed_sets, raw_sets)
        ]
        assert overlaps[0] == overlaps[1]


def reference_superminhash(elements: np.ndarray, length: int) -> list[int]:
    """Compute a SuperMinHash signature one element at a time, without early termination."""
    signature = [2**64 - 1] * length
    for element in elements:
        order = list(range(length))
        for rank, hash_value in enumerate(
            splitmix64(element + odd_constants(length)).tolist()
        ):
            swap_index = rank + ((hash_value >> 32) * (length - rank) >> 32)
            order[rank], order[swap_index] = order[swap_index], order[rank]
            signature[order[rank]] = min(
                signature[order[rank]], rank << 32 | hash_value % 2**32
            )
    return signature


def test_superminhash_early_termination_matches_reference():
    sizes = np.array([0, 1, 2, 30, 0, 400])
    sets = Ragged.of_sizes(splitmix64(np.arange(sizes.sum())), sizes)
    assert superminhash(sets, 40).tolist() == [
        reference_superminhash(row, 40) for row in sets
    ]


def test_in_place_minhash_returns_minimum_per_hash_function():
    sizes = np.array([0, 1, 2, 30, 0, 400, 0])
    sets = Ragged.of_sizes(splitmix64(np.arange(sizes.sum())), sizes)
    for row, signature in zip(sets, minhash(sets, 40).tolist(), strict=True):
        assert signature == [
            min(
                ((value >> 32) * factor % 2**32 for value in row.tolist()),
                default=2**32 - 1,
            )
            for factor in odd_constants(40).tolist()
        ]


def test_jaccard_estimates_are_unbiased_and_superminhash_has_lower_variance():
    unions = splitmix64(np.arange(2000 * 50)).reshape(2000, 50)
    left, right = (
        Ragged.of_sizes(subset.ravel(), np.full(2000, 45))
        for subset in (unions[:, 5:], unions[:, :-5])
    )
    minhash_jaccard, superminhash_jaccard = (
        (hash_fn(left, 160) == hash_fn(right, 160)).mean(axis=1)
        for hash_fn in (minhash, superminhash)
    )
    assert [minhash_jaccard.mean(), superminhash_jaccard.mean()] == pytest.approx(
        [0.8, 0.8], abs=0.003
    )
    assert minhash_jaccard.var() == pytest.approx(0.8 * 0.2 / 160, rel=0.15)
    assert superminhash_jaccard.var() < 0.65 * minhash_jaccard.var()
