"""Text shingling with 64-bit hashes, and MinHash signatures for estimating Jaccard similarity."""

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logstrata.llm.arrays import (
    Ragged,
    code_points,
    hash_strings,
    splitmix64,
    odd_constants,
    ranges,
    split_words,
)

_HALF = np.uint64(32)
_LOW_HALF = np.uint64(2**32 - 1)


def word_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each ASCII-lowercased n-gram of ``width`` words. Shorter texts yield one shingle."""
    vocabulary, words = split_words(pc.ascii_lower(texts))
    return _windows(
        Ragged(hash_strings(vocabulary)[words.values], words.offsets), width
    )


def character_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each ASCII-lowercased n-gram of ``width`` characters. Shorter texts yield one shingle."""
    characters = code_points(pc.ascii_lower(texts))
    return _windows(Ragged(characters.values + np.uint64(1), characters.offsets), width)


def _windows(items: Ragged, width: int) -> Ragged:
    """Hash all sliding windows by merging pairs of shorter windows. Short rows are zero-padded."""
    sizes = items.sizes
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    hashes = items.values
    if padding.any():
        hashes = np.insert(hashes, np.repeat(items.offsets[1:], padding), 0)
    current_width = 1
    multipliers = odd_constants(width)
    while current_width < width:
        step = min(current_width, width - current_width)
        merged = hashes[:-step] * multipliers[current_width]
        merged += hashes[step:]
        hashes = merged
        current_width = current_width + step
    row_ends = np.cumsum(sizes + padding)[sizes > 0][:-1]
    is_within_row = np.ones(len(hashes), bool)
    is_within_row[ranges(row_ends - width + 1, np.full(len(row_ends), width - 1))] = (
        False
    )
    return Ragged.of_sizes(
        splitmix64(hashes[is_within_row]), np.maximum(sizes + padding - width + 1, 0)
    )


def minhash(sets: Ragged, length: int) -> np.ndarray:
    """Compute MinHash signatures with ``length`` independent hashes. Empty sets get all one bits."""
    nonempty_rows = np.flatnonzero(sets.sizes)
    starts = sets.offsets[nonempty_rows]
    permuted = (sets.values >> _HALF).astype(np.uint32)
    minima = np.empty((length, len(nonempty_rows)), np.uint32)
    for slot, step in zip(minima, _factor_steps(length)):
        permuted *= step
        np.minimum.reduceat(permuted, starts, out=slot)
    signatures = np.full((len(sets), length), 2**32 - 1, np.uint32)
    signatures[nonempty_rows] = minima.T
    return signatures


@cache
def _factor_steps(length: int) -> tuple[np.ndarray, ...]:
    """Return the ratios (mod 2**32) of consecutive odd hash multipliers, for in-place rehashing."""
    multiplier_pairs = pairwise([1, *odd_constants(length).tolist()])
    return tuple(
        np.array(curr * pow(prev, -1, 2**32) % 2**32, np.uint32)
        for prev, curr in multiplier_pairs
    )


def superminhash(sets: Ragged, length: int) -> np.ndarray:
    """Compute SuperMinHash signatures (Ertl, 2017) as fixed-point values with 32 fractional bits.

    Each element generates its own permutation of the slots, and the candidate value for its
    ``rank``-th slot is ``rank`` plus a random fraction. This keeps any one element from dominating
    the signature by chance, so variance is lower than with independent hashes. All permutations
    advance one rank at a time, and a set stops early once all its slots are filled, since a later
    rank cannot produce a smaller value.
    """
    unset = np.iinfo(np.uint64).max
    signatures = np.full((len(sets), length), unset, np.uint64)
    rank_salts = odd_constants(length)

    def sample_rank(rank: int, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's Fisher-Yates swap index and candidate value for this rank."""
        bits = splitmix64(seeds + rank_salts[rank])
        swap_offsets = ((bits >> _HALF) * np.uint64(length - rank)) >> _HALF
        return rank + swap_offsets.view(np.int64), (bits & _LOW_HALF) | np.uint64(
            rank << 32
        )

    def update_slots(
        set_indices: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Update the slot minima and return a mask of elements whose sets have unfilled slots."""
        np.minimum.at(signatures.reshape(-1), set_indices * length + slots, values)
        return (signatures.max(axis=1) == unset)[set_indices]

    # Large sets finish after the first rank, which needs no per-element permutation state.
    swap_indices, values = sample_rank(0, sets.values)
    is_active = update_slots(sets.owners, swap_indices, values)
    seeds, set_indices = sets.values[is_active], sets.owners[is_active]
    starts = np.arange(len(seeds)) * length
    permutations = np.tile(
        np.arange(length, dtype=np.min_scalar_type(length)), len(seeds)
    )
    permutations[starts + swap_indices[is_active]] = 0
    for rank in range(1, length):
        if not len(seeds):
            break
        swap_indices, values = sample_rank(rank, seeds)
        is_active = update_slots(
            set_indices, permutations[starts + swap_indices], values
        )
        permutations[starts + swap_indices] = permutations[starts + rank]
        seeds, set_indices, starts = (
            seeds[is_active],
            set_indices[is_active],
            starts[is_active],
        )
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> pa.Array:
    """Hash each LSH band of each signature to a 64-bit key, salted to keep bands distinct."""
    num_signatures, length = signatures.shape
    slot_hashes = splitmix64(signatures + odd_constants(length)).reshape(
        num_signatures, num_bands, length // num_bands
    )
    keys = slot_hashes.sum(axis=2, dtype=np.uint64).ravel().view(np.int64)
    return Ragged(keys, np.arange(num_signatures + 1) * num_bands).to_arrow()
