"""Vectorised NumPy and Arrow helpers for processing a batch of texts within a Spark task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Ragged:
    """Array of variable-length rows: row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split flat values into consecutive rows of the given lengths."""
        return cls(values, offsets_from_sizes(sizes))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow array of numeric lists; null rows become empty."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(), sizes)

    @classmethod
    def stacked(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of several ragged arrays, in order."""
        values, sizes = zip(*((array.values, array.sizes) for array in arrays))
        return cls.of_sizes(np.concatenate(values), np.concatenate(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged.of_sizes(self.values[ranges(self.offsets[indices], sizes)], sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return Ragged(self.values[mask], self.offsets - dropped_before)

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.Array:
        """Serialise each row to binary, which Spark stores and transfers much faster than lists."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``, or holding one oversized item."""
    offsets, start = offsets_from_sizes(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice a batch by byte size to limit a kernel's memory use. A text is never split."""
    return bounded_slices(byte_lengths(texts), max_bytes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_constants(count: int) -> np.ndarray:
    """Generate deterministic pseudorandom odd 64-bit integers."""
    return splitmix64(np.arange(count)) | np.uint64(1)


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    strings = texts.to_numpy(zero_copy_only=False)
    values = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return Ragged.of_sizes(
        values, np.fromiter(map(len, strings), np.int64, len(strings))
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the vocabulary and each text's indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = Ragged.of_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(tokens).to_numpy()
    )
    return encoded.dictionary, ids.where(
        ids.values != pc.index(encoded.dictionary, "").as_py()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
