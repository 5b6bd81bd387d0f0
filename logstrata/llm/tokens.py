"""Tokenization with a public ``tokenizers`` vocabulary, caching the ids of each distinct word."""

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logstrata.llm.arrays import Ragged, split_words, text_slices

TOKEN_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 16_000_000
_BYTES_PER_CALL = 4_000
_SENTINEL = "\x01"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '!"#$%&)*,.:;?'

_LOWERCASE = {"type": "Lowercase"}
# Normalisers that never act across whitespace, and the split pattern that discards all whitespace.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    _LOWERCASE,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPLIT_AT_SPACES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class Encoder:
    """Tokenizer wrapper that produces the same ids, without adding special tokens.

    If the tokenizer is known to be case-insensitive, discard whitespace and never act across it,
    words are encoded individually and cached. Otherwise, each text is encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _supports_word_cache(json.loads(definition))
        self._mark_ids = self._encode_texts([_SENTINEL]).values
        self._forget()

    def encode(self, texts: pa.Array) -> Iterable[np.ndarray]:
        """Return the token ids of each text, in input order."""
        if not self.by_word:
            return self._encode_texts(texts.to_pylist())
        vocabulary, words = split_words(texts.cast(pa.large_string()))
        parts = _split_trailing_punctuation(vocabulary).dictionary_encode()
        cache_indices = self._learn(parts.dictionary)[parts.indices].reshape(2, -1)
        ids_by_part = self._ids.take(cache_indices.T.ravel())
        ids_by_word = Ragged(ids_by_part.values, ids_by_part.offsets[::2])
        return (ids_by_word.take(word_indices).values for word_indices in words)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        if self._words.nbytes > MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        words = words.take(cache_misses)
        encoded = [
            self._encode_words(words[batch_slice])
            for batch_slice in text_slices(words, _BYTES_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._ids = Ragged.stacked([self._ids, *encoded])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), self._encode_texts([])

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode sentinel-delimited words in a single call, which is much cheaper than one each.

        Falls back to one call per word if the sentinel does not delimit the ids unambiguously.
        """
        strings = words.to_pylist()
        ids = self._encode_texts([f" {_SENTINEL} ".join([*strings, ""])]).values
        is_sentinel = np.isin(ids, self._mark_ids)
        if len(self._mark_ids) != 1 or np.count_nonzero(is_sentinel) != len(strings):
            return self._encode_texts(strings)
        return Ragged(ids, np.append(0, np.flatnonzero(is_sentinel) + 1)).where(
            ~is_sentinel
        )

    def _encode_texts(self, texts: list[str]) -> Ragged:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = (encode([text])[0].ids for text in texts)
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.uint32())))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the encoder shared by a Python worker's tasks. It uses a single core by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Return all stems followed by all suffixes: ``Word,`` splits into ``word`` and ``,``.

    Only words made of Latin letters and trailing punctuation are split. Other words are returned
    unchanged, with an empty suffix.
    """
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    is_splittable = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
    stems = pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION))
    return pa.concat_arrays(
        [
            pc.if_else(is_splittable, stems, words),
            pc.if_else(is_splittable, suffixes, ""),
        ]
    )


def _supports_word_cache(definition: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            definition[section].get(steps_key, [definition[section]])
            if definition.get(section)
            else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    return (
        _LOWERCASE in normalizers
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and get_steps("pre_tokenizer", "pretokenizers")[:1] == [_SPLIT_AT_SPACES]
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )
