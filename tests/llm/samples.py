"""Synthetic test documents and shared brute-force reference implementations."""

import itertools
import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.sources.tables import summary_frame

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ra to vi ba de fu go".split()

# Text edge cases: blanks, unusual whitespace, wide and combining characters, special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two\twords\n",
    "ÄÖÜ ΣΊΣΥΦΟΣ İi ß J\u030c e\u0301 \u0301x",
    "no\u00a0break\u2003em\x1cfile\x85next\u2028line",
    "😀 𝒳 漢字かな \x00 \x01 \ufeff ▁mark <s> <|endoftext|>it's",
]


def prose(seed: int, words: int = 120, per_line: int = 15) -> str:
    """Generate synthetic sentences with no repeated word sequences."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    ]
    lines = (
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ID."""
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return summary_frame(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names need quoting or may collide with an operator's own columns."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "_fields", "a.b")})


def lower(text: str) -> str:
    return text.translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(items: Sequence, width: int) -> set[tuple]:
    count = max(len(items) - width + 1, 1) if items else 0
    return {tuple(items[start : start + width]) for start in range(count)}


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_similarity_components(
    sets: Mapping[Hashable, set], threshold_pct: int = 80
) -> dict:
    """Find connected components by checking the Jaccard similarity of every pair of sets."""
    edges = (
        (src, dst)
        for (src, a), (dst, b) in itertools.combinations(sets.items(), 2)
        if a
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    )
    return brute_force_components(sets, edges)
