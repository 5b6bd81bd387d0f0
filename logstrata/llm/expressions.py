"""String and array column expressions that run in time linear in the document length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``.

    Spark would otherwise re-evaluate it for every element inside a higher-order array function.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_into_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def split_into_lines(text: Column) -> Column:
    """Split text on line feeds."""
    return F.split(text, "\n")


def has_word(text: Column) -> Column:
    """Check for any character other than ASCII whitespace. A regex would decode the whole text."""
    return F.octet_length(F.ltrim(text, F.lit(string.whitespace))) > 0


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix sum or maximum of non-negative integers, starting from 0.

    Each append copies the array, so results are built in small blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        results = F.aggregate(
            values,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )
        return F.slice(results, 1, F.size(values))

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(blocks, scan(block_totals, F.lit(0)), scan))

    return let(let(numbers, split_into_blocks), scan_blocks)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
