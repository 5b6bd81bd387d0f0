"""Column expressions for string fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"
_FIRST_VISIBLE = "!"

# Missing values are written as a dash in the logs and as NA in the layers.
DASH = "-"
NOT_AVAILABLE = "NA"


def matches_whole(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"^(?:{pattern})\z")


def starts_with_visible_char(text: Column) -> Column:
    """Check that the string is non-empty and doesn't start with a space or control character."""
    return text >= _FIRST_VISIBLE


def tidy(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace, returning null if the result is empty.

    Trimming copies the string several times, so it is skipped if both ends are visible characters.
    """
    ends_with_visible_char = (
        F.substring(text.cast("binary"), -1, 1) >= _FIRST_VISIBLE.encode()
    )
    trimmed = F.nullif(F.btrim(text, F.lit(ASCII_WHITE_SPACE)), F.lit(""))
    return F.when(
        starts_with_visible_char(text) & ends_with_visible_char, text
    ).otherwise(trimmed)


def dash_to_na(text: Column) -> Column:
    """Replace a value that is exactly a dash with ``NA``, leaving other values unchanged."""
    return F.when(text == DASH, NOT_AVAILABLE).otherwise(text)


def try_cast_digits(text: Column, integer_type: str) -> Column:
    """Cast a string of ASCII digits to ``int`` or ``bigint``; null on overflow or other input."""
    return F.when(matches_whole(text, "[0-9]++"), text.try_cast(integer_type))
