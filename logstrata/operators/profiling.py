"""Column profiling. Each profile takes a single pass and shuffles one row per task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions.text import matches_whole, starts_with_visible_char

# Ordered from narrowest to widest.
_TYPES = ("int", "bigint", "double", "string")
_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?(?:[eE]{_INTEGER_PATTERN})?"


def missing_counts(df: DataFrame) -> list[Column]:
    """Return aggregates that count null or NaN values per column, including NaN strings."""

    def is_missing(value: Column) -> Column:
        text = value.cast("string")
        # Checking the first character rules out most values far more cheaply than the regex.
        may_be_nan = (
            text.startswith("N")
            | text.startswith("n")
            | ~starts_with_visible_char(text)
        )
        return value.isNull() | (may_be_nan & matches_whole(text, r"(?i)\s*+nan\s*+"))

    return [F.count_if(is_missing(F.col(name))).alias(name) for name in df.columns]


def count_missing(df: DataFrame) -> DataFrame:
    """Return a single row with the count of null or NaN values in each column."""
    return df.agg(*missing_counts(df))


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.agg(
        *(F.count_if(F.col(name).isNull()).alias(name) for name in df.columns)
    )


def _narrowest_type_index(text: Column) -> Column:
    """Return the ``_TYPES`` index of the narrowest type that fits, or null for null input."""
    as_long = text.try_cast("bigint")
    type_index = (
        F.when(as_long.between(-(2**31), 2**31 - 1), 0)
        .when(as_long.isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(matches_whole(text, _INTEGER_PATTERN), type_index)
        .when(matches_whole(text, _NUMBER_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Return one row per string column with its narrowest type and non-numeric value count."""
    string_index = _TYPES.index("string")

    def profile_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.count_if(F.col(name) == string_index).alias("non_number_count"),
            F.lit(list(_TYPES))[F.coalesce(F.max(name), F.lit(string_index))].alias(
                "inferred_type"
            ),
        )

    type_indices = df.select(
        *(_narrowest_type_index(F.col(name)).alias(name) for name in df.columns)
    )
    profiles = type_indices.agg(
        F.array(*map(profile_column, df.columns)).alias("profiles")
    )
    return profiles.select(F.inline("profiles"))
