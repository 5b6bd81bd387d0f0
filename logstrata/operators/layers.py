"""Raw, cleansed and curated layer transformations. Chained, they form one plan with one shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.operators.cleaning import (
    clean_fields,
    flag_referers,
    parse_times,
    tidy_texts,
)
from logstrata.operators.dedup import deduplicate_by_key
from logstrata.operators.parsing import LINE_FIELDS, parse_lines
from logstrata.schemas import CLEANSED_REQUESTS, REQUEST_KEY


def as_raw_rows(requests: DataFrame, first_id: int = 0) -> DataFrame:
    """Prepend a unique, non-consecutive ``row_id``, and cast it and ``size_in_kb`` to strings."""
    row_id = (F.monotonically_increasing_id() + first_id).cast("string")
    with_ids = requests.select(row_id.alias("row_id"), "*")
    return with_ids.withColumn("size_in_kb", F.col("size_in_kb").cast("string"))


def to_raw(lines: DataFrame, keys: Sequence[str] = REQUEST_KEY) -> DataFrame:
    """Parse log lines, deduplicate them by key and clean their fields.

    Malformed lines share an empty key, so they collapse into a single empty row.
    """
    parsed = parse_lines(lines).select(*LINE_FIELDS)
    return as_raw_rows(clean_fields(deduplicate_by_key(parsed, keys)))


def to_cleansed(raw: DataFrame) -> DataFrame:
    """Normalise raw strings, parse timestamps and flag referers. No rows are dropped."""
    return flag_referers(parse_times(tidy_texts(raw)))


def cast_cleansed_columns(cleansed: DataFrame) -> DataFrame:
    """Cast the cleansed columns to the types the reports expect; invalid numbers become null."""
    typed_cols = (
        F.col(c.name).try_cast(c.dataType).alias(c.name) for c in CLEANSED_REQUESTS
    )
    return cleansed.select(*typed_cols)


def to_curated(cleansed: DataFrame) -> DataFrame:
    """Cast the cleansed columns and drop the referer."""
    return cast_cleansed_columns(cleansed).drop("referer")
