"""Deduplicate requests.

Deduplication uses an aggregation, so any number of duplicates is reduced to one row per key and
task before the shuffle. The result is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.schemas import REQUEST_KEY


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str] = REQUEST_KEY,
    order_by: Sequence[str] = (),
    *,
    last: bool = False,
    copies: str | None = None,
) -> DataFrame:
    """Keep the first or last row per key, ordered by ``order_by`` and then all other columns.

    Null keys compare equal. ``copies`` names an optional output column for each key's row count.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    agg_func = F.max if last else F.min
    aggregations: list[Column] = [agg_func(F.struct(*sort_cols)).alias("_kept")]
    if copies:
        aggregations.append(F.count("*").alias(copies))
    deduplicated = df.groupBy(*keys).agg(*aggregations)
    columns = [name if name in keys else f"_kept.{name}" for name in df.columns]
    return deduplicated.select(*columns, *([copies] if copies else []))
