"""Mergeable quantile sketches stored as rows, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in buckets of geometrically growing width. Sketches merge by adding counts,
so they support partial aggregation and give the same quantiles regardless of partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Added to every value so that zero has a bucket. Values up to a billion then need 2,800 buckets.
_SHIFT = 0.001
_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count values per key and ``bucket``. Values must be non-negative; nulls are ignored."""
    bucket = F.ceil(F.log(F.col(value_col) + _SHIFT) / math.log(_GROWTH)).alias(
        "bucket"
    )
    return df.where(F.col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches, such as those from finer groups or earlier crawls, into one per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the ``count`` of values and a column for each named quantile, per key."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = 2 * F.pow(F.lit(_GROWTH), "bucket") / (_GROWTH + 1) - _SHIFT
    estimates = (
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
