"""Exact percentiles for groups of any size.

Spark's built-in exact percentile collects a group's values in one task. Here rows are counted per
value and then ranked within narrow buckets, so only the bucket totals go to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.operators.joins import null_safe_join


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str, band: float
) -> DataFrame:
    """Add cumulative counts for :func:`percentile`, given a ``count`` per key and value.

    Null values are not counted. ``band`` is the bucket width; a bucket's distinct values should
    fit easily in one task.
    """
    weight = F.when(F.col(value_col).isNotNull(), F.col("count")).otherwise(0)
    bucketed = histogram.withColumn("_band", F.floor(F.col(value_col) / band))
    key_window = Window.partitionBy(*keys)
    bucket_totals = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_band",
            (
                F.sum("_weight").over(key_window.orderBy("_band")) - F.col("_weight")
            ).alias("_below"),
            F.sum("_weight").over(key_window).alias("_total"),
        )
    )
    running_count = F.sum(weight).over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    joined = null_safe_join(bucketed, bucket_totals, [*keys, "_band"], "inner")
    return joined.withColumn("_at_most", F.col("_below") + running_count)


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over :func:`rank_histogram` output."""
    return F.min(
        F.when(F.col("_at_most") * 100 >= F.col("_total") * percent, F.col(value_col))
    )
