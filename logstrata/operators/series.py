"""Time series over integer time steps, such as epoch seconds or sequential hour numbers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logstrata.functions import times

_TICKS_PER_CHUNK = 4096


def fill_gaps(counts: DataFrame, time_col: str) -> DataFrame:
    """Add a zero-filled row for each missing time step between the first and the last.

    Time steps are generated in chunks, so an outlier date centuries away can't create a huge array.
    """
    measures = [name for name in counts.columns if name != time_col]
    chunk_end = F.least(F.col("chunk") + (_TICKS_PER_CHUNK - 1), F.col("last"))
    zeros = (
        counts.agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .withColumn(
            "chunk", F.explode(F.sequence("first", "last", F.lit(_TICKS_PER_CHUNK)))
        )
        .select(F.explode(F.sequence("chunk", chunk_end)).alias(time_col))
        .withColumns({name: F.lit(0) for name in measures})
    )
    totals = (F.sum(name).alias(name) for name in measures)
    return counts.unionByName(zeros).groupBy(time_col).agg(*totals)


def hourly_series(requests: DataFrame) -> DataFrame:
    """Return ``request_count`` for every ``hour_no`` from the first request to the last."""
    timestamped = requests.where(F.col("datetime").isNotNull())
    by_hour = timestamped.groupBy(times.hour_number("datetime").alias("hour_no"))
    return fill_gaps(by_hour.agg(F.count("*").alias("request_count")), "hour_no")


def with_trailing_window(
    series: DataFrame,
    time_col: str,
    lookback: int,
    build_measures: Callable[[WindowSpec], dict[str, Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add window measures that look back at most ``lookback`` time steps.

    Expects one row per key and time step. The series is partitioned into chunks, each overlapping
    the end of the previous one. This bounds the window partition size, however long or dense a
    key's series is.
    """
    chunk_size = max(_TICKS_PER_CHUNK, lookback)
    row_chunk, last_chunk = (
        F.floor((F.col(time_col) + offset) / chunk_size) for offset in (0, lookback)
    )
    return (
        series.withColumn("_chunk", F.explode(F.sequence(row_chunk, last_chunk)))
        .withColumns(
            build_measures(Window.partitionBy(*keys, "_chunk").orderBy(time_col))
        )
        .where(F.col("_chunk") == row_chunk)
        .drop("_chunk")
    )
