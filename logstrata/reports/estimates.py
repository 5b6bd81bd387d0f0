"""Single-pass estimates from mergeable sketches, with shuffle size independent of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions import times
from logstrata.functions.urls import section
from logstrata.operators.hourly import label_hours
from logstrata.operators.percentiles import percentile, rank_histogram
from logstrata.operators.sessions import client_events
from logstrata.sources.scratch import output_folder
from logstrata.sources.tables import read_requests

# 2**13 registers give a standard error of about 1.2% in at most 8 KB.
_HLL_BITS = 13
# Sizes have two decimal places, so a band holds at most 100,000 distinct values.
_SIZE_BAND_KB = 1000
# Pre-merge sketches in this many buckets, so no task receives one from every input partition.
_MERGE_BUCKETS = 64


def _merge_bucket() -> Column:
    return F.spark_partition_id() % _MERGE_BUCKETS


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a string column, hashing first so empty strings aren't skipped."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _HLL_BITS
    )


def _merged_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def estimate_distinct_by_hour(requests: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct client and URL counts per hour."""
    hourly_counts = (
        requests.withColumn("lane", _merge_bucket())
        .groupBy(times.hour_number("datetime").alias("hour_no"), "lane")
        .agg(
            F.count("*").alias("records"),
            _distinct_sketch("client_ip").alias("clients"),
            _distinct_sketch("request").alias("requests"),
        )
        .groupBy("hour_no")
        .agg(
            F.sum("records").alias("count_of_records"),
            _merged_estimate("clients").alias("approx_clients"),
            _merged_estimate("requests").alias("approx_requests"),
        )
    )
    return label_hours(hourly_counts)


def build_daily_reach_sketches(requests: DataFrame) -> DataFrame:
    """Return the request count and an HLL sketch of client IPs per day and section."""
    return (
        client_events(requests)
        .withColumn("lane", _merge_bucket())
        .groupBy(
            F.to_date("datetime").alias("day"),
            section(F.col("request")).alias("section"),
            "lane",
        )
        .agg(
            F.count("*").alias("requests"),
            _distinct_sketch("client_ip").alias("clients"),
        )
        .groupBy("day", "section")
        .agg(
            F.sum("requests").alias("request_count"),
            F.hll_union_agg("clients").alias("clients"),
        )
    )


def reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up each section's requests and approximate distinct clients by day, week and overall."""
    period_starts = {
        "day": F.col("day"),
        "week": times.week_start("day"),
        "total": F.lit(None),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("section", "grain", "period_start")
        .agg(
            F.sum("request_count").alias("request_count"),
            _merged_estimate("clients").alias("approx_clients"),
        )
    )


def estimate_size_quantiles(requests: DataFrame) -> DataFrame:
    """Compute the median, 95th and 99th percentile response size per day and method.

    Sizes repeat often, so a histogram is used instead of sketches. Sketches for the busiest method
    would all merge in a single task, whereas histogram counts merge in parallel and are exact.
    """
    keys, size_col = ["day", "method"], "size_in_kb"
    histogram = (
        requests.dropna(subset=["datetime", size_col])
        .groupBy(F.to_date("datetime").alias("day"), "method", size_col)
        .count()
    )
    quantiles = (
        percentile(size_col, percent).alias(f"p{percent}_kb")
        for percent in (50, 95, 99)
    )
    ranked = rank_histogram(histogram, keys, size_col, _SIZE_BAND_KB)
    return ranked.groupBy(keys).agg(F.sum("count").alias("size_count"), *quantiles)


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Return the heavy hitters of each string column with their approximate counts.

    Every value in at least ``min_share`` of a column's non-null rows is returned, and none below
    ``min_share - error``. Counts are off by less than ``error`` times the non-null row count. A
    frequent-items sketch with k counters is off by at most 3.5 / k of its rows; k is sized for
    half the allowed error.
    """
    num_counters = F.lit(math.ceil(3.5 / (error / 2)))
    max_items = F.lit(math.ceil(1 / (min_share - error)))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        df.select(*columns)
        .unpivot([], list(columns), "field", "item")
        .where(F.col("item").isNotNull())
        .withColumn("lane", _merge_bucket())
        .groupBy("field", "lane")
        .agg(
            F.count("*").alias("total"),
            F.call_function(
                "approx_top_k_accumulate", F.col("item"), num_counters
            ).alias("sketch"),
        )
        .groupBy("field")
        .agg(F.sum("total").alias("total"), merged_sketch.alias("sketch"))
        .select("*", F.inline(top_items))
        .where(F.col("count") >= (min_share - error / 2) * F.col("total"))
        .select("field", "item", F.col("count").alias("approx_count"))
    )


def approx_hourly_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients and URLs per hour using HyperLogLog sketches."""
    return estimate_distinct_by_hour(read_requests(spark, data_dir))


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily client sketches per section and roll them up into weekly and total reach."""
    sketch_path = f"{output_folder(spark, out_dir, 'reach')}/daily_reach"
    daily_sketches = build_daily_reach_sketches(read_requests(spark, data_dir))
    daily_sketches.write.mode("overwrite").parquet(sketch_path)
    return reach_by_period(
        spark.read.schema(daily_sketches.schema).parquet(sketch_path)
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-size percentiles per day and method."""
    return estimate_size_quantiles(read_requests(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the client IPs, URLs and referers that each make up a significant share of requests."""
    return frequent_values(
        read_requests(spark, data_dir), ("client_ip", "request", "referer")
    )
