"""Simulate a shared cache in front of the origin servers to measure potential savings."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions import times
from logstrata.functions.sizes import size_hundredths, total_kb
from logstrata.functions.urls import section
from logstrata.sources.tables import read_requests

LIFETIMES = (times.MINUTE, times.HOUR, times.DAY)


def cache_savings(requests: DataFrame, ttls: Sequence[int] = LIFETIMES) -> DataFrame:
    """Aggregate cacheable requests, hits, and total and saved KB per TTL (seconds) and section.

    A request is a hit if its URL was last fetched from the origin less than one TTL ago. Only the
    first request in each second can be a miss, so each URL is pre-aggregated to one row per second
    before sorting, regardless of its traffic volume.
    """
    is_cacheable = (F.col("method") == "GET") & (F.col("status_code") == 200)
    gap = F.col("second") - F.lag("second").over(
        Window.partitionBy("request").orderBy("second")
    )
    per_second = (
        requests.where(is_cacheable)
        .dropna(subset=["request", "datetime"])
        .groupBy("request", times.epoch_seconds("datetime").alias("second"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(size_hundredths()).alias("volume"),
            F.min_by(size_hundredths(), "row_id").alias("first_volume"),
        )
        .select(
            section(F.col("request")).alias("section"),
            *("rows", "volume", "first_volume"),
            F.least(gap, F.lit(max(ttls))).alias("gap"),
        )
    )
    miss_by_ttl = F.map_from_arrays(
        F.lit(list(ttls)), F.array(*(f"miss_{ttl}" for ttl in ttls))
    )
    is_miss = F.col("miss").cast("int")
    return (
        _with_cache_misses(per_second, ttls)
        .select("*", F.explode(miss_by_ttl).alias("lifetime_s", "miss"))
        .groupBy("lifetime_s", "section")
        .agg(
            F.sum("rows").alias("request_count"),
            F.sum(F.col("rows") - is_miss).alias("hit_count"),
            total_kb("volume").alias("total_kb"),
            total_kb(F.col("volume") - is_miss * F.col("first_volume")).alias(
                "saved_kb"
            ),
        )
    )


def _with_cache_misses(per_second: DataFrame, ttls: Sequence[int]) -> DataFrame:
    """Add a boolean ``miss_<ttl>`` column for each TTL.

    Rows must be sorted by URL and time, with each URL's first ``gap`` set to the maximum TTL.

    Each miss depends on the previous one, which a window function can't express. Rows are streamed
    in Arrow batches instead, and the only state carried between batches is the time to expiry.
    """

    def simulate_cache(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expires_in = dict.fromkeys(ttls, 0)
        for batch in batches:
            elapsed = np.cumsum(batch["gap"].to_numpy())
            for ttl in ttls:
                next_miss_idx = np.searchsorted(elapsed, elapsed + ttl).tolist()
                miss_mask = np.zeros(len(elapsed), bool)
                idx = np.searchsorted(elapsed, expires_in[ttl])
                while idx < len(elapsed):
                    miss_mask[idx], idx = True, next_miss_idx[idx]
                expiry = np.max(elapsed[miss_mask] + ttl, initial=expires_in[ttl])
                expires_in[ttl] = expiry - elapsed[-1]
                batch = batch.append_column(f"miss_{ttl}", pa.array(miss_mask))
            yield batch

    miss_columns = {f"miss_{ttl}": F.lit(False) for ttl in ttls}
    return per_second.mapInArrow(
        simulate_cache, per_second.withColumns(miss_columns).schema
    )


def replay_cache_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a shared cache and report hits and bandwidth saved by section and TTL."""
    return cache_savings(read_requests(spark, data_dir))


REPLAY_CACHE_LIFETIMES_SQL = f"""
WITH RECURSIVE fetches AS (
    SELECT *, unnest({list(LIFETIMES)}) AS lifetime_s FROM cleansed_requests
    WHERE method = 'GET' AND status_code = 200 AND request IS NOT NULL AND datetime IS NOT NULL),
moments AS (
    SELECT lifetime_s, request, datetime, datetime + to_seconds(lifetime_s) AS expiry,
           min(row_id) AS row_id
    FROM fetches GROUP BY ALL),
steps AS MATERIALIZED (
    SELECT a.lifetime_s, a.row_id, b.row_id AS next_id FROM moments a ASOF JOIN moments b
    ON a.lifetime_s = b.lifetime_s AND a.request = b.request AND a.expiry <= b.datetime),
misses(lifetime_s, row_id, missed) AS (
    SELECT lifetime_s, arg_min(row_id, datetime), true FROM moments GROUP BY lifetime_s, request
    UNION ALL SELECT lifetime_s, next_id, true FROM misses JOIN steps USING (lifetime_s, row_id))
SELECT lifetime_s, {sql.SECTION} AS section, count(*) AS request_count,
       count(*) - count(missed) AS hit_count, {sql.TOTAL_KB} AS total_kb,
       round(coalesce(sum(size_in_kb) FILTER (missed IS NULL), 0), 2) AS saved_kb
FROM fetches LEFT JOIN misses USING (lifetime_s, row_id) GROUP BY ALL
"""
