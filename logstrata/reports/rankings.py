"""Top-N reports. Each task keeps only its local top rows, which avoids a global sort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions.sizes import size_hundredths
from logstrata.functions.urls import is_page_view
from logstrata.sources.scratch import materialize_with_metrics
from logstrata.sources.tables import read_requests
from logstrata.website import SHOP, Website


def most_viewed_pages(
    requests: DataFrame, top_n: int = 10, site: Website = SHOP
) -> DataFrame:
    """Return each day's top pages by successful GETs, breaking ties by ascending ``request``."""
    is_successful_view = (
        is_page_view(F.col("request"), site)
        & (F.col("method") == "GET")
        & F.col("status_code").isin(200, 304)
        & F.col("datetime").isNotNull()
    )
    rank_window = Window.partitionBy("day").orderBy(F.desc("views"), "request")
    return (
        requests.where(is_successful_view)
        .groupBy(F.to_date("datetime").alias("day"), "request")
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("client_ip").alias("distinct_clients"),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .select("day", "rank_no", "request", "views", "distinct_clients")
    )


def rank_clients_by_volume(requests: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top clients by data volume, with individual and cumulative shares of the total."""
    clients, totals = materialize_with_metrics(
        requests.where(F.col("client_ip").isNotNull())
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("request_count"),
            F.sum(size_hundredths()).alias("volume"),
        ),
        volume=F.sum("volume"),
    )
    total_volume = F.lit(totals["volume"]).cast("double")
    sort_order = (F.desc("volume"), "client_ip")
    # The unpartitioned window is applied after the limit, so it holds at most top_n rows.
    rank_window = Window.orderBy(*sort_order)
    return (
        clients.orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(rank_window).alias("rank_no"),
            "client_ip",
            "request_count",
            (F.col("volume") / 100).alias("total_kb"),
            F.try_divide("volume", total_volume).alias("volume_share"),
            F.try_divide(F.sum("volume").over(rank_window), total_volume).alias(
                "running_share"
            ),
        )
    )


def top_pages_per_day(
    spark: SparkSession, data_dir: str, site: Website = SHOP
) -> DataFrame:
    """List each day's ten most viewed pages."""
    return most_viewed_pages(read_requests(spark, data_dir), site=site)


def top_clients_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 clients by data volume, with their share of the total."""
    return rank_clients_by_volume(read_requests(spark, data_dir))


TOP_PAGES_PER_DAY_SQL = f"""
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, request) AS INT)
       AS rank_no, request, views, distinct_clients
FROM (SELECT CAST(datetime AS DATE) AS day, request, count(*) AS views,
             count(DISTINCT client_ip) AS distinct_clients
      FROM {sql.PAGE_VIEWS}
      WHERE method = 'GET' AND status_code IN (200, 304) AND datetime IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 10
"""

TOP_CLIENTS_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER ranking AS INT) AS rank_no, client_ip, request_count, total_kb,
       total_kb / nullif(sum(total_kb) OVER (), 0) AS volume_share,
       sum(total_kb) OVER ranking / nullif(sum(total_kb) OVER (), 0) AS running_share
FROM (SELECT client_ip, count(*) AS request_count, {sql.TOTAL_KB} AS total_kb
      FROM cleansed_requests WHERE client_ip IS NOT NULL GROUP BY client_ip)
WINDOW ranking AS (ORDER BY total_kb DESC, client_ip)
QUALIFY rank_no <= 100
"""
