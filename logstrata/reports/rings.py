"""Detection of coordinated clients: scanners or scrapers distributed across IP addresses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata.functions.text import NOT_AVAILABLE
from logstrata.operators.graphs import connected_components
from logstrata.operators.similarity import find_similar_sets
from logstrata.sources.tables import read_requests


def find_scanner_rings(requests: DataFrame, max_clients: int = 5) -> DataFrame:
    """Find connected components of clients that probed the same rare paths (404, no referer).

    A path is rare if two to ``max_clients`` clients probed it. One extra client is enough to rule
    a path out, so each task emits at most ``max_clients + 1`` clients per path, which limits skew
    from popular paths.
    """
    is_probe = (F.col("status_code") == 404) & (F.col("referer") == NOT_AVAILABLE)
    path_window = Window.partitionBy("request").orderBy("client_ip")
    edges = (
        requests.where(is_probe)
        .select("request", "client_ip")
        .dropna()
        .distinct()
        .withColumn("place", F.row_number().over(path_window))
        .where(F.col("place") <= max_clients + 1)
        .groupBy("request")
        .agg(
            F.collect_list("client_ip").alias("clients"),
            F.min("client_ip").alias("source"),
        )
        .where(F.size("clients") <= max_clients)
        .select("source", F.explode("clients").alias("target"))
        .where(F.col("source") != F.col("target"))
    )
    return connected_components(edges).toDF("client_ip", "ring_id", "ring_size")


def find_similar_clients(
    requests: DataFrame, min_similarity: float = 0.8, min_urls: int = 10
) -> DataFrame:
    """Match each client with at least ``min_urls`` distinct URLs to one with a similar URL set."""
    client_urls = requests.select("client_ip", "request").dropna().toDF("owner", "item")
    return find_similar_sets(client_urls, min_similarity, min_urls).toDF(
        "client_ip", "twin_ip", "similarity"
    )


def scanner_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses that probe the same rare missing paths, to detect distributed scans."""
    return find_scanner_rings(read_requests(spark, data_dir))


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that fetch nearly the same set of URLs as another."""
    return find_similar_clients(read_requests(spark, data_dir))


SCANNER_RINGS_SQL = """
WITH RECURSIVE rare AS (
    SELECT request, client_ip FROM cleansed_requests
    WHERE status_code = 404 AND referer = 'NA' AND client_ip IS NOT NULL AND request IS NOT NULL
    GROUP BY request, client_ip QUALIFY count(*) OVER (PARTITION BY request) BETWEEN 2 AND 5),
links AS (
    SELECT DISTINCT a.client_ip AS one, b.client_ip AS other
    FROM rare a JOIN rare b USING (request)),
reach(client_ip, member) AS (
    SELECT * FROM links UNION SELECT client_ip, other FROM reach JOIN links ON one = member)
SELECT client_ip, min(member) AS ring_id, count(*) AS ring_size FROM reach GROUP BY client_ip
"""
