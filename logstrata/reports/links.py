"""Navigation reports: link graph analysis and products frequently viewed together."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions import urls
from logstrata.operators.graphs import compute_pagerank, compute_shortest_paths
from logstrata.operators.itemsets import find_frequent_itemsets
from logstrata.operators.sessions import client_events
from logstrata.sources.tables import read_requests
from logstrata.website import SHOP, Website


def build_link_graph(requests: DataFrame, site: Website = SHOP) -> DataFrame:
    """Build the edge list of internal links, with each link's click count as ``weight``."""
    referer = F.col("referer")
    request = F.col("request")
    is_internal_click = urls.is_on_site(referer, site) & urls.is_page_view(
        request, site
    )
    return (
        requests.where(is_internal_click & (F.col("status_code") == 200))
        .select(
            urls.referring_page(referer, site).alias("source"), request.alias("target")
        )
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def rank_pages(requests: DataFrame, site: Website = SHOP) -> DataFrame:
    """Compute each page's PageRank over 20 iterations, weighting links by click count."""
    return compute_pagerank(build_link_graph(requests, site)).toDF("page", "score")


def compute_click_depth(requests: DataFrame, site: Website = SHOP) -> DataFrame:
    """Compute each page's depth and predecessor on the shortest path from the home page."""
    shortest_paths = compute_shortest_paths(build_link_graph(requests, site), site.home)
    return shortest_paths.toDF("page", "depth", "via_page")


def products_viewed_together(
    requests: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 500,
    site: Website = SHOP,
) -> DataFrame:
    """Find frequent product pairs and triples, using one basket per client and day."""
    product_pattern = f"^{re.escape(site.product_prefix)}([0-9]++)/"
    views = (
        client_events(requests)
        .where((F.col("status_code") == 200) & F.col("request").rlike(product_pattern))
        .withColumn("day", F.to_date("datetime"))
        .withColumn("item", F.regexp_extract("request", product_pattern, 1))
    )
    return find_frequent_itemsets(
        views, ["client_ip", "day"], min_baskets, support_divisor
    ).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
        "support",
    )


def page_rank(spark: SparkSession, data_dir: str, site: Website = SHOP) -> DataFrame:
    """Rank the site's pages by PageRank over the links that visitors followed."""
    return rank_pages(read_requests(spark, data_dir), site=site)


def click_depth(spark: SparkSession, data_dir: str, site: Website = SHOP) -> DataFrame:
    """Report each page's click depth from the home page, and which pages are unreachable."""
    return compute_click_depth(read_requests(spark, data_dir), site=site)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, site: Website = SHOP
) -> DataFrame:
    """Find the pairs and triples of product pages that clients often view on the same day."""
    return products_viewed_together(read_requests(spark, data_dir), site=site)


_LINKS_SQL = f"""
    SELECT {sql.strip_punctuation("referer[21:]")} AS source, request AS target
    FROM {sql.PAGE_VIEWS}
    WHERE status_code = 200 AND starts_with(referer, 'https://shop.example/') AND source <> target
"""

_RANK_ITERATIONS_SQL = ",".join(f"""
scores{i + 1} AS MATERIALIZED (
    SELECT pages.*, 0.15 / n + 0.85 * (coalesce(received, 0)
           + (SELECT coalesce(sum(score), 0) FROM scores{i} WHERE outgoing = 0) / n) AS score
    FROM pages LEFT JOIN (SELECT target, sum(score / outgoing) AS received
                          FROM links JOIN scores{i} ON source = page GROUP BY target)
    ON target = page)""" for i in range(20))

PAGE_RANK_SQL = f"""
WITH links AS MATERIALIZED ({_LINKS_SQL}),
pages AS MATERIALIZED (
    SELECT page, count(source) AS outgoing, count(*) OVER () AS n
    FROM (SELECT source AS page FROM links UNION SELECT target FROM links)
    LEFT JOIN links ON source = page GROUP BY page),
scores0 AS MATERIALIZED (SELECT *, 1 / n AS score FROM pages), {_RANK_ITERATIONS_SQL}
SELECT page, score FROM scores20
"""

CLICK_DEPTH_SQL = f"""
WITH RECURSIVE links AS (SELECT DISTINCT * FROM ({_LINKS_SQL})),
levels(depth, pages, seen) AS (
    SELECT 0, ['/'], ['/']
    UNION ALL
    SELECT depth + 1, list(DISTINCT target), any_value(seen) || list(DISTINCT target)
    FROM (SELECT depth, seen, unnest(pages) AS source FROM levels) JOIN links USING (source)
    WHERE NOT list_contains(seen, target) GROUP BY depth),
depths AS (SELECT unnest(pages) AS page, depth FROM levels)
SELECT page, depth, (SELECT min(source) FROM links JOIN depths nearer ON nearer.page = source
                     WHERE target = ends.page AND nearer.depth = depths.depth - 1) AS via_page
FROM (SELECT source AS page FROM links UNION SELECT target FROM links UNION SELECT '/') ends
LEFT JOIN depths USING (page)
"""

FREQUENT_PRODUCT_SETS_SQL = """
WITH items AS (
    SELECT DISTINCT client_ip, CAST(datetime AS DATE) AS day,
           regexp_extract(request, '^/product/([0-9]+)/', 1) AS item
    FROM cleansed_requests
    WHERE status_code = 200 AND client_ip IS NOT NULL AND datetime IS NOT NULL AND item <> ''),
pairs AS (
    SELECT client_ip, day, a.item || ',' || b.item AS products, b.item AS highest
    FROM items a JOIN items b USING (client_ip, day) WHERE a.item < b.item),
total AS (SELECT count(DISTINCT (client_ip, day)) AS n FROM items)
SELECT products, set_size, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM (SELECT products, 2 AS set_size FROM pairs
      UNION ALL
      SELECT products || ',' || item, 3
      FROM pairs JOIN items USING (client_ip, day) WHERE highest < item)
GROUP BY products, set_size HAVING count(*) >= 3 AND count(*) * 500 >= (SELECT n FROM total)
"""
