"""Traffic source reports: external referer hosts, broken links and site search terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions import urls
from logstrata.functions.http import status_in_class
from logstrata.functions.text import NOT_AVAILABLE
from logstrata.operators.joins import salt, salted_join
from logstrata.operators.parsing import parse_lines, with_column_evaluated_once
from logstrata.schemas import REQUEST_KEY_WITH_URL
from logstrata.sources.scratch import materialize
from logstrata.sources.tables import read_access_lines, read_requests
from logstrata.website import SHOP, Website


def traffic_by_external_host(requests: DataFrame, site: Website = SHOP) -> DataFrame:
    """Return request, image request and distinct client counts and the top URL per external host.

    Grouping sets count each host's rows by client and by request in a single scan. A second
    aggregation then reduces both sets of counts to one row per host.
    """
    referer = F.col("referer")
    request = F.col("request")
    row_count = F.col("rows")
    site_host = site.host.lower().removeprefix("www.")
    external_referrals = requests.where(
        referer.contains("://") & ~urls.is_on_site(referer, site)
    )
    counts = (
        with_column_evaluated_once(external_referrals, "host", urls.host(referer))
        .where(~F.col("host").isin("", site_host))
        .groupingSets(
            [["host", "client_ip"], ["host", "request"]], "host", "client_ip", "request"
        )
        .agg(F.count("*").alias("rows"), F.grouping("request").alias("by_client"))
    )
    most_frequent = F.min(F.when(request.isNotNull(), F.struct(-row_count, request)))
    return counts.groupBy("host").agg(
        F.sum(row_count * F.col("by_client")).alias("request_count"),
        F.sum(
            F.when(request.startswith(site.image_prefix), row_count).otherwise(0)
        ).alias("image_requests"),
        F.count("client_ip").alias("distinct_clients"),
        most_frequent["request"].alias("top_request"),
    )


def find_broken_links(requests: DataFrame, site: Website = SHOP) -> DataFrame:
    """Summarize the 404 and 410 responses per link, with the time its target last returned 2xx."""
    referer = F.col("referer")
    requests_with_url = requests.where(F.col("request").isNotNull())
    links = materialize(
        requests_with_url.where(
            F.col("status_code").isin(404, 410) & (referer != NOT_AVAILABLE)
        )
        .groupBy("referer", "request")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("client_ip").alias("distinct_clients"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        )
        .withColumn("is_internal", urls.is_on_site(referer, site))
    )
    successes_by_url = requests_with_url.where(status_in_class(2)).groupBy("request")
    last_success = successes_by_url.agg(F.max("datetime").alias("last_ok"))
    joined = salted_join(links, last_success, ["request"], salt("referer"), "left")
    return joined.select(*links.columns, "last_ok")


def count_search_terms(lines: DataFrame, site: Website = SHOP) -> DataFrame:
    """Count searches and distinct clients per term, after lowercasing and normalizing spaces.

    Reads the log lines because the layers strip the punctuation needed to parse a query string.
    Redelivered lines are deduplicated, and terms that can't be decoded are skipped.
    """
    searches = (
        parse_lines(
            lines.where(F.col("value").contains(site.search_prefix)),
            REQUEST_KEY_WITH_URL,
        )
        .where(F.col("request").startswith(site.search_prefix))
        .select(*REQUEST_KEY_WITH_URL)
        .distinct()
        .withColumn(
            "encoded", urls.query_parameter(F.col("request"), site.search_parameter)
        )
    )
    term = F.regexp_replace(
        F.trim(F.lower(urls.decode_form_value(F.col("encoded")))), " +", " "
    )
    return (
        with_column_evaluated_once(searches, "term", term)
        .where(F.col("term") != "")
        .groupBy("term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("client_ip").alias("distinct_clients"),
        )
    )


def referer_hosts(
    spark: SparkSession, data_dir: str, site: Website = SHOP
) -> DataFrame:
    """Count the requests referred by each external host, and how many are image hotlinks."""
    return traffic_by_external_host(read_requests(spark, data_dir), site=site)


def broken_links(spark: SparkSession, data_dir: str, site: Website = SHOP) -> DataFrame:
    """List the links that lead to missing pages, and whether their target ever returned 2xx."""
    return find_broken_links(read_requests(spark, data_dir), site=site)


def search_terms(spark: SparkSession, data_dir: str, site: Website = SHOP) -> DataFrame:
    """Count site searches by search term."""
    return count_search_terms(read_access_lines(spark, data_dir), site=site)


REFERER_HOSTS_SQL = r"""
SELECT host, count(*) AS request_count,
       count(*) FILTER (starts_with(request, '/image/')) AS image_requests,
       count(DISTINCT client_ip) AS distinct_clients,
       first(request ORDER BY same DESC, request) AS top_request
FROM (SELECT *, regexp_replace(lower(regexp_extract(referer, '^[A-Za-z]+://([^/?#:]*)', 1)),
                               '^www\.', '') AS host,
             count(request) OVER (PARTITION BY host, request) AS same
      FROM cleansed_requests)
WHERE host NOT IN ('', 'shop.example') GROUP BY host
"""

BROKEN_LINKS_SQL = """
SELECT referer, request, count(*) AS hits, count(DISTINCT client_ip) AS distinct_clients,
       min(datetime) AS first_seen, max(datetime) AS last_seen,
       starts_with(referer, 'https://shop.example/') AS is_internal,
       (SELECT max(datetime) FROM cleansed_requests ok
        WHERE ok.request = link.request AND ok.status_code BETWEEN 200 AND 299) AS last_ok
FROM cleansed_requests link
WHERE status_code IN (404, 410) AND request IS NOT NULL AND referer <> 'NA'
GROUP BY referer, request
"""
