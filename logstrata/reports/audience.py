"""Audience reports: client networks, user agents, activity and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions import times
from logstrata.functions.addresses import IPV4_PATTERN
from logstrata.functions.sizes import size_hundredths, total_kb
from logstrata.operators.enrich import with_agent_family, with_ip_block
from logstrata.operators.parsing import parse_full_lines
from logstrata.operators.series import fill_gaps
from logstrata.operators.sessions import client_events
from logstrata.reports.fields import PARSE_FULL_FORMAT_SQL
from logstrata.sources.scratch import materialize, materialize_with_metrics
from logstrata.sources.tables import read_access_lines, read_requests, read_table

_DAYS_PER_WEEK = 7


def traffic_per_network(requests: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Aggregate requests, clients and volume per network, looking up each IP address only once."""
    client_totals = requests.groupBy("client_ip").agg(
        F.count("*").alias("requests"), F.sum(size_hundredths()).alias("volume")
    )
    return (
        with_ip_block(client_totals, ip_blocks)
        .groupBy("network", "network_kind", "country")
        .agg(
            F.sum("requests").alias("request_count"),
            F.count("client_ip").alias("distinct_clients"),
            total_kb("volume").alias("total_kb"),
        )
    )


def traffic_per_agent_family(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Count requests and clients per day and user agent family, with its share of daily traffic."""
    count = F.col("request_count")
    return (
        with_agent_family(
            requests.where(F.col("datetime").isNotNull()), rules, "row_id"
        )
        .groupBy(F.to_date("datetime").alias("day"), "agent_family", "is_bot")
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("client_ip").alias("distinct_clients"),
        )
        .withColumn("day_share", count / F.sum(count).over(Window.partitionBy("day")))
    )


def find_proxy_addresses(lines: DataFrame) -> DataFrame:
    """Return proxy IP addresses and the number of distinct origins behind each.

    The origin of a line is the first address in its forwarded-for field, which may list a chain.
    """
    origin_ip = F.nullif(F.trim(F.substring_index("forwarded_for", ",", 1)), F.lit(""))
    return (
        parse_full_lines(lines)
        .where(F.col("client_ip").isNotNull())
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("line_count"),
            F.count(origin_ip).alias("forwarded_lines"),
            F.count_distinct(origin_ip).alias("distinct_origins"),
        )
        .where(F.col("forwarded_lines") > 0)
    )


def active_clients_by_day(requests: DataFrame) -> DataFrame:
    """Count active, new, returning and rolling 7-day active clients for every day.

    Each active day adds a client to the 7-day count until its next active day, for at most a week.
    A client's intervals don't overlap, so they can be aggregated before being exploded into days.
    """
    day = F.col("day_no")
    client_window = Window.partitionBy("client_ip").orderBy(day)
    intervals = materialize(
        client_events(requests)
        .select("client_ip", F.unix_date(F.to_date("datetime")).alias("day_no"))
        .distinct()
        .select(
            day,
            F.lag(day).over(client_window).isNull().alias("is_new"),
            F.least(F.lead(day).over(client_window) - day, F.lit(_DAYS_PER_WEEK)).alias(
                "days"
            ),
        )
        .groupBy(day, "days")
        .agg(F.count("*").alias("clients"), F.count_if("is_new").alias("new"))
    )
    is_active_day = (F.col("days_on") == 0).cast("int")
    daily_counts = (
        intervals.withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy((day + F.col("days_on")).alias("day_no"))
        .agg(
            F.sum(F.col("clients") * is_active_day).alias("active_clients"),
            F.sum(F.col("new") * is_active_day).alias("new_clients"),
            F.sum("clients").alias("active_7d"),
        )
        .where(day <= intervals.agg(F.max(day)).scalar())
    )
    return fill_gaps(daily_counts, "day_no").select(
        F.date_from_unix_date(day).alias("day"),
        "active_clients",
        "new_clients",
        (F.col("active_clients") - F.col("new_clients")).alias("returning_clients"),
        "active_7d",
    )


def retention_by_week(requests: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping clients into cohorts by the week they were first seen."""
    events = client_events(requests).withColumn("week", times.week_start("datetime"))
    counts, metrics = materialize_with_metrics(
        events.select("client_ip", "week")
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("client_ip")))
        .groupBy("cohort_week", F.datediff("week", "cohort_week").alias("days_later"))
        .count(),
        last_week=F.max(F.date_add("cohort_week", "days_later")).cast("string"),
    )
    last_week = F.lit(metrics["last_week"]).cast("date")
    cohorts = (
        counts.groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("days_later", "count"))).alias(
                "active"
            )
        )
        .withColumn("days_left", F.datediff(last_week, "cohort_week"))
    )
    day_offsets = F.sequence(F.lit(0), "days_left", F.lit(_DAYS_PER_WEEK))
    cohort_size = F.col("active")[0]
    active_clients = F.coalesce(F.try_element_at("active", "days_later"), F.lit(0))
    return cohorts.select(
        "*", F.posexplode(day_offsets).alias("weeks_later", "days_later")
    ).select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        active_clients.alias("active_clients"),
        (active_clients / cohort_size).alias("retention"),
    )


def sample_clients(requests: DataFrame, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for a fraction of clients, sampled by hashing only the seed and client IP."""
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    unit_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), "client_ip"), 11)
        / 2**53
    )
    return requests.where(F.col("client_ip").isNotNull() & (unit_hash < share))


def traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute traffic to networks and countries by client IP address."""
    ip_blocks = read_table(spark, data_dir, "ip_blocks")
    return traffic_per_network(read_requests(spark, data_dir), ip_blocks)


def agent_family_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily traffic by browser or bot family."""
    rules = read_table(spark, data_dir, "agent_rules")
    return traffic_per_agent_family(read_requests(spark, data_dir), rules)


def clients_behind_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users behind each proxy, which the per-device report treats as a single client."""
    return find_proxy_addresses(read_access_lines(spark, data_dir))


def daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and returning clients per day, and those active in the last seven days."""
    return active_clients_by_day(read_requests(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each weekly cohort of new clients that returns in later weeks."""
    return retention_by_week(read_requests(spark, data_dir))


def client_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 10% of clients with all their requests, keeping sessions intact."""
    sample = sample_clients(read_requests(spark, data_dir))
    return sample.select(
        "row_id", "client_ip", "datetime", "method", "request", "status_code"
    )


TRAFFIC_BY_NETWORK_SQL = f"""
WITH numbers AS (
    SELECT client_ip, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS number
    FROM (SELECT DISTINCT client_ip, try_cast(string_split(client_ip, '.') AS BIGINT[]) AS o
          FROM cleansed_requests WHERE regexp_full_match(client_ip, '{IPV4_PATTERN}'))
    WHERE list_max(o) <= 255),
holders AS (
    SELECT * FROM numbers JOIN ip_blocks ON number BETWEEN first_ip AND last_ip
    QUALIFY row_number() OVER (
        PARTITION BY client_ip ORDER BY CAST(last_ip AS HUGEINT) - first_ip, block_id) = 1)
SELECT network, network_kind, country, count(*) AS request_count,
       count(DISTINCT client_ip) AS distinct_clients, {sql.TOTAL_KB} AS total_kb
FROM cleansed_requests LEFT JOIN holders USING (client_ip) GROUP BY ALL
"""

AGENT_FAMILY_SHARE_SQL = """
SELECT *, request_count / sum(request_count) OVER (PARTITION BY day) AS day_share
FROM (SELECT CAST(datetime AS DATE) AS day, coalesce(agent_family, 'Unknown') AS agent_family,
             is_bot, count(*) AS request_count, count(DISTINCT client_ip) AS distinct_clients
      FROM (SELECT * FROM cleansed_requests
            LEFT JOIN agent_rules ON contains(lower(user_agent), lower(marker))
            QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY rule_id) = 1)
      WHERE datetime IS NOT NULL GROUP BY 1, 2, 3)
"""

CLIENTS_BEHIND_PROXIES_SQL = f"""
SELECT client_ip, count(*) AS line_count, count(origin) AS forwarded_lines,
       count(DISTINCT origin) AS distinct_origins
FROM (SELECT *, nullif(trim(split_part(forwarded_for, ',', 1), ' '), '') AS origin
      FROM ({PARSE_FULL_FORMAT_SQL}))
WHERE client_ip IS NOT NULL GROUP BY client_ip HAVING forwarded_lines > 0
"""

DAILY_ACTIVE_CLIENTS_SQL = """
WITH seen AS (
    SELECT DISTINCT client_ip, CAST(datetime AS DATE) AS seen_on,
           min(seen_on) OVER (PARTITION BY client_ip) AS first_on
    FROM cleansed_requests WHERE client_ip IS NOT NULL AND datetime IS NOT NULL),
days AS (
    SELECT CAST(unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY)) AS DATE) AS day
    FROM seen)
SELECT day, count(*) FILTER (seen_on = day) AS active_clients,
       count(*) FILTER (first_on = day) AS new_clients,
       active_clients - new_clients AS returning_clients, count(DISTINCT client_ip) AS active_7d
FROM days LEFT JOIN seen ON seen_on BETWEEN day - 6 AND day GROUP BY day
"""

WEEKLY_RETENTION_SQL = """
WITH seen AS (
    SELECT DISTINCT client_ip, CAST(date_trunc('week', datetime) AS DATE) AS week,
           min(week) OVER (PARTITION BY client_ip) AS cohort_week
    FROM cleansed_requests WHERE client_ip IS NOT NULL AND datetime IS NOT NULL),
grid AS (
    SELECT cohort_week, count(DISTINCT client_ip) AS cohort_size, CAST(unnest(generate_series(
               0, ((SELECT max(week) FROM seen) - cohort_week) // 7)) AS INT) AS weeks_later
    FROM seen GROUP BY cohort_week)
SELECT grid.cohort_week, weeks_later, cohort_size, count(client_ip) AS active_clients,
       active_clients / cohort_size AS retention
FROM grid LEFT JOIN seen
ON seen.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * weeks_later
GROUP BY grid.cohort_week, weeks_later, cohort_size
"""
