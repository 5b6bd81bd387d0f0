"""Order reports: the conversion funnel and last-touch attribution to external referers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions import times
from logstrata.functions.urls import is_outside_link
from logstrata.operators.asof import asof_join_backward
from logstrata.operators.joins import salt
from logstrata.operators.sessions import (
    SESSION_GAP,
    activity_spans,
    client_events,
    number_sessions,
    time_bucket,
)
from logstrata.sources.scratch import materialize
from logstrata.sources.tables import read_requests
from logstrata.website import SHOP, Website

_PRODUCT, _CART, _CHECKOUT, _ORDER = range(4)


def _funnel_step(site: Website) -> Column:
    request = F.col("request")
    step = (
        F.when(request.startswith(site.product_prefix), _PRODUCT)
        .when(request == site.cart, _CART)
        .when(request == site.checkout, _CHECKOUT)
        .when(request == site.order, _ORDER)
    )
    return F.when(F.col("status_code") == 200, step)


def funnel_by_day(requests: DataFrame, site: Website = SHOP) -> DataFrame:
    """Count sessions by start date, and those reaching product, cart, checkout and order in turn.

    Avoids sorting or collecting a session's events. A session converts if its first cart event
    after its first product view precedes its last checkout before its last order. One aggregation
    therefore finds the first and last funnel steps, and a second, over cart and checkout events
    only, finds the two intermediate steps.
    """
    step, position = F.col("step"), F.col("place")
    is_middle_step = step.isin(_CART, _CHECKOUT)
    events = client_events(requests).withColumns(
        {
            "step": _funnel_step(site),
            "place": F.struct("second", "row_id"),
            "salt": salt("row_id"),
        }
    )
    spans = activity_spans(
        events,
        SESSION_GAP,
        F.min(F.when(step == _PRODUCT, position)).alias("product"),
        F.max(F.when(step == _ORDER, position)).alias("order"),
        F.collect_set(F.when(is_middle_step, F.col("salt"))).alias("salts"),
    )
    session_window = Window.partitionBy("client_ip", "session_no")
    funnel_bounds = number_sessions(spans, SESSION_GAP).withColumns(
        {
            "product": F.min("product").over(session_window),
            "order": F.max("order").over(session_window),
        }
    )
    middle_steps = events.where(is_middle_step).select(
        "client_ip", time_bucket(SESSION_GAP), "salt", step, position
    )

    first_cart = F.min(
        F.when((step == _CART) & (position > F.col("product")), position)
    )
    checkout_position = F.when(step == _CHECKOUT, position)
    step_conditions = {
        "reached_product": F.count("product") > 0,
        "reached_cart": first_cart.isNotNull(),
        "reached_checkout": first_cart < F.max(checkout_position),
        "reached_order": first_cart
        < F.max(F.when(position < F.col("order"), checkout_position)),
    }
    return (
        funnel_bounds.withColumn("salt", F.explode_outer("salts"))
        .join(middle_steps, ["client_ip", "slot", "salt"], "left")
        .groupBy("client_ip", "session_no")
        .agg(
            F.to_date(times.from_epoch_seconds(F.min("first_second"))).alias("day"),
            *(condition.alias(name) for name, condition in step_conditions.items()),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("sessions"),
            *(F.count_if(name).alias(name) for name in step_conditions),
        )
    )


def attribute_orders(
    requests: DataFrame, lookback_days: int = 7, site: Website = SHOP
) -> DataFrame:
    """Join each order to its client's latest external referral within ``lookback_days``."""
    is_order = (
        (F.col("method") == "POST")
        & (F.col("request") == site.order)
        & (F.col("status_code") == 200)
    )
    is_referral = is_outside_link(F.col("referer"), site)
    events = materialize(
        client_events(requests)
        .where(is_order | is_referral)
        .select("row_id", "client_ip", "second", "referer", is_order.alias("is_order"))
    )
    orders = events.where("is_order").select("row_id", "client_ip", "second")
    referrals = events.where(is_referral).select(
        "client_ip", "second", "row_id", "referer"
    )
    return asof_join_backward(
        orders, referrals, ["client_ip"], lookback_days * times.DAY, "row_id"
    ).select(
        "row_id",
        "client_ip",
        times.from_epoch_seconds("second").alias("ordered_at"),
        F.col("mark.referer").alias("source_referer"),
        times.from_epoch_seconds("mark.second").alias("referred_at"),
    )


def order_funnel(spark: SparkSession, data_dir: str, site: Website = SHOP) -> DataFrame:
    """Count the sessions that reach each funnel step: product, cart, checkout and order."""
    return funnel_by_day(read_requests(spark, data_dir), site=site)


def order_attribution(
    spark: SparkSession, data_dir: str, site: Website = SHOP
) -> DataFrame:
    """Attribute each order to the external link that last brought the client to the site."""
    return attribute_orders(read_requests(spark, data_dir), site=site)


ORDER_FUNNEL_SQL = f"""
WITH steps AS (
    SELECT client_ip, session_no, datetime, if(status_code = 200, request, NULL) AS page,
           row_number() OVER (ORDER BY datetime, row_id) AS n
    FROM {sql.sessions("cleansed_requests")}),
one AS (SELECT *, min(n) FILTER (starts_with(page, '/product/'))
                  OVER (PARTITION BY client_ip, session_no) AS product FROM steps),
two AS (SELECT *, min(n) FILTER (page = '/cart/add' AND n > product)
                  OVER (PARTITION BY client_ip, session_no) AS cart FROM one),
three AS (SELECT *, min(n) FILTER (page = '/checkout' AND n > cart)
                    OVER (PARTITION BY client_ip, session_no) AS checkout FROM two)
SELECT day, count(*) AS sessions, count(product) AS reached_product, count(cart) AS reached_cart,
       count(checkout) AS reached_checkout, count(ordered) AS reached_order
FROM (SELECT CAST(min(datetime) AS DATE) AS day, product, cart, checkout,
             min(n) FILTER (page = '/order/confirm' AND n > checkout) AS ordered
      FROM three GROUP BY client_ip, session_no, product, cart, checkout)
GROUP BY day
"""

ORDER_ATTRIBUTION_SQL = """
SELECT o.row_id, o.client_ip, o.datetime AS ordered_at, r.referer AS source_referer,
       r.datetime AS referred_at
FROM cleansed_requests o
LEFT JOIN (SELECT * FROM cleansed_requests
           WHERE contains(referer, '://')
             AND NOT starts_with(lower(referer) || '/', 'https://shop.example/')) r
ON r.client_ip = o.client_ip AND r.datetime BETWEEN o.datetime - INTERVAL 7 DAY AND o.datetime
WHERE o.method = 'POST' AND o.request = '/order/confirm' AND o.status_code = 200
  AND o.client_ip IS NOT NULL AND o.datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.row_id ORDER BY r.datetime DESC, r.row_id DESC) = 1
"""
