"""Detect data drift: days on which a field's distribution deviates from its baseline.

A log format change or a broken server rarely changes the row count, and every affected row may
pass the data quality rules. It shows up instead as a shift in the distribution of methods,
statuses, referers or missing sizes. Each field is first bucketed into a few categories, so a day
aggregates to a few dozen counts regardless of traffic volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata.functions.http import STANDARD_METHODS, status_in_class
from logstrata.sources.tables import read_requests


def _field_categories() -> dict[str, Column]:
    """Return a category expression for each monitored field; unrecognized values map to null."""
    method = F.col("method")
    referer_flag = F.col("referer_present")
    status_class = F.concat(
        F.floor(F.col("status_code") / 100).cast("string"), F.lit("xx")
    )
    return {
        "method": F.when(method.isin(*STANDARD_METHODS), method),
        "status_code": F.when(status_in_class(1, 5), status_class),
        "referer_present": F.when(referer_flag.isin("Y", "N"), referer_flag),
        "size_in_kb": F.when(F.col("size_in_kb").isNull(), "missing").otherwise(
            "given"
        ),
    }


def drift_by_day(requests: DataFrame) -> DataFrame:
    """Return ``drift`` and the category with the largest share increase, per day and field.

    ``drift`` is the total variation distance from the baseline distribution over all days: the
    fraction of the day's rows that would have to change category to match the baseline.
    """
    categories = _field_categories()
    count = F.col("count")

    def total_by(*partition_cols: str) -> Column:
        return F.sum(count).over(Window.partitionBy(*partition_cols))

    share_delta = F.col("day_share") - F.col("usual_share")
    return (
        requests.where(F.col("datetime").isNotNull())
        .withColumns(
            {
                name: F.coalesce(expr, F.lit("other"))
                for name, expr in categories.items()
            }
        )
        .groupBy(F.to_date("datetime").alias("day"), *categories)
        .count()
        .unpivot(["day", "count"], list(categories), "field", "value")
        .groupBy("day", "field", "value")
        .agg(F.sum(count).alias("count"))
        .withColumn("usual_share", total_by("field", "value") / total_by("field"))
        .withColumn("day_share", count / total_by("field", "day"))
        .groupBy("day", "field")
        .agg(
            F.sum(count).alias("request_count"),
            F.sum(F.greatest(share_delta, F.lit(0.0))).alias("drift"),
            F.max(F.struct(share_delta, "value", "day_share", "usual_share")).alias(
                "top"
            ),
        )
        .select(
            "day",
            "field",
            "request_count",
            "drift",
            F.col("top.value").alias("rising_value"),
            "top.day_share",
            "top.usual_share",
        )
    )


def daily_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the distribution of methods, statuses, referers and missing sizes."""
    return drift_by_day(read_requests(spark, data_dir))


DAILY_FIELD_DRIFT_SQL = f"""
WITH classes AS (
    SELECT CAST(datetime AS DATE) AS day,
           if(method IN {STANDARD_METHODS}, method, 'other') AS method,
           if(status_code BETWEEN 100 AND 599, status_code // 100 || 'xx', 'other') AS status_code,
           if(referer_present IN ('Y', 'N'), referer_present, 'other') AS referer_present,
           if(size_in_kb IS NULL, 'missing', 'given') AS size_in_kb
    FROM cleansed_requests WHERE datetime IS NOT NULL),
shares AS (
    SELECT day, field, class, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY field, day) AS of_day,
           sum(count(*)) OVER (PARTITION BY field, class)
               / sum(count(*)) OVER (PARTITION BY field) AS usual,
           of_day - usual AS gain
    FROM (UNPIVOT classes ON COLUMNS(* EXCLUDE day) INTO NAME field VALUE class) GROUP BY 1, 2, 3)
SELECT day, field, CAST(sum(n) OVER same AS BIGINT) AS request_count,
       (sum(abs(gain)) OVER same + 1 - sum(usual) OVER same) / 2 AS drift,
       class AS rising_value, of_day AS day_share, usual AS usual_share
FROM shares WINDOW same AS (PARTITION BY day, field)
QUALIFY row_number() OVER (PARTITION BY day, field ORDER BY gain DESC, class DESC) = 1
"""
