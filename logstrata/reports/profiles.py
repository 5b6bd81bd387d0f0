"""Column profiling for the data layers: missing value counts and type inference."""

from pyspark.sql import DataFrame, SparkSession

from logstrata import plain_sql as sql
from logstrata import schemas
from logstrata.operators.hourly import with_report_columns
from logstrata.operators.profiling import count_missing, count_nulls, infer_types
from logstrata.sources.tables import read_requests, read_table


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw layer."""
    return count_missing(read_table(spark, data_dir, "raw_requests"))


def curated_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each input column of the hourly reports, including derived columns."""
    return count_nulls(with_report_columns(read_requests(spark, data_dir)))


def infer_layer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type for each column of the raw layer."""
    return infer_types(read_table(spark, data_dir, "raw_requests"))


RAW_NULL_PROFILE_SQL = "SELECT {} FROM raw_requests".format(
    ", ".join(
        f"count(*) FILTER ({name} IS NULL OR lower({sql.trim_to_null(name)}) = 'nan') AS {name}"
        for name in schemas.RAW_REQUESTS.names
    )
)

CURATED_NULL_PROFILE_SQL = """
SELECT count(*) - count(COLUMNS(*))
FROM (SELECT *, if(method = 'GET', 1, NULL) AS no_get, if(method = 'POST', 1, NULL) AS no_post,
             if(method = 'HEAD', 1, NULL) AS no_head,
             datetime AS day, datetime AS hour, datetime AS day_hour
      FROM cleansed_requests)
"""

INFER_LAYER_TYPES_SQL = " UNION ALL ".join(
    rf"""
    SELECT '{name}' AS column_name, count(v) AS value_count,
           count(*) FILTER (NOT regexp_full_match(v, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'))
               AS non_number_count,
           CASE WHEN non_number_count > 0 OR value_count = 0 THEN 'string'
                WHEN NOT bool_and(regexp_full_match(v, '[+-]?\d+')) THEN 'double'
                WHEN count(try_cast(v AS INT)) = value_count THEN 'int'
                WHEN count(try_cast(v AS BIGINT)) = value_count THEN 'bigint'
                ELSE 'double' END AS inferred_type
    FROM (SELECT {name} AS v FROM raw_requests)"""
    for name in schemas.RAW_REQUESTS.names
)
