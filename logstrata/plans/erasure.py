"""Process erasure requests by deleting the clients' records from every file in the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions.text import NOT_AVAILABLE
from logstrata.operators.joins import LookupTable, salt
from logstrata.plans.growing import IncrementalLake
from logstrata.plans.lake import ACROSS_DEVICE, CLEANSED, LAYERS, PER_DEVICE, RAW, Lake
from logstrata.plans.layers import load_curated, rebuild_stale_reports
from logstrata.plans.steps import step
from logstrata.sources.layer_csv import with_internal_names
from logstrata.sources.scratch import output_folder, release
from logstrata.sources.tables import read_requests, read_table


def erase_clients(lake: Lake, erasure_requests: DataFrame) -> None:
    """Delete all records for the given ``client_ip`` values from the layers and rebuild reports.

    Null and NA addresses are ignored. Each layer is filtered from its own stored data, so retrying
    an interrupted run never restores deleted rows. A rerun with nothing to erase changes no files.
    """
    addresses = _build_address_lookup(erasure_requests)
    for layer in LAYERS:
        with step(f"erase requests from the {layer.name} layer"):
            matched_df, retained_df = _split_by_address(lake.stored(layer), addresses)
            if not matched_df.select("row_id").isEmpty():
                lake.revise(layer, retained_df)
            lake.purge(layer)
    rebuild_stale_reports(lake)
    release(addresses.frame)


def erase_from_incremental_lake(
    lake: IncrementalLake, erasure_requests: DataFrame
) -> list[str]:
    """Like :func:`erase_clients`, but rewrite only an incremental lake's affected day partitions.

    Superseded files written by earlier applications are returned rather than deleted, and erasure
    is complete only once those paths are removed. Records that arrive later are loaded as usual.
    """
    addresses = _build_address_lookup(erasure_requests)
    for table in lake.inputs:
        with step(f"erase requests from {table.folder}"):
            df = table.read()
            matched_df, _ = _split_by_address(with_internal_names(df), addresses)
            if days := table.partitions_of(matched_df):
                _, retained_df = _split_by_address(
                    with_internal_names(table.read(days)), addresses
                )
                table.replace(days, retained_df.toDF(*df.columns))
    lake.refresh()
    release(addresses.frame)
    return lake.vacuum()


def erase_client_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply erasure requests to the lake; return both reports and each layer's row count."""
    lake = Lake(spark, output_folder(spark, out_dir, "lake"))
    if not lake.table(ACROSS_DEVICE).exists:
        lake.publish(RAW, read_table(spark, data_dir, "raw_requests"), data_dir)
        lake.publish(CLEANSED, read_requests(spark, data_dir), data_dir)
        load_curated(lake)
    erase_clients(lake, read_table(spark, data_dir, "erasure_requests"))

    result = lake.stored(ACROSS_DEVICE).withColumn("layer", F.lit(ACROSS_DEVICE.name))
    for output in (PER_DEVICE, *LAYERS):
        df = lake.stored(output)
        if output in LAYERS:
            df = df.agg(F.count("*").alias("count_of_records"))
        df = df.withColumn("layer", F.lit(output.name))
        result = result.unionByName(df, allowMissingColumns=True)
    key_cols = ["layer", "day_hour", "client_ip"]
    return result.select(*key_cols, *result.drop(*key_cols).columns)


def _build_address_lookup(erasure_requests: DataFrame) -> LookupTable:
    valid_df = erasure_requests.where(F.col("client_ip") != NOT_AVAILABLE)
    return LookupTable.stored(
        valid_df.selectExpr("client_ip", "true AS erased").distinct()
    )


def _split_by_address(
    df: DataFrame, addresses: LookupTable
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``client_ip`` is in ``addresses`` and those to retain."""
    joined_df = addresses.join_to(df, ["client_ip"], salt("row_id"), "left")
    is_erased = F.col("erased")
    return joined_df.where(is_erased), joined_df.where(is_erased.isNull()).select(
        df.columns
    )


ERASE_CLIENT_REQUESTS_SQL = f"""
WITH erased AS (SELECT client_ip FROM erasure_requests WHERE client_ip <> 'NA'),
remaining AS (
    SELECT *, {sql.day_hour("datetime")} AS day_hour
    FROM cleansed_requests ANTI JOIN erased USING (client_ip))
SELECT layer, day_hour, client_ip, no_of_clients, count_of_records, no_get, no_post, no_head
FROM (SELECT 'raw' AS layer, count(*) AS count_of_records
      FROM raw_requests ANTI JOIN erased USING (client_ip)
      UNION ALL BY NAME
      SELECT unnest(['cleansed', 'curated']) AS layer, count(*) AS count_of_records FROM remaining
      UNION ALL BY NAME
      SELECT 'per_device' AS layer, day_hour, client_ip, count(*) AS count_of_records,
             {sql.METHOD_COUNTS}
      FROM remaining GROUP BY day_hour, client_ip
      UNION ALL BY NAME
      SELECT 'across_device' AS layer, day_hour, count(client_ip) AS no_of_clients,
             count(*) AS count_of_records, {sql.METHOD_COUNTS}
      FROM remaining GROUP BY day_hour)
"""
