"""Batch and streaming I/O for Parquet tables, and catalog helpers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logstrata import schemas
from logstrata.session import overridden
from logstrata.sources.files import Location

# By default, a file stream skips files over a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
# A backlog is processed in micro-batches of this size, each of which checkpoints its progress.
BYTES_PER_BATCH = 2**40
# A task falls back to sorting rows by partition only if it writes more partitions than this.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`logstrata.schemas.TABLES`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw access log lines."""
    return read_table(spark, data_dir, "access_lines")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleansed requests."""
    return read_table(spark, data_dir, "cleansed_requests")


def file_stream_reader(spark: SparkSession, bytes_per_batch: int) -> DataStreamReader:
    """Return a recursive file stream reader that reads oldest first, in bounded micro-batches."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=bytes_per_batch,
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files arriving in ``input_dir``."""
    return file_stream_reader(spark, bytes_per_batch).schema(schema).parquet(input_dir)


def write_table(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite ``folder`` with Parquet, rebalancing partitioned output to avoid small files."""
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    _overwrite(output_df, folder, partition_by)


def copy_table(stored: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite ``folder`` with data already laid out by :func:`write_table`, without a shuffle."""
    with overridden(stored.sparkSession, _CONCURRENT_WRITER_CONF):
        _overwrite(stored, folder, partition_by)


def _overwrite(rows: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by))


def attach_table(
    spark: SparkSession, name: str, folder: str, schema: StructType, *partition_by: str
) -> None:
    """Create or replace an external table over any existing Parquet files in ``folder``."""
    location = Location(spark, folder)
    location.make_folder()
    if table_type := _get_table_type(spark, name):
        spark.sql(f"DROP {table_type} IDENTIFIER(?)", [name])
    partitioning = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    columns = schema.toNullable().toDDL()
    statement = f"CREATE TABLE IDENTIFIER(?) ({columns}) USING parquet {partitioning} LOCATION ?"
    spark.sql(statement, [name, location.absolute])
    if partition_by:
        spark.catalog.recoverPartitions(name)


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a catalog view, replacing any table or view with the same name."""
    if _get_table_type(spark, name) == "TABLE":
        spark.sql("DROP TABLE IDENTIFIER(?)", [name])
    quoted = ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS {query}")


def qualified_name(spark: SparkSession, database: str | None, table: str) -> str:
    """Qualify a table name with ``database``, if given, creating the database when missing."""
    if not database:
        return table
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    return f"{database}.{table}"


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"


def summary_frame(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame of job statistics without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
