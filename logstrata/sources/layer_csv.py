"""CSV files with headers, used to exchange data between layers and with other teams.

On read, strings are trimmed and empty strings become null. All other characters are preserved.
Files use the published column names, while DataFrames use the internal ones.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from logstrata.functions.text import tidy
from logstrata.schemas import PUBLISHED_NAMES
from logstrata.sources.files import Location

log = logging.getLogger(__name__)

# Multiline CSV is not splittable, so cap each file at a size that one task can handle.
ROWS_PER_FILE = 1_000_000
LARGE_FILE_BYTES = 2**30
# Uncompressed CSV is about seven times the size of Parquet, so use it only for small tables.
PLAIN_UP_TO_BYTES = 2**20
# The highest of zlib's fast compression levels.
_GZIP_LEVEL = {"zlib.compress.level": "THREE"}

_DIALECT = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def with_published_names(df: DataFrame) -> DataFrame:
    """Rename columns to the names used in published layer files and tables."""
    return df.withColumnsRenamed(PUBLISHED_NAMES)


def with_internal_names(df: DataFrame) -> DataFrame:
    """Restore internal column names, reversing :func:`with_published_names`."""
    return df.withColumnsRenamed(
        {published: name for name, published in PUBLISHED_NAMES.items()}
    )


def compression_for(table_bytes: int) -> str:
    """Choose the export codec: none for small tables, so they are easy to inspect, else gzip."""
    return "none" if table_bytes <= PLAIN_UP_TO_BYTES else "gzip"


def write_layer_csv(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write the DataFrame to CSV files in parallel, overwriting ``folder``."""
    writer = with_published_names(df).write.mode("overwrite").options(**_GZIP_LEVEL)
    writer.options(maxRecordsPerFile=ROWS_PER_FILE, **_DIALECT).csv(
        folder, compression=compression
    )


def read_layer_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | None,
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Read all CSV files in ``folder``, failing on a header or type mismatch.

    Without a ``schema``, types are inferred at the cost of an extra pass. Pass
    ``line_breaks=False`` for large external files with no embedded newlines, so that Spark can
    split them.
    """
    reader = spark.read.options(
        inferSchema=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=line_breaks,
        **_DIALECT,
    )
    if schema:
        published = [
            StructField(PUBLISHED_NAMES.get(c.name, c.name), c.dataType) for c in schema
        ]
        reader = reader.schema(StructType(published))
    df = with_internal_names(reader.csv(folder))
    if line_breaks:
        file_count = len(df.inputFiles())
        if (
            Location(spark, folder).total_bytes()
            > max(file_count, 1) * LARGE_FILE_BYTES
        ):
            log.warning(
                "each large file in %s is read by one task; see --no-line-breaks",
                folder,
            )
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    return df.withColumns({name: tidy(df[name]) for name in string_columns})
