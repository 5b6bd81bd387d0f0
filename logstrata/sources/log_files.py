"""Read and write access logs as plain or compressed text files."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata.functions.times import from_epoch_seconds
from logstrata.session import overridden
from logstrata.sources.files import Location
from logstrata.sources.tables import BYTES_PER_BATCH, file_stream_reader

# Compressed files are not splittable, so each is read by a single task.
LINES_PER_COMPRESSED_FILE = 250_000
# Decompresses to about as many lines as Spark assigns to a task for uncompressed files.
COMPRESSED_BYTES_PER_TASK = 16 * 2**20

_COMPRESSED = (".gz", ".gzip", ".bz2", ".deflate", ".lz4", ".snappy", ".zst", ".zstd")
_FEWEST_TASKS = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a log file, or a directory recursively, into one ``value`` row per line."""
    return spark.read.option("recursiveFileLookup", True).text(path)


@contextmanager
def tasks_sized_for(lines: DataFrame, path: str) -> Iterator[None]:
    """Temporarily raise the input partition count for ``lines`` if any file is compressed.

    Spark assigns files to tasks by compressed size, so a task would otherwise get too many lines
    to sort without spilling.
    """
    spark, settings = lines.sparkSession, {}
    if any(file.endswith(_COMPRESSED) for file in lines.inputFiles()):
        current = int(
            spark.conf.get(_FEWEST_TASKS, None) or spark.sparkContext.defaultParallelism
        )
        required = math.ceil(
            Location(spark, path).total_bytes() / COMPRESSED_BYTES_PER_TASK
        )
        settings[_FEWEST_TASKS] = str(max(current, required))
    with overridden(spark, settings):
        yield


def stream_lines(
    spark: SparkSession, inbox: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream lines from files arriving in ``inbox``, in the same format as :func:`read_lines`."""
    return file_stream_reader(spark, bytes_per_batch).text(inbox)


def to_access_lines(lines: DataFrame) -> DataFrame:
    """Convert lines from a batch or streaming file source to the ``access_lines`` schema.

    ``server`` is the file's parent directory name and ``arrived_at`` is its modification time.
    ``line_id`` is derived from the file and line position, so identical lines get different IDs.
    """
    path = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    return lines.select(
        _add_position_in_split(F.xxhash64(path, "_metadata.file_block_start")).alias(
            "line_id"
        ),
        F.regexp_extract(path, "([^/]*)/[^/]*$", 1).alias("server"),
        from_epoch_seconds(F.unix_seconds(modified_at)).alias("arrived_at"),
        "value",
    )


def _add_position_in_split(split_id: Column) -> Column:
    """Return the file split's ID plus the line's position within that split.

    Spark has no row index for text files and doesn't support row counters in streams. Instead,
    only the split IDs, not the lines, are passed through a Python UDF in read order.
    """

    def add_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_split, offset = None, 0
        for batch in batches:
            split_ids = batch.to_numpy()
            indices = np.arange(len(batch))
            starts = np.maximum.accumulate(
                indices * (split_ids != np.roll(split_ids, 1))
            )
            positions = (
                indices
                - starts
                + offset * ((starts == 0) & (split_ids[0] == last_split))
            )
            last_split = split_ids[-1]
            offset = positions[-1] + 1
            yield pa.array(split_ids + positions)

    return F.arrow_udf(add_positions, "long").asNondeterministic()(split_id)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with :func:`read_lines` and add ``line_no``, the zero-based index in each file.

    Lines are numbered within each file split, then offset by the line count of preceding splits.
    """
    split_key = ["file", "split_start"]
    lines = read_lines(spark, path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    running_total = F.sum("count").over(
        Window.partitionBy("file").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(split_key)
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    index_in_split = (
        F.row_number().over(Window.partitionBy(split_key).orderBy("read_order")) - 1
    )
    return lines.join(offsets, split_key).select(
        (F.col("before") + index_in_split).alias("line_no"), "value"
    )


def append_lines(
    lines: DataFrame,
    folder: str,
    compression: str = "none",
    lines_per_file: int | None = None,
) -> None:
    """Append the ``value`` column to a directory of text files.

    Compressed files are capped at ``lines_per_file``, by default :data:`LINES_PER_COMPRESSED_FILE`.
    """
    writer = lines.select("value").write.mode("append")
    if compression != "none":
        writer = writer.option(
            "maxRecordsPerFile", lines_per_file or LINES_PER_COMPRESSED_FILE
        )
    writer.text(folder, compression=compression)
