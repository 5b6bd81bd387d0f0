"""Cluster runtime helpers for operators: code distribution, scratch tables and lookups."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.llm.arrays import text_slices
from logstrata.operators import joins
from logstrata.operators.joins import LookupTable
from logstrata.session import overridden
from logstrata.sources.scratch import shared_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so Python workers can import it without installing it."""
    package_dir = Path(__file__).parent.parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = shared_folder(spark).new_folder("library", lasting=False)
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.absolute)
    _shipped_contexts.add(spark.sparkContext)


def sliced_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel`` on slices sized by its first (text) column."""
    ship_library(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], slice_bytes)
        results = [
            kernel(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def materialize_table(df: DataFrame) -> LookupTable:
    """Write a scratch table, record its size, and clean up its shuffle files immediately.

    The table is on shared storage, so Spark never needs those files to recover from executor loss.
    """
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return LookupTable.stored(df)


def with_join_hint(table: LookupTable) -> DataFrame:
    """Return the right side of a join without key skew: broadcast if small, otherwise shuffled."""
    return (
        F.broadcast(table.frame) if table.size <= joins.BROADCAST_BYTES else table.frame
    )


def task_file_system(url: str) -> tuple[FileSystem, str]:
    """Resolve a shared storage URL to a PyArrow file system and path for use in a Python task."""
    scheme, _, rest = url.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
