"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logstrata.sources.files import Location, OwnPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_of: WeakKeyDictionary[DataFrame, OwnPath] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> Location:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="logstrata-"))
        checkpoint_dir = context.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def output_folder(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return ``folder`` if given, or a temporary directory deleted on application exit."""
    return folder or str(shared_folder(spark).new_folder(prefix, lasting=False))


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory under :func:`shared_folder` that is deleted on application exit."""
    return str(shared_folder(spark).new_folder("scratch", lasting=False))


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in a :func:`scratch_folder` and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate sizes.
    """
    spark = frame.sparkSession
    folder = shared_folder(spark).new_folder("scratch", lasting=False)
    frame.write.mode("append").parquet(str(folder))
    materialized_df = spark.read.schema(frame.schema).parquet(str(folder))
    _folder_of[materialized_df] = folder
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results. Call only after their last read."""
    for frame in frames:
        _folder_of.pop(frame).remove()


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """:func:`materialize` a DataFrame for the duration of a ``with`` block."""
    materialized_df = materialize(frame)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` a DataFrame, observing a ``rows`` count and ``metrics`` on write."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    result = materialize(
        frame.observe(observation, F.count("*").alias("rows"), *metric_cols)
    )
    return result, observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost blocks are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
