"""Compact the small files left by repeated appends to a table, without changing its data."""

import logging
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata import plain_sql as sql
from logstrata.functions.sizes import size_hundredths, total_kb
from logstrata.plans.late import iter_all_batches, open_details_table
from logstrata.plans.quality import QualityError
from logstrata.plans.steps import step
from logstrata.sources.scratch import output_folder
from logstrata.sources.versioned import (
    PARTITION,
    VersionedTable,
    day_label,
    stored_partition,
)

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 64 * 2**20
# Each output file targets two to four times the small-file threshold in input bytes.
_TARGET_FACTOR = 2


def compact(
    table: VersionedTable, threshold_bytes: int = SMALL_FILE_BYTES, **metadata: object
) -> list[str]:
    """Compact small files until each partition has at most one, leaving other files untouched.

    Superseded files written by this application are deleted; the paths of the others are returned.
    Compacted files may compress to below the threshold, in which case they are compacted again.
    """
    while True:
        files = {name: table.files(name) for name in table.partitions}
        small_files = {
            name: candidates
            for name, sizes in files.items()
            if len(
                candidates := {
                    path: size for path, size in sizes.items() if size < threshold_bytes
                }
            )
            > 1
        }
        if not small_files:
            return table.vacuum()
        source_df = table.read_paths(
            [path for paths in small_files.values() for path in paths]
        )
        file_counts = {
            name: max(sum(sizes.values()) // (_TARGET_FACTOR * threshold_bytes), 1)
            for name, sizes in small_files.items()
        }
        staged = table.draft(_repartition_by_output_file(source_df, file_counts))
        if (expected := _count_rows_by_partition(source_df)) != (
            actual := _count_rows_by_partition(staged.rows)
        ):
            raise QualityError(
                f"the small files hold {expected} rows, but the merged ones {actual}"
            )
        retained_files = {
            name: sorted(files[name].keys() - small_files[name].keys())
            for name in small_files
        }
        table.commit(staged, retained_files, **metadata)
        log.info("small files merged in %d partitions", len(small_files))


def compact_curated_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each new batch to the curated table, compact it, and return daily statistics."""
    folder = output_folder(spark, out_dir, "compaction")
    table = open_details_table(spark, f"{folder}/delivered_details")

    def count_files_by_partition() -> dict[str, int]:
        return {name: len(table.files(name)) for name in table.partitions}

    for batch_no, batch_df in iter_all_batches(spark, data_dir):
        if batch_no not in (loaded_batches := table.facts.get("batches", [])):
            with step(f"append delivery {batch_no}"):
                details = batch_df.drop("referer")
                table.append(
                    details, batches=[*loaded_batches, batch_no], files_before=None
                )
    files_before = table.facts["files_before"] or count_files_by_partition()
    with step("merge the small files"):
        if stale_paths := compact(table, files_before=files_before):
            log.warning("earlier runs left these superseded paths: %s", stale_paths)
    grouped_by_day = table.read().groupBy(F.to_date("datetime").alias("day"))
    return grouped_by_day.agg(
        F.size(F.collect_set("batch_no")).cast("long").alias("deliveries"),
        F.count("*").alias("row_count"),
        F.count_distinct("client_ip").alias("distinct_clients"),
        total_kb(size_hundredths()).alias("total_kb"),
    ).withColumns(
        {
            "files_before": _map_lookup(day_label("day"), files_before),
            "files_after": _map_lookup(day_label("day"), count_files_by_partition()),
        }
    )


def _repartition_by_output_file(
    df: DataFrame, file_counts: dict[str, int]
) -> DataFrame:
    """Spread each partition evenly over its output files by hashing source file and row index."""
    partition = F.col(PARTITION)
    offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    file_index = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"),
        _map_lookup(partition, file_counts),
    )
    assigned_df = df.withColumn(PARTITION, stored_partition())
    assigned_df = assigned_df.withColumn(
        "_task", (_map_lookup(partition, offsets) + file_index).cast("int")
    )
    return assigned_df.repartitionById(sum(file_counts.values()), "_task").drop("_task")


def _map_lookup(key: Column, mapping: dict[str, int]) -> Column:
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return map_col.cast("map<string, long>")[key]


def _count_rows_by_partition(df: DataFrame) -> dict[str, int]:
    partitions = df.select(stored_partition().alias(PARTITION))
    return dict(partitions.groupBy(PARTITION).count().collect())


DAYS_AFTER_COMPACTION_SQL = f"""
SELECT CAST(datetime AS DATE) AS day, count(DISTINCT batch_no) AS deliveries, count(*) AS row_count,
       count(DISTINCT client_ip) AS distinct_clients, {sql.TOTAL_KB} AS total_kb
FROM {sql.ALL_DELIVERIES} GROUP BY day
"""
