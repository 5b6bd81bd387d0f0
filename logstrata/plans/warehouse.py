"""Incrementally load requests into a star schema for SQL reporting.

Surrogate keys are hashes of the dimension values, so fact rows get their keys without a dimension
join. Rare hash collisions are resolved by rehashing, and only the rehashed keys need a lookup.
"""

import itertools
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logstrata import plain_sql as sql
from logstrata.operators.dedup import deduplicate_by_key
from logstrata.operators.joins import null_safe_join, upsert_rows, drop_existing_keys
from logstrata.plans.late import iter_all_batches
from logstrata.plans.quality import QualityError
from logstrata.plans.steps import step
from logstrata.sources.scratch import materialize, materialized, output_folder, release
from logstrata.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

FACT_TABLE = "fact_request"
# Maps each dimension name to its source column in the requests.
DIMENSIONS = {"client": "client_ip", "page": "request", "agent": "user_agent"}
_FACT_COLUMNS = [
    "batch_no",
    "row_id",
    "datetime",
    "method",
    "status_code",
    "size_in_kb",
]
_VALUE_COLUMNS = "dimension string, value string, key long, first_batch long"
_KEY = ["dimension", "key"]


def key_of(value: Column, attempt: int = 0) -> Column:
    """Hash a nullable value into a candidate surrogate key, salted with the attempt number."""
    return F.xxhash64(F.lit(attempt), value.isNull(), value)


class Warehouse:
    """A fact table partitioned by batch and its three dimensions, stored under one folder.

    Dimension values are written before the facts that reference them, and each table tracks its
    committed batches. A load can therefore be interrupted at any point, or rerun, without losing
    or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.values = VersionedTable(spark, f"{folder}/dimensions", F.col("dimension"))
        self.requests = VersionedTable(
            spark, f"{folder}/facts", F.col("batch_no").cast("string")
        )

    def load(self, batch_df: DataFrame, batch_no: int) -> None:
        """Add new dimension values and one fact per ``row_id``. Load batches in ascending order."""
        if batch_no not in (loaded_batches := self.values.facts.get("batches", [])):
            with step(f"add the new values of batch {batch_no}"):
                self._add_values(batch_df, batch_no, [*loaded_batches, batch_no])
        if batch_no not in (loaded_batches := self.requests.facts.get("batches", [])):
            with step(f"append the facts of batch {batch_no}"):
                self._add_facts(batch_df, batch_no, [*loaded_batches, batch_no])

    def publish(self) -> dict[str, int]:
        """Register the fact and dimension tables in the catalog and return their row counts."""
        self.requests.publish_as(FACT_TABLE)
        for name, column in DIMENSIONS.items():
            aliases = {
                "value": column,
                "key": f"{name}_key",
                "first_batch": f"{name}_first_batch",
            }
            self.values.publish_as(f"dim_{name}", aliases, [name])
        tables = [FACT_TABLE, *(f"dim_{name}" for name in DIMENSIONS)]
        counts = {table: self.spark.table(table).count() for table in tables}
        log.info("row counts: %s", counts)
        return counts

    def joined(self) -> DataFrame:
        """Join the facts to all three dimensions. Adaptive query execution handles skewed keys."""
        df = self.requests.read()
        columns = list(_FACT_COLUMNS)
        for name, column in DIMENSIONS.items():
            aliases = (f"{name}_key", column, f"{name}_first_batch")
            dim_df = (
                self.values.read([name])
                .select("key", "value", "first_batch")
                .toDF(*aliases)
            )
            df = df.join(dim_df, aliases[0])
            columns = [*columns, *aliases]
        return df.select(columns)

    def _add_values(
        self, batch_df: DataFrame, batch_no: int, batches: list[int]
    ) -> None:
        stored_df = self.values.read(schema=StructType.fromDDL(_VALUE_COLUMNS))
        incoming_df = _unpivot_dimensions(
            batch_df.select(*DIMENSIONS.values()), "value"
        )
        new_df = materialize(
            drop_existing_keys(incoming_df, stored_df, incoming_df.columns).withColumns(
                {
                    "key": key_of(F.col("value")),
                    "first_batch": F.lit(batch_no).cast("long"),
                }
            )
        )
        key_window = Window.partitionBy(_KEY).orderBy(
            F.col("first_batch") == batch_no, "value"
        )
        for attempt in itertools.count(1):
            candidates_df = stored_df.join(new_df, _KEY, "left_semi").unionByName(
                new_df
            )
            collisions_df = candidates_df.withColumn(
                "place", F.row_number().over(key_window)
            ).where("place > 1")
            if collisions_df.isEmpty():
                break
            rehashed_df = collisions_df.drop("place").withColumn(
                "key", key_of(F.col("value"), attempt)
            )
            previous_df = new_df
            new_df = materialize(upsert_rows(new_df, rehashed_df, incoming_df.columns))
            release(previous_df)
        any_rehashed = attempt > 1 or self.values.facts.get("any_moved", False)
        self.values.append(new_df, batches=batches, any_moved=any_rehashed)
        release(new_df)

    def _add_facts(
        self, batch_df: DataFrame, batch_no: int, batches: list[int]
    ) -> None:
        values_df = self.values.read()
        is_rehashed = F.lit(self.values.facts["any_moved"]) & (
            F.col("key") != key_of(F.col("value"))
        )
        facts_df = batch_df.withColumn("batch_no", F.lit(batch_no).cast("long"))
        with materialized(values_df.where(is_rehashed)) as rehashed_df:
            for name, column in DIMENSIONS.items():
                lookup_df = rehashed_df.where(F.col("dimension") == name).select(
                    "value", "key"
                )
                facts_df = null_safe_join(
                    facts_df, lookup_df.toDF(column, f"{name}_key"), [column], "left"
                )
                key = F.coalesce(f"{name}_key", key_of(F.col(column)))
                facts_df = facts_df.withColumn(f"{name}_key", key)
            key_columns = [f"{name}_key" for name in DIMENSIONS]
            facts_df = deduplicate_by_key(
                facts_df.select(*_FACT_COLUMNS, *key_columns), ["row_id"]
            )
            staged = self.requests.draft(facts_df)
        foreign_keys_df = _unpivot_dimensions(
            staged.rows.select(key_columns), "key"
        ).join(values_df, _KEY, "left")
        match_counts_df = foreign_keys_df.groupBy(_KEY).agg(
            F.count("first_batch").alias("rows")
        )
        if violation := match_counts_df.where(F.col("rows") != 1).first():
            raise QualityError(f"a key lacks exactly one dimension row: {violation}")
        self.requests.commit(staged, batches=batches)


def _unpivot_dimensions(df: DataFrame, value_column: str) -> DataFrame:
    """Unpivot one column per dimension into distinct (dimension, value) rows."""
    return (
        df.toDF(*DIMENSIONS)
        .unpivot([], list(DIMENSIONS), "dimension", value_column)
        .distinct()
    )


def load_request_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every batch into a fact table with client, page and agent dimensions."""
    folder = output_folder(spark, out_dir, "warehouse")
    for batch_no, batch_df in iter_all_batches(spark, data_dir):
        Warehouse(spark, folder).load(batch_df, batch_no)
    warehouse = Warehouse(spark, folder)
    with step("publish the tables"):
        warehouse.publish()
    return warehouse.joined()


FACTS_WITH_THEIR_VALUES_SQL = f"""
SELECT batch_no, row_id, datetime, method, status_code, size_in_kb,
       client_ip, min(batch_no) OVER (PARTITION BY client_ip) AS client_first_batch,
       request, min(batch_no) OVER (PARTITION BY request) AS page_first_batch,
       user_agent, min(batch_no) OVER (PARTITION BY user_agent) AS agent_first_batch
FROM (SELECT DISTINCT * FROM {sql.ALL_DELIVERIES})
"""
