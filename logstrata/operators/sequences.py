"""Per-key ``lead`` and run-length encoding for keys too large for one task.

Sampling identifies hot keys and picks boundaries that range-partition them into slices. Splitting
by rank rather than time also handles a key whose rows all fall in one second. Boundary rows are
replicated to both adjacent slices, so no pair of consecutive rows is lost. Sampling affects only
the partitioning; results are exact.
"""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logstrata.sources.scratch import materialize

# Target rows per slice. Slices grow larger if the input would need more than MOST_SLICES.
SLICE_ROWS = 100_000
SAMPLES_PER_SLICE = 8
MOST_SLICES = 8192

_ALL_BEFORE = (Window.unboundedPreceding, -1)


class KeySequences:
    """Window operations over each key's ordered rows.

    Keys must be non-null. The ``order`` columns must be numeric, non-null and free of ties.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._order = list(order)
        self._position = F.struct(*keys, *order)
        self.cuts = self._choose_cuts()

    def with_next(self, *columns: str) -> DataFrame:
        """Add ``next_<column>`` from the next row with the same key; null for the last row."""
        if not self.cuts:
            return self._rows.withColumns(self._leads(columns, self._keys))
        slice_id = F.col("_slice")
        is_boundary = self._position == F.get(self._cut_array(), slice_id - 1)
        target_slices = F.when(is_boundary, F.array(slice_id, slice_id - 1)).otherwise(
            F.array(slice_id)
        )
        return (
            self._rows.withColumn("_slice", self._cuts_up_to_row())
            .withColumn("_seen_in", F.explode(target_slices))
            .withColumns(self._leads(columns, [*self._keys, "_seen_in"]))
            .where(F.col("_seen_in") == slice_id)
            .drop("_slice")
        )

    def runs(self, column: str) -> DataFrame:
        """Return one row per run of consecutive equal, non-null ``column`` values within a key.

        Each run has a 1-based ``run_no``, a count of ``rows``, and ``start`` and ``next_start``
        values taken from the first ordering column.
        """
        order_col = self._order[0]
        partition_cols = [*self._keys, "_seen_in"] if self.cuts else self._keys
        is_run_end = F.col(f"next_{column}") != F.col(column)
        preceding = (
            Window.partitionBy(partition_cols)
            .orderBy(self._order)
            .rowsBetween(*_ALL_BEFORE)
        )
        runs = (
            self.with_next(column, order_col)
            .withColumn("run_no", F.count_if(is_run_end).over(preceding) + 1)
            .groupBy(*partition_cols, "run_no", column)
            .agg(
                F.count("*").alias("rows"),
                F.min(order_col).alias("start"),
                F.max(F.when(is_run_end, F.col(f"next_{order_col}"))).alias(
                    "next_start"
                ),
            )
        )
        return self._join_up(materialize(runs), column) if self.cuts else runs

    def _join_up(self, runs: DataFrame, column: str) -> DataFrame:
        """Renumber runs consecutively across slices and merge runs that span a boundary."""
        partition_cols = [*self._keys, "_seen_in"]
        preceding = (
            Window.partitionBy(self._keys).orderBy("_seen_in").rowsBetween(*_ALL_BEFORE)
        )
        # Only slices after a boundary within their key need an offset: at most one row per boundary.
        offsets = (
            runs.groupBy(partition_cols)
            .agg(F.count("next_start").alias("ended"))
            .select(*partition_cols, F.sum("ended").over(preceding).alias("carry"))
            .where(F.col("carry") > 0)
        )
        return (
            runs.join(F.broadcast(offsets), partition_cols, "left")
            .withColumn("run_no", F.col("run_no") + F.coalesce("carry", F.lit(0)))
            .groupBy(*self._keys, "run_no", column)
            .agg(
                F.sum("rows").alias("rows"),
                F.min("start").alias("start"),
                F.max("next_start").alias("next_start"),
            )
        )

    def _leads(
        self, columns: Sequence[str], partition_cols: list[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(partition_cols).orderBy(self._order)
        return {f"next_{name}": F.lead(name).over(window) for name in columns}

    def _choose_cuts(self) -> list[dict]:
        """Sample up to :data:`MOST_SLICES` sorted slice boundaries for the hot keys."""
        sample = (
            self._rows.select(self._position.alias("position"))
            .sample(min(1.0, SAMPLES_PER_SLICE / SLICE_ROWS), seed=0)
            .hint("rebalance")
            .orderBy(F.xxhash64("position"))
            .limit(MOST_SLICES * SAMPLES_PER_SLICE)
        )
        positions = sorted(row.position for row in sample.collect())
        by_key = groupby(positions, lambda position: position[: len(self._keys)])
        every_nth = slice(SAMPLES_PER_SLICE, None, SAMPLES_PER_SLICE)
        return [
            boundary.asDict()
            for _, group in by_key
            for boundary in list(group)[every_nth]
        ]

    def _cut_array(self) -> Column:
        """Return the boundaries as a constant array, so they are stable across task retries."""
        position_type = self._rows.select(*self._keys, *self._order).schema
        return F.from_json(F.lit(json.dumps(self.cuts)), ArrayType(position_type))

    def _cuts_up_to_row(self) -> Column:
        """Count the boundaries at or before each row using binary search."""
        boundaries = self._cut_array()
        strides = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def advance(acc: Column, stride: Column) -> Column:
            at_or_before_row = F.get(boundaries, acc + stride - 1) <= self._position
            return F.when(at_or_before_row, acc + stride).otherwise(acc)

        return F.aggregate(F.lit(strides), F.lit(0), advance)
