"""Join helpers that handle skewed keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.sources.scratch import cached, materialize_with_metrics

SALTS = 256
BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 64
_BYTES_PER_VALUE = 16


def salt(*cols: Column | str) -> Column:
    """Return a deterministic salt below :data:`SALTS` to distribute a hot key across tasks."""
    return F.pmod(F.hash(*cols), F.lit(SALTS))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def drop_existing_keys(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``target``. Batch keys must be unique.

    The target keys are first semi-joined to the batch, so when Spark can broadcast the batch,
    the target is only scanned, never shuffled.
    """
    existing = null_safe_join(
        target.select(*keys).distinct(), batch.select(*keys), keys, "left_semi"
    )
    return null_safe_join(batch, existing, keys, "left_anti")


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``updates`` upserted: matching keys are replaced, new ones added."""
    return null_safe_join(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_expr: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a table of any size to rows whose keys may be skewed, as an inner or left join.

    Each key is split by the :func:`salt` in ``salt_expr``. Table rows are replicated only for the
    salt values that occur with their key, so rare keys add no overhead.
    """
    salted = rows.withColumn("_salt", salt_expr)
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A DataFrame with size statistics that determine whether joins broadcast it."""

    def __init__(self, df: DataFrame, row_count: int, size: int) -> None:
        self.frame = df
        self.row_count = row_count
        self.size = size

    @classmethod
    def scanned(cls, df: DataFrame) -> "LookupTable":
        """Collect size statistics by scanning a DataFrame that is cheap to recompute."""
        return cls(df, *df.agg(F.count("*"), _estimate_size_in_bytes(df)).first())

    @classmethod
    def stored(cls, df: DataFrame) -> "LookupTable":
        """Materialize a DataFrame to a scratch table, collecting statistics in the same pass."""
        materialized, metrics = materialize_with_metrics(
            df, size=_estimate_size_in_bytes(df)
        )
        return cls(materialized, metrics["rows"], metrics["size"])

    def renamed(self, *names: str) -> "LookupTable":
        """Return the table with its columns renamed by position."""
        return LookupTable(self.frame.toDF(*names), self.row_count, self.size)

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_expr: Column,
        how: str = "inner",
    ) -> DataFrame:
        """Use a broadcast join up to :data:`BROADCAST_BYTES`, otherwise :func:`salted_join`."""
        if self.size <= BROADCAST_BYTES:
            return rows.join(F.broadcast(self.frame), list(keys), how)
        return salted_join(rows, self.frame, keys, salt_expr, how)

    @contextmanager
    def arranged_by(self, *keys: str) -> Iterator[DataFrame]:
        """Yield the table broadcast or pre-partitioned, so repeated joins don't reshuffle it.

        The join keys must be evenly distributed.
        """
        if self.size <= BROADCAST_BYTES:
            yield F.broadcast(self.frame)
        else:
            with cached(
                self.frame.repartition(*keys).sortWithinPartitions(*keys)
            ) as partitioned:
                yield partitioned


def _estimate_size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate upper estimate of memory use for numbers, strings and string arrays."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "array<string>")
    ]
    string_bytes = F.octet_length(F.concat_ws(" " * _BYTES_PER_VALUE, *string_cols))
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_VALUE * len(df.columns)
    return F.coalesce(F.sum(string_bytes + fixed_bytes), F.lit(0))
