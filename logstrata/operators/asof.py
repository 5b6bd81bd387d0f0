"""As-of joins: match each row to the nearest event with the same key within a time tolerance.

A range join would pair every row with every event in range, which is quadratic for a hot key.
Instead, both sides are aggregated to one row per key and second, and a window partitioned by key
and day forward-fills the latest event. A salted join then attaches the matches to the input rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.times import DAY
from logstrata.operators.joins import salt


def asof_join_backward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    salt_col: str,
) -> DataFrame:
    """Add ``mark``: the key's latest right row at or up to ``tolerance`` seconds before a left row.

    Both sides need non-null keys and an epoch ``second``. ``mark`` is a struct of ``second`` and
    the other non-key right columns, or null if there is no match. The highest values win ties.
    ``salt_col`` names a column that distinguishes left rows with the same key and second.
    """
    second = F.col("second")
    value_cols = [name for name in right.columns if name not in (*keys, "second")]
    salted = left.withColumn("_salt", salt(salt_col))
    events = right.select(
        *keys, "second", F.struct("second", *value_cols).alias("mark")
    )
    timeline = (
        events.unionByName(
            salted.select(*keys, "second", "_salt"), allowMissingColumns=True
        )
        .groupBy(*keys, "second")
        .agg(F.max("mark").alias("mark"), F.collect_set("_salt").alias("_salts"))
        .withColumn("_day", F.floor(second / DAY))
    )
    # Replicate each day's last event to every later day partition within the tolerance.
    last_day_in_range = F.floor((second + tolerance) / DAY)
    carryover = (
        events.where(last_day_in_range > F.floor(second / DAY))
        .groupBy(*keys, F.floor(second / DAY).alias("_day"))
        .agg(F.max("mark").alias("mark"), F.max("second").alias("second"))
        .withColumn("_day", F.explode(F.sequence(F.col("_day") + 1, last_day_in_range)))
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy("second")
    matches = (
        timeline.unionByName(carryover, allowMissingColumns=True)
        .withColumn("mark", F.last("mark", ignorenulls=True).over(day_window))
        .where(second - F.col("mark.second") <= tolerance)
        .select(*keys, "second", F.explode("_salts").alias("_salt"), "mark")
    )
    return salted.join(matches, [*keys, "second", "_salt"], "left").drop("_salt")


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    offset_range: tuple[int, int],
    salt_col: str,
) -> DataFrame:
    """Add ``mark_second``: the time of the key's earliest right row within ``offset_range``.

    ``offset_range`` is an inclusive range of seconds after the left row. Implemented as
    :func:`asof_join_backward` on negated timestamps.
    """
    min_offset, max_offset = offset_range
    matched = asof_join_backward(
        left.withColumn("second", -F.col("second") - min_offset),
        right.select(*keys, (-F.col("second")).alias("second")),
        keys,
        max_offset - min_offset,
        salt_col,
    )
    restored_times = {
        "second": -F.col("second") - min_offset,
        "mark_second": -F.col("mark.second"),
    }
    return matched.withColumns(restored_times).drop("mark")
