"""Generate a large, varied synthetic log from a short template to load-test the layer jobs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the leading template lines are mutated; the rest repeat exactly to exercise deduplication.
VARIED_LINES = 300
LINES_PER_TASK = 2_000_000

# Each pattern matches from the start of the line through the field to replace.
_FIRST_GET = "(?s)^(?<before>.*?)GET"
_HOUR = r"^(?<before>[^\[]*+\[[^\]:]*/[0-9]{4}:)[0-9]++(?=:)"
_LAST_OCTET = r"^(?<before> *+(?:[0-9]{1,3}\.){3})[0-9]{1,3}(?= |\z)"
_DAY = r"^(?<before>[^\[]*+\[)[0-9]{1,2}(?=/[A-Za-z]{3}/)"


def _replicate_lines(template: DataFrame, passes: int) -> DataFrame:
    """Replicate each line once per ``pass_no``, repartitioning before the passes are exploded.

    Passes are assigned round-robin to buckets, so only one row per line and bucket is shuffled.
    """
    num_lines = max(template.count(), 1)
    parallelism = template.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(num_lines * passes / LINES_PER_TASK))
    num_buckets = min(passes, math.ceil(16 * num_partitions / num_lines))
    return (
        template.withColumn("lane", F.explode(F.sequence(F.lit(1), F.lit(num_buckets))))
        .repartition(num_partitions)
        .withColumn(
            "pass_no", F.explode(F.sequence("lane", F.lit(passes), F.lit(num_buckets)))
        )
    )


def amplify(
    template: DataFrame, passes: int, seed: int = 0, varied_lines: int = VARIED_LINES
) -> DataFrame:
    """Replicate the template's ``line_no`` and ``value`` once per pass, mutating some lines.

    Every 9th line changes from GET to POST, every 9th and 10th gets an hour from 00 to 11, every
    10th a last IP octet from 0 to 254 and every 11th a day from 10 to 31. Values come from a hash
    of seed, pass, line and field, so output is deterministic across partitionings and task retries.
    """
    if passes < 1:
        raise ValueError("passes must be at least 1")

    def is_nth_line(n: int) -> Column:
        return (F.col("line_no") < varied_lines) & ((F.col("line_no") + 1) % n == 0)

    def sample_value(field: str, low: int, high: int) -> Column:
        hashed = F.xxhash64(
            F.lit(seed).cast("long"), "pass_no", "line_no", F.lit(field)
        )
        return (F.pmod(hashed, F.lit(high - low + 1)) + low).cast("string")

    mutations = (
        (is_nth_line(9), _FIRST_GET, F.lit("POST")),
        (
            is_nth_line(9) | is_nth_line(10),
            _HOUR,
            F.lpad(sample_value("hour", 0, 11), 2, "0"),
        ),
        (is_nth_line(10), _LAST_OCTET, sample_value("octet", 0, 254)),
        (is_nth_line(11), _DAY, sample_value("day", 10, 31)),
    )
    lines = _replicate_lines(template, passes)
    for condition, pattern, new_text in mutations:
        mutated = F.regexp_replace(
            "value", F.lit(pattern), F.concat(F.lit("${before}"), new_text)
        )
        lines = lines.withColumn(
            "value", F.when(condition, mutated).otherwise(F.col("value"))
        )
    return lines.select("pass_no", "line_no", "value")
