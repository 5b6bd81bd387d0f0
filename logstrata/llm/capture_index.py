"""Build a globally sorted capture index with an external merge sort.

Each task sorts its index lines into runs and splits them at shared range bounds. Segments in the
same range are shuffled to one shard and merged with a loser tree. Bounds are full lines, so even
the captures of a single URL can span as many shards as needed.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import run_start_mask
from logstrata.llm.expressions import ascii_lower
from logstrata.llm.runtime import ship_library, materialize_table
from logstrata.operators.joins import LookupTable
from logstrata.sources.scratch import release
from logstrata.sources.tables import summary_frame

LINES_PER_RUN = 250_000
LINES_PER_SHARD = 250_000
# Caps everything collected to the driver: the sample, the range bounds and the shard totals.
MOST_SHARDS = 32_768
_SAMPLES_PER_SHARD = 16
_LINES_AT_ONCE = 1_000
_MERGED = "shard long, position long, repeat long, line string"


def escape_url(url: Column) -> Column:
    """Percent-encode spaces and control characters so a URL fits in one field of an index line."""

    def escape_first_char(segment: Column) -> Column:
        code = F.format_string("%%%02X", F.ascii(segment))
        return F.when(
            segment.rlike(r"^[\x00-\x20]"), F.overlay(segment, code, 1, 1)
        ).otherwise(segment)

    url = F.coalesce(F.nullif(url.cast("string"), F.lit("")), F.lit("about:blank"))
    encoded = F.array_join(
        F.transform(F.split(url, r"(?=[\x00-\x20])"), escape_first_char), ""
    )
    return F.when(url.rlike(r"[\x00-\x20]"), encoded).otherwise(url)


def url_key(url: Column) -> Column:
    """Return a SURT-style key such as ``org,example)/a?b``, so a site's URLs sort together.

    Reverses the host and strips the scheme, user info, ``www.``, default port and fragment.
    """
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)([^/?#]*)/?([^#]*)"
    host, port, path_and_query = (
        F.regexp_extract(url, pattern, group) for group in (1, 2, 3)
    )
    labels = F.split(F.regexp_replace(ascii_lower(host), r"^www\.", ""), r"\.")
    site = F.concat(
        F.array_join(F.reverse(labels), ","), F.regexp_replace(port, "^:(80|443)$", "")
    )
    return F.when(
        url.rlike(pattern), F.concat(site, F.lit(")/"), path_and_query)
    ).otherwise(url)


def build_capture_index(captures: DataFrame) -> DataFrame:
    """Add ``url_key``, a global ``ordinal`` and a per-URL ``capture_no`` to each capture.

    Requires a ``url`` and a digit-string ``timestamp``. Captures are ordered by URL key, timestamp
    and then their other columns as JSON. Both numbers are zero-based and contiguous. Null URLs are
    treated as ``about:blank``, null timestamps sort first and duplicate rows are preserved. Empty
    input returns no rows.
    """
    spark = captures.sparkSession
    ship_library(spark)
    captures = captures.drop("url_key", "ordinal", "capture_no")
    timestamp = F.regexp_replace(F.coalesce("timestamp", F.lit("")), "[^0-9]", "")
    parts = captures.select(
        escape_url(F.col("url")), timestamp, F.to_json(F.struct("*"))
    )
    line = F.concat_ws(" ", url_key(F.col("uri")), "time", "details").alias("line")
    lines = materialize_table(parts.toDF("uri", "time", "details").select(line))

    splitters = spark.sparkContext.broadcast(_sample_range_bounds(lines))
    build_runs = partial(_sorted_runs, splitters, LINES_PER_RUN)
    runs = lines.frame.mapInArrow(build_runs, "shard long, lines array<string>")
    merged = materialize_table(
        runs.groupBy("shard").applyInArrow(_merge_shard, _MERGED)
    ).frame
    release(lines.frame)

    fields = F.split("line", " ", 3)
    merged = merged.withColumn("url_key", fields[0])
    capture_offset = F.when(
        F.col("repeat") == F.col("position"), F.col("repeats_before")
    ).otherwise(0)
    return merged.join(F.broadcast(_shard_offsets(merged)), "shard").select(
        F.inline(F.array(F.from_json(fields[2], captures.schema))),
        "url_key",
        (F.col("lines_before") + F.col("position")).alias("ordinal"),
        (capture_offset + F.col("repeat")).alias("capture_no"),
    )


def merge_runs(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree (Knuth, The Art of Computer Programming, 5.4.1).

    Each internal node stores the run that lost the comparison there. When the winning run advances,
    only its path to the root is updated, at a cost of one comparison per level.
    """
    iterators = [iter(run) for run in runs] or [iter(())]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] < heads[b]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _sample_range_bounds(lines: LookupTable) -> list[str]:
    parallelism = lines.frame.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        max(math.ceil(lines.row_count / LINES_PER_SHARD), parallelism), MOST_SHARDS
    )
    sample_size = num_shards * _SAMPLES_PER_SHARD
    is_sampled = (
        F.pmod(F.xxhash64("line"), F.lit(max(lines.row_count, 1))) < sample_size
    )
    sample = (
        lines.frame.where(is_sampled)
        .distinct()
        .orderBy(F.hash("line"))
        .limit(sample_size)
        .collect()
    )
    return sorted(row.line for row in sample)[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _sorted_runs(
    splitters: Broadcast, run_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    while run := sorted(islice(lines, run_length)):
        offsets = [
            0,
            *(bisect_left(run, splitter) for splitter in splitters.value),
            len(run),
        ]
        segments = {
            shard: run[start:end]
            for shard, (start, end) in enumerate(pairwise(offsets))
            if start < end
        }
        yield pa.record_batch(
            {"shard": list(segments), "lines": list(segments.values())}
        )


def _merge_shard(runs: pa.Table) -> pa.Table:
    """Merge a shard's sorted runs, numbering each line within the shard and within its URL key."""

    def iter_lines(run: pa.Array) -> Iterator[str]:
        for start in range(0, len(run), _LINES_AT_ONCE):
            yield from run[start : start + _LINES_AT_ONCE].to_pylist()

    lines = list(merge_runs([iter_lines(run.values) for run in runs["lines"]]))
    position = np.arange(len(lines))
    is_new_url = run_start_mask(
        np.array([line.partition(" ")[0] for line in lines], object)
    )
    url_position = position - np.maximum.accumulate(position * is_new_url)
    shard = pa.repeat(runs["shard"][0], len(lines))
    return pa.table(
        {"shard": shard, "position": position, "repeat": url_position, "line": lines}
    )


def _shard_offsets(merged: DataFrame) -> DataFrame:
    """Count the lines preceding each shard, both in total and for the shard's first URL key."""
    key = F.md5("url_key")
    shard_stats = merged.groupBy("shard").agg(
        F.count("*"),
        F.min_by(key, "position"),
        F.max_by(key, "position"),
        F.max_by("repeat", "position"),
    )
    rows = []
    lines_before = 0
    prev_key = None
    prev_key_count = 0
    for shard, count, first_key, last_key, last_url_position in sorted(
        shard_stats.collect()
    ):
        rows.append(
            (shard, lines_before, prev_key_count if first_key == prev_key else 0)
        )
        prev_key_count = (
            last_url_position + 1 + (prev_key_count if last_key == prev_key else 0)
        )
        lines_before = lines_before + count
        prev_key = last_key
    schema = "shard long, lines_before long, repeats_before long"
    return summary_frame(merged.sparkSession, rows, schema)
