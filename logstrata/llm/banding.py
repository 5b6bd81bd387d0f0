"""Cluster similar texts from LSH bands without enumerating all pairs in each bucket."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import splitmix64, run_start_mask
from logstrata.llm.crowds import split_oversized_groups, prune_candidates
from logstrata.llm.runtime import with_join_hint, release_memory, materialize_table
from logstrata.llm.union_find import connected_components
from logstrata.llm.verification import Circles, SimilarityConfig, verify_candidates
from logstrata.operators.joins import LookupTable, salt
from logstrata.sources.scratch import release

MEMBERS_PER_LANE = 1_000_000
_TEXTS_PER_SHARE = 1_000_000
_SHARES_PER_CORE = 4
_BATCHES_AT_ONCE = 12
_ENTRY = np.dtype([("bucket", "<i8"), ("id", "<i8"), ("size", "<i4")])
# Minimum chunk size that lets any receiving shard tell that a bucket has more than two members.
_PACKET = 3
# Repeat random blocking while each round shrinks oversized groups below this fraction of their size.
_WORTHWHILE = 0.8


def find_similar_components(
    sketches: LookupTable,
    fetch_texts: Callable[[LookupTable], DataFrame],
    similarity: SimilarityConfig,
) -> LookupTable:
    """Return the ``id`` and ``component`` (minimum connected id) of each text similar to another.

    ``sketches`` has one row per distinct text, with a unique ``id``, its ``size`` in shingles and
    its ``bands`` as an array of longs or packed bytes. ``fetch_texts`` returns ``id`` and ``text``
    for a table of ids; only candidates are fetched.

    Any two similar texts that share a bucket end up in the same component. Each bucket's smallest
    text is first compared with the other members, which resolves a bucket of duplicates in linear
    time regardless of size. If a bucket still spans multiple components, members outside the
    largest are compared with all its members. Oversized candidate groups are pruned beforehand.
    """
    members = build_bucket_members(sketches)
    candidate_ids = materialize_table(members.select("id").distinct())
    texts = materialize_table(fetch_texts(candidate_ids)).frame

    def verify_and_merge(
        candidates: Circles, existing: LookupTable | None = None
    ) -> LookupTable:
        new_edges = verify_candidates(candidates, texts, similarity)
        edges = materialize_table(
            new_edges.union(existing.frame) if existing else new_edges
        )
        components = connected_components(edges)
        candidates.release()
        release(*(table.frame for table in (edges, existing) if table))
        return components

    components, prev_skew = (
        verify_and_merge(Circles.of(_candidates_by_smallest_member(members))),
        math.inf,
    )
    for seed in count():
        unresolved = Circles.of(_candidates_by_largest_component(members, components))
        if not 0 < (skew := unresolved.crowding()) < _WORTHWHILE * prev_skew:
            break
        components, prev_skew = (
            verify_and_merge(split_oversized_groups(unresolved, seed), components),
            skew,
        )
        unresolved.release()
    if skew:
        unpruned = unresolved
        unresolved = prune_candidates(unresolved, texts, similarity)
        unpruned.release()
    components = verify_and_merge(unresolved, components)
    release(members, candidate_ids.frame, texts)
    return components


def build_bucket_members(sketches: LookupTable) -> DataFrame:
    """Materialize the members of non-singleton buckets, with ``is_pair`` and ``lanes`` (salt count).

    Nearly all buckets are singletons, so entries are shuffled once as packed arrays and only
    colliding entries are expanded into rows. A hot bucket gets one salt value per million members.
    """
    parallelism = sketches.frame.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(sketches.row_count / _TEXTS_PER_SHARE), _SHARES_PER_CORE * parallelism
    )
    members = materialize_table(
        sketches.frame.select("id", "size", "bands")
        .mapInArrow(
            partial(_shard_band_entries, num_shards), "share long, entries binary"
        )
        .groupBy("share")
        .applyInArrow(
            _drop_singleton_buckets, "bucket long, id long, size int, is_pair boolean"
        )
        .withColumn("lanes", F.lit(1))
    ).frame
    salt_count = F.ceil(F.count("*") / MEMBERS_PER_LANE).alias("lanes")
    hot_buckets = materialize_table(
        members.where(~F.col("is_pair"))
        .groupBy("bucket")
        .agg(salt_count)
        .where("lanes > 1")
    )
    if hot_buckets.row_count:
        unsalted = members
        with_salt_counts = hot_buckets.join_to(
            unsalted.drop("lanes"), ["bucket"], salt("id"), "left"
        )
        members = materialize_table(with_salt_counts.fillna({"lanes": 1})).frame
        release(unsalted)
    release(hot_buckets.frame)
    return members


def salted_bucket_join(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join on ``bucket``, salting members and replicating bucket rows over ``lanes`` salt values."""
    salted = members.withColumn("lane", F.pmod(F.xxhash64("id"), "lanes"))
    replicated = buckets.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    return salted.join(replicated.drop("lanes"), ["bucket", "lane"]).drop("lane")


def assign_shards(buckets: np.ndarray, ids: np.ndarray, shares: int) -> np.ndarray:
    """Return the target shard for each of a task's entries, which must be sorted by bucket.

    A bucket's entries are split into chunks of three to five, or kept together if there are fewer.
    The first chunk is routed by bucket key to colocate it with entries from other tasks. The rest
    don't need colocation and are distributed by hash, spreading hot buckets evenly across shards.
    """
    starts = np.flatnonzero(run_start_mask(buckets))
    counts = np.diff(starts, append=len(buckets))
    bucket_start = np.repeat(starts, counts)
    last_chunk = np.repeat(counts // _PACKET - 1, counts)
    chunk = np.minimum((np.arange(len(buckets)) - bucket_start) // _PACKET, last_chunk)
    shard_keys = buckets.astype(np.uint64)
    needs_salt = chunk > 0
    shard_keys[needs_salt] += splitmix64(
        ids[bucket_start[needs_salt] + _PACKET * chunk[needs_salt]]
    )
    return (shard_keys % np.uint64(shares)).astype(np.min_scalar_type(shares))


def _shard_band_entries(
    shares: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack entries by shard. Each band has its own shards, so bands can be sorted one at a time."""
    while batch_group := list(islice(batches, _BATCHES_AT_ONCE)):
        keys = [
            _flatten_band_keys(batch["bands"]).reshape(len(batch), -1)
            for batch in batch_group
        ]
        entries = np.empty(sum(map(len, batch_group)), _ENTRY)
        for name in ("id", "size"):
            entries[name] = np.concatenate([batch[name] for batch in batch_group])
        for band in range(keys[0].shape[1]):
            entries["bucket"] = buckets = np.concatenate(
                [batch_keys[:, band] for batch_keys in keys]
            )
            bucket_order = np.argsort(buckets)
            shard_ids = assign_shards(
                buckets[bucket_order], entries["id"][bucket_order], shares
            )
            shard_order = np.argsort(shard_ids, kind="stable")
            starts = np.flatnonzero(run_start_mask(shard_ids[shard_order]))
            parts = np.split(entries.take(bucket_order[shard_order]), starts[1:])
            global_shard_ids = band * shares + shard_ids[shard_order[starts]].astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "share": global_shard_ids,
                    "entries": [part.tobytes() for part in parts],
                }
            )
    release_memory()


def _flatten_band_keys(bands: pa.Array) -> np.ndarray:
    if pa.types.is_nested(bands.type):
        return bands.flatten().to_numpy()
    return np.frombuffer(b"".join(bands.to_numpy(zero_copy_only=False)), np.int64)


def _drop_singleton_buckets(share: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(share["entries"].to_pylist()), _ENTRY)
    buckets = np.ascontiguousarray(entries["bucket"])
    unique_buckets, counts = np.unique(buckets, return_counts=True)
    bucket_idx = (
        pc.index_in(buckets, pa.array(unique_buckets[counts > 1]))
        .fill_null(-1)
        .to_numpy()
    )
    colliding_rows = np.flatnonzero(bucket_idx >= 0)
    members = {name: entries[name][colliding_rows] for name in _ENTRY.names}
    return pa.table(
        members | {"is_pair": counts[counts > 1][bucket_idx[colliding_rows]] == 2}
    )


def _candidates_by_smallest_member(members: DataFrame) -> DataFrame:
    """Group candidates by the smallest text in each bucket.

    Among texts with shared content, the smallest has the least unique content and the most matches.
    """
    smallest = F.min(F.struct("size", "id"))["id"].alias("circle")
    representatives = members.groupBy("bucket", "lanes").agg(smallest)
    candidates = (
        salted_bucket_join(members, representatives)
        .select("circle", "id", "size")
        .distinct()
    )
    return candidates.withColumns(
        {"component": F.col("id"), "probe": F.col("id") == F.col("circle")}
    )


def _candidates_by_largest_component(
    members: DataFrame, components: LookupTable
) -> DataFrame:
    """Group unresolved buckets by their largest component, so its texts are shuffled only once."""
    labelled = (
        members.where(~F.col("is_pair"))
        .join(with_join_hint(components), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    largest = F.max(F.struct("count", "component"))["component"].alias("circle")
    representatives = (
        labelled.groupBy("bucket", "lanes", "component")
        .count()
        .groupBy("bucket", "lanes")
        .agg(largest, F.count("*").alias("groups"))
        .where(F.col("groups") > 1)
    )
    candidates = salted_bucket_join(labelled, representatives).select(
        "circle", "id", "size", "component"
    )
    return candidates.distinct().withColumn(
        "probe", F.col("component") != F.col("circle")
    )
