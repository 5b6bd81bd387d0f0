"""Connected components via per-partition union-find, merged in as few passes as the graph needs."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import splitmix64
from logstrata.llm.runtime import ship_library, materialize_table
from logstrata.operators.joins import LookupTable, salt
from logstrata.sources.scratch import release

LINKS_PER_TASK = 1_000_000


def connected_components(edges: LookupTable) -> LookupTable:
    """Label each node in the edges (``id``, ``other``) with the minimum id in its ``component``.

    Each task runs union-find on a bounded partition of the edges. When tasks assign different
    roots to a node, those roots form a smaller graph that is solved recursively. Roots are chosen
    at random in each pass, so the graph shrinks by a steady factor even if it is one long chain.
    """
    ship_library(edges.frame.sparkSession)
    if edges.row_count <= LINKS_PER_TASK:
        return materialize_table(
            _build_local_forests(edges.frame.coalesce(1), seed=None).toDF(
                "id", "component"
            )
        )
    node_roots = _resolve_roots(edges, seed=0)
    min_ids = materialize_table(
        node_roots.frame.groupBy("root").agg(F.min("id").alias("component"))
    )
    components = materialize_table(
        min_ids.join_to(node_roots.frame, ["root"], salt("id")).drop("root")
    )
    release(node_roots.frame, min_ids.frame)
    return components


def union_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the given edges and the minimum node in each one's component.

    Union-find is vectorised over all edges: each iteration attaches every root to its smallest
    adjacent root, then applies full path compression.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _resolve_roots(edges: LookupTable, seed: int) -> LookupTable:
    """Map each ``id`` to a ``root``, an arbitrary node that represents its whole component."""
    num_partitions = math.ceil(edges.row_count / LINKS_PER_TASK)
    if num_partitions <= 1:
        return materialize_table(_build_local_forests(edges.frame.coalesce(1), seed))
    forests_df = _build_local_forests(
        edges.frame.repartition(num_partitions, "id", "other"), seed
    )
    # A node has at most one root per partition, regardless of its degree.
    candidates_df = materialize_table(
        forests_df.groupBy("id").agg(F.collect_set("root").alias("roots"))
    ).frame
    hashed_roots = F.transform(
        "roots", lambda root: F.struct(F.xxhash64(root, F.lit(seed)), root)
    )
    selected_df = candidates_df.withColumn(
        "root", F.array_min(hashed_roots).cast("struct<draw:long,id:long>")["id"]
    )
    root_edges_df = selected_df.select(
        F.explode("roots").alias("id"), F.col("root").alias("other")
    )
    conflict_edges = materialize_table(
        root_edges_df.where(F.col("id") != F.col("other")).distinct()
    )
    resolved_roots = _resolve_roots(conflict_edges, seed + 1)
    joined_df = resolved_roots.renamed("root", "final").join_to(
        selected_df, ["root"], salt("id"), "left"
    )
    node_roots = materialize_table(
        joined_df.select("id", F.coalesce("final", "root").alias("root"))
    )
    release(candidates_df, conflict_edges.frame, resolved_roots.frame)
    return node_roots


def _build_local_forests(edges_df: DataFrame, seed: int | None) -> DataFrame:
    return edges_df.select("id", "other").mapInArrow(
        partial(_build_partition_forest, seed), "id long, root long"
    )


def _build_partition_forest(
    seed: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition. Each root is its tree's minimum node, or random if seeded."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, roots = union_edges(edges["id"].to_numpy(), edges["other"].to_numpy())
    if seed is not None:
        random_order = np.argsort(splitmix64(splitmix64(nodes) + np.uint64(seed)))
        distinct_roots, first_indices = np.unique(
            roots[random_order], return_index=True
        )
        roots = nodes[random_order[first_indices]][
            np.searchsorted(distinct_roots, roots)
        ]
    yield pa.record_batch({"id": nodes, "root": roots})
