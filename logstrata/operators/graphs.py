"""Iterative graph algorithms on edge tables with the columns ``source`` and ``target``.

Lineage is truncated by checkpointing to scratch tables, so losing an executor recomputes at most a
few iterations. Every join distributes high-degree nodes across tasks to avoid skew.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.operators.joins import LookupTable, salt
from logstrata.sources.scratch import materialize, release
from logstrata.sources.tables import summary_frame

EDGES_PER_SHARD = 1_000_000
_STEPS_PER_CUT = 5
_COLLECTOR = -1


def compute_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, given distinct edges with a ``weight``.

    The edges are broadcast or partitioned once, so each iteration shuffles only the scores.
    """
    edges = materialize(edges)
    nodes = LookupTable.stored(_index_nodes(edges))
    transitions = LookupTable.stored(_transition_weights(edges, nodes))
    collector_edges = transitions.frame.where(F.col("id") == _COLLECTOR)
    scores = collector_edges.select("to_id", "to_shards", "even").toDF(
        "id", "shards", "score"
    )
    new_score = F.sum(
        damping * F.col("score") * F.col("share") + (1 - damping) * F.col("even")
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    last_checkpoint = edges
    with transitions.arranged_by("id", "shard") as transitions_df:
        for iteration in range(1, iterations + 1):
            scores = (
                scores.withColumn("shard", shard_ids)
                .join(transitions_df, ["id", "shard"])
                .groupBy(F.col("to_id").alias("id"))
                .agg(F.max("to_shards").alias("shards"), new_score.alias("score"))
            )
            if iteration % _STEPS_PER_CUT == 0 or iteration == iterations:
                scores = materialize(scores)
                release(last_checkpoint)
                last_checkpoint = scores
    return nodes.frame.join(scores, "id").select("node", "score")


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Assign each node an ``id`` and compute its outgoing weight and number of edge shards."""
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    num_shards = F.greatest(F.ceil(F.count("weight") / EDGES_PER_SHARD), F.lit(1))
    return (
        endpoints.groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), num_shards.alias("shards"))
        .withColumn("id", F.monotonically_increasing_id())
    )


def _transition_weights(edges: DataFrame, nodes: LookupTable) -> DataFrame:
    """Compute the transition probability (``share``) of each edge.

    Dangling nodes distribute their score to all nodes. Summing it separately would cost an action
    per iteration, so a virtual collector node receives a copy of every contribution to a dangling
    node, making its score their sum. The collector has an edge to every node. These edges also
    carry ``even``, the uniform probability used for initial scores and teleportation.
    """
    source_nodes = nodes.renamed("source", "out_weight", "shards", "id")
    target_nodes = nodes.renamed("target", "to_weight", "to_shards", "to_id")
    uniform = F.lit(1 / max(nodes.row_count, 1))
    collector_shards = F.lit(max(math.ceil(nodes.row_count / EDGES_PER_SHARD), 1))

    def build_edge(
        source: Column, num_shards: Column, weight: Column, teleport: Column
    ) -> list[Column]:
        return [
            source.alias("id"),
            F.pmod(F.xxhash64("to_id"), num_shards).alias("shard"),
            F.col("to_id"),
            F.col("to_shards"),
            weight.alias("share"),
            teleport.alias("even"),
            F.col("to_weight").isNull().alias("to_dead_end"),
        ]

    indexed_edges = target_nodes.join_to(
        source_nodes.join_to(edges, ["source"], salt("target")),
        ["target"],
        salt("source"),
    )
    transitions = indexed_edges.select(
        build_edge(
            F.col("id"),
            F.col("shards"),
            F.col("weight") / F.col("out_weight"),
            F.lit(0.0),
        )
    ).unionByName(
        target_nodes.frame.select(
            build_edge(F.lit(_COLLECTOR), collector_shards, uniform, uniform)
        )
    )
    dangling = F.col("to_dead_end")
    edges_to_collector = (
        transitions.where(dangling | (F.col("id") == _COLLECTOR))
        .groupBy("id")
        .agg(
            *(
                F.sum(dangling.cast("int") * F.col(name)).alias(name)
                for name in ("share", "even")
            )
        )
        .withColumns(
            {
                "shard": F.lit(0),
                "to_id": F.lit(_COLLECTOR),
                "to_shards": collector_shards,
            }
        )
    )
    return transitions.drop("to_dead_end").unionByName(edges_to_collector)


def compute_shortest_paths(edges: DataFrame, root: str) -> DataFrame:
    """Return every ``node`` with its ``depth`` from the root (null if unreachable) and ``via``.

    ``via`` is the smallest predecessor on a shortest path. Breadth-first search runs until the
    frontier is empty. Edges into visited nodes are pruned periodically, so the long tail of
    iterations on a deep graph runs against a small table.
    """
    edges = active_edges = materialize(edges.select("source", "target"))
    schema = "node string, depth int, via string"
    frontier = LookupTable.stored(
        summary_frame(edges.sparkSession, [(root, 0, None)], schema)
    )
    visited_batches, recent_frontiers = [], []
    while frontier.row_count:
        recent_frontiers.append(frontier.frame)
        stale = []
        if len(recent_frontiers) == _STEPS_PER_CUT:
            visited = LookupTable.stored(reduce(DataFrame.union, recent_frontiers))
            joined = visited.renamed("target", "depth", "via").join_to(
                active_edges, ["target"], salt("source"), "left"
            )
            stale = (
                recent_frontiers
                if active_edges is edges
                else [*recent_frontiers, active_edges]
            )
            active_edges = materialize(
                joined.where(F.col("depth").isNull()).select(edges.columns)
            )
            visited_batches.append(visited.frame)
            recent_frontiers = []
        neighbours = (
            frontier.renamed("source", "depth", "via")
            .join_to(active_edges, ["source"], salt("target"))
            .groupBy(F.col("target").alias("node"))
            .agg((F.min("depth") + 1).alias("depth"), F.min("source").alias("via"))
        )
        if recent_frontiers:
            neighbours = neighbours.join(
                reduce(DataFrame.union, recent_frontiers), "node", "left_anti"
            )
        frontier = LookupTable.stored(neighbours)
        release(*stale)
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("node"))
    return (
        reduce(DataFrame.union, visited_batches + recent_frontiers)
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("depth").alias("depth"), F.min("via").alias("via"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` with the smallest node in its ``component`` and the component ``size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is merged into a
    leader, the node with the lowest hash among itself and its neighbours. Each round shrinks the
    graph by a roughly constant factor, so even a long chain takes a logarithmic number of rounds.
    """
    remaining = LookupTable.stored(edges.select("source", "target"))
    mappings: list[LookupTable] = []
    while remaining.row_count or not mappings:
        graph = remaining.frame
        mappings.append(LookupTable.stored(_choose_leaders(graph, seed=len(mappings))))
        remaining = LookupTable.stored(_contract_edges(graph, mappings[-1]))
        release(graph)
    leaders = mappings.pop()
    while mappings:
        later, earlier = leaders, mappings.pop().frame
        joined = later.renamed("leader", "next").join_to(
            earlier, ["leader"], salt("node"), "left"
        )
        final_leader = F.coalesce("next", "leader").alias("leader")
        leaders = LookupTable.stored(joined.select("node", final_leader))
        release(later.frame, earlier)
    components = leaders.frame.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    labelled = LookupTable.scanned(components).join_to(
        leaders.frame, ["leader"], salt("node")
    )
    return labelled.drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("name")
        )

    return (
        edges.withColumn("node", F.explode(F.array("source", "target")))
        .groupBy("node")
        .agg(
            F.min(F.least(hash_node("source"), hash_node("target")))["name"].alias(
                "leader"
            )
        )
    )


def _contract_edges(edges: DataFrame, leaders: LookupTable) -> DataFrame:
    source_mapped = leaders.renamed("source", "one").join_to(
        edges, ["source"], salt("target")
    )
    mapped = leaders.renamed("target", "other").join_to(
        source_mapped, ["target"], salt("source")
    )
    return (
        mapped.where(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("source"),
            F.greatest("one", "other").alias("target"),
        )
        .distinct()
    )
