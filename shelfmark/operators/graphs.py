"""Connected components and PageRank over edge lists. Each iteration is materialized in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from shelfmark.functions.arithmetic import literal_array_element
from shelfmark.operators.frames import (
    COMPACT_CODEC,
    materialize,
    settled,
    union_by_name,
    partition_count_by_rows,
)
from shelfmark.operators.joins import lookup_join, repeated_lookup
from shelfmark.operators.sums import sum_by_key

# Edges are streamed rather than buffered, and more edges per task means fewer partial sums per node.
EDGE_WEIGHT = 1 / 16


def build_edges_by_key(node_keys: DataFrame) -> DataFrame:
    """Link each ``node`` to the smallest node with the same ``key``, producing n - 1 edges for a key with n nodes."""
    node_keys = node_keys.where(isnotnull("key"))
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .where(col("other") < col("last"))
    )
    edges = lookup_join(node_keys, materialize(shared_keys), "key", spread_by="node")
    return edges.where(col("node") != col("other")).select("node", "other")


def _follow_pointers(
    rows: DataFrame, column: str, pointers: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its pointer target. Nodes without a pointer are unchanged."""
    joined = lookup_join(
        rows, pointers.toDF(column, "_next"), column, "left", spread_by=spread_by
    )
    return joined.withColumn(column, coalesce("_next", column)).select(*rows.columns)


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: its min-hash neighbour, or that node's min-hash neighbour if it hashes lower."""

    def seeded_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_neighbours = (
        edges.select(
            stack(lit(2), "node", "other", "other", "node").alias("node", "neighbour")
        )
        .groupBy("node")
        .agg(min_by("neighbour", seeded_hash("neighbour")).alias("near"))
    )
    two_hops = _follow_pointers(
        min_neighbours.withColumn("far", col("near")),
        "far",
        min_neighbours,
        spread_by="node",
    )
    leader = when(seeded_hash("far") < seeded_hash("near"), col("far")).otherwise(
        col("near")
    )
    return materialize(two_hops.select("node", leader.alias("leader")))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    edges = edges.withColumn("edge", xxhash64("node", "other"))
    for endpoint in ("node", "other"):
        edges = _follow_pointers(edges, endpoint, leaders, spread_by="edge")
    return materialize(
        edges.where(col("node") != col("other"))
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
    )


@settled
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edge list (``node``, ``other``) with an arbitrary representative of its ``component``.

    Nodes are contracted into leaders until no edges remain (based on Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). A star takes one iteration, a long chain shrinks by a constant factor
    per iteration, and fully contracted components drop out of later iterations.
    """
    edges, leader_mappings = materialize(edges), []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(_elect_leaders(edges, seed=len(leader_mappings)))
        edges = _contract_edges(edges, leader_mappings[-1])
    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        leaders = materialize(
            _follow_pointers(mapping, "leader", leaders, spread_by="node")
        )
    return leaders.toDF("node", "component")


def _propagate_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Propagate a rank of 1 from every node. Return each node's ``amount`` per step (``age``), 0 to ``iterations``."""
    edges = materialize(edges, COMPACT_CODEC)
    endpoints = union_by_name(
        [edges.select("node", "weight"), edges.select(col("target").alias("node"))]
    )
    nodes = materialize(endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")))
    ranks_by_step = [nodes.select("node", lit(1.0).alias("amount"))]
    num_blocks = partition_count_by_rows(edges)
    contribution = col("amount") * (damping * col("weight") / col("outflow"))
    edge_partitions = partition_count_by_rows(edges, EDGE_WEIGHT)
    with repeated_lookup(
        edges, "node", spread_by="target", partitions=edge_partitions, fixed=nodes
    ) as join_edges:
        for _ in range(iterations):
            contributions = join_edges(ranks_by_step[-1]).select(
                col("target").alias("node"), contribution.alias("amount")
            )
            ranks_by_step.append(
                materialize(
                    sum_by_key(contributions, "node", "amount", num_blocks),
                    COMPACT_CODEC,
                )
            )
    return union_by_name(
        ranks.withColumn("age", lit(step)) for step, ranks in enumerate(ranks_by_step)
    )


@settled
def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each node's PageRank ``score`` from weighted edges (``node``, ``target``, ``weight``).

    Scores start uniform, and each iteration uniformly redistributes the rank lost to damping and dangling nodes.
    This teleport share propagates identically whichever iteration adds it, so the scores are a weighted sum
    of the steps from ``_propagate_rank``. The weights follow from the scores summing to 1 after every
    iteration, so no iteration has to wait for a global aggregate. Node ids must be integers.
    """
    ranks_by_step = _propagate_rank(edges, iterations, damping)
    totals = dict(ranks_by_step.groupBy("age").sum("amount").collect())
    step_weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * totals.get(step, 0.0)
            for step, weight in enumerate(step_weights, start=1)
        )
        step_weights.insert(0, (1 - propagated_mass) / totals.get(0, 1.0))
    score = F.sum(
        col("amount") * literal_array_element(step_weights, "double", col("age"))
    )
    return ranks_by_step.groupBy("node").agg(score.alias("score"))
