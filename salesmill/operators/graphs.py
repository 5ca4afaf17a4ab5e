"""Graph algorithms built on iterative joins. Every iteration is materialised to shared storage."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from salesmill.operators.joins import lookup_join
from salesmill.sources.workspace import Scratch, materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with its ``component``, a member's id.

    Nodes with only self-loops are excluded. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each iteration relabels every node with the lowest-hash node among itself and its
    neighbours. The graph shrinks by a constant factor regardless of its shape, so even a long
    chain takes a logarithmic number of progressively cheaper iterations.
    """
    with Scratch(edges.sparkSession, "contraction") as scratch:
        return materialise(_contract(edges, scratch), "components")


def _contract(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Contract the graph until no edges remain and return each node's component.

    Both sides of every join are shuffled, so adaptive execution handles skew from hub nodes.
    """
    mappings = []
    for iteration in count():
        edges = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        edges = scratch.materialise(edges.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            break
        # Use each seed for two iterations, enough to fully collapse a star of any size.
        mappings.append(
            scratch.materialise(_min_neighbour_labels(edges, seed=iteration // 2))
        )
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            edges = edges.join(
                mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.select(col("component").alias(endpoint), other_endpoint)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(labels.toDF("component", "_final"), "component", "left")
        labels = labels.select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("id")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_sort_key("a"), hash_sort_key("b")).alias("choice"),
    )
    return candidates.groupBy("node").agg(F.min("choice")["id"].alias("component"))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    checkpoint_interval: int = 6,
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` from edges ``(source, target, weight)``.

    Both endpoints of each edge must be in ``nodes``. Scores are the stationary distribution of a
    random walk that follows an edge with probability ``damping`` and otherwise, or at a dangling
    node, teleports to a random node. Scores are materialised every ``checkpoint_interval``
    iterations, until their total absolute change between checkpoints is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    with Scratch(nodes.sparkSession, "walk") as scratch:
        transitions = scratch.materialise(_build_transitions(nodes, edges, damping))
        return materialise(
            _run_power_iteration(transitions, tolerance, checkpoint_interval, scratch),
            "scores",
        )


def _run_power_iteration(
    transitions: DataFrame, tolerance: float, checkpoint_interval: int, scratch: Scratch
) -> DataFrame:
    follow_probs = transitions.groupBy("node").agg(F.sum("share").alias("followed"))
    state = follow_probs.select(
        "node", "followed", lit(1.0).alias("score"), lit(0.0).alias("last")
    )

    while True:
        state = scratch.materialise(state)
        num_nodes, total_mass, teleport_mass, delta = state.agg(
            F.count("*"),
            F.sum("score"),
            F.sum(col("score") * (1 - col("followed"))),
            F.sum(F.abs(col("score") - col("last"))),
        ).first()
        if not num_nodes:
            return state.select("node", "score")
        prev_state = state.select(
            "node", "followed", (col("score") / total_mass).alias("last")
        )
        scores = prev_state.select("node", col("last").alias("score"))
        if delta < tolerance:
            return scores
        inflow = F.sum(
            col("score") * col("share")
            + col("landing") * (teleport_mass / total_mass / num_nodes)
        )
        for _ in range(checkpoint_interval):
            contributions = lookup_join(
                transitions, scores, ["node"], ["target"], "inner", sized_like=state
            )
            scores = contributions.groupBy("target").agg(inflow).toDF("node", "score")
        state = prev_state.join(scores, "node")


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return the damped transition probability (``share``) from each ``node`` to a ``target``.

    Every node also gets a ``landing`` self-loop through which it receives the teleport mass. This
    keeps nodes without incoming edges in the result and needs only one join per iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("_leaving"))
    edge_transitions = lookup_join(edges, out_weights, ["source"], ["target"]).select(
        "source", "target", damping * col("weight") / col("_leaving"), lit(0.0)
    )
    self_loops = nodes.select("node", "node", lit(0.0), lit(1.0))
    columns = "node", "target", "share", "landing"
    return edge_transitions.toDF(*columns).union(self_loops.toDF(*columns))
