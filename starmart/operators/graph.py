"""Iterative graph algorithms built on joins and aggregations, checkpointed to shared storage to truncate lineage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import join_lookup
from starmart.storage.scratch import checkpoint, checkpoint_with_metrics


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores, redistributing sink nodes' scores to all nodes.

    Args:
        edges: Directed edges with columns `source`, `target` and a positive `weight`.

    Returns:
        One row per `node`, with `weight_in`, `weight_out` and `score`. The scores sum to 1.
    """
    edges = checkpoint(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, inward, outward)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("sum(inward) AS weight_in"), F.expr("sum(outward) weight_out")
    )
    nodes, metrics = checkpoint_with_metrics(
        degrees, nodes="count(*)", sinks="count_if(weight_out = 0)"
    )
    num_nodes = max(metrics["nodes"], 1)

    # A zero-weight self-loop keeps each node in every iteration without a second join.
    normalised_edges = edges.join(nodes, F.expr("source = node")).selectExpr(
        "source AS node", "target", "weight / weight_out AS share", "false AS is_sink"
    )
    self_loops = nodes.selectExpr(
        "node", "node AS target", "0D AS share", "weight_out = 0 AS is_sink"
    )
    transitions = checkpoint(normalised_edges.unionByName(self_loops))

    scores = nodes.select("node", F.lit(1 / num_nodes).alias("score"))
    sink_mass = metrics["sinks"] / num_nodes
    for _ in range(iterations):
        score = (1 - damping + damping * sink_mass) / num_nodes + damping * F.expr(
            "sum(score * share)"
        )
        next_scores = (
            transitions.join(scores.select("node", "score"), "node")
            .groupBy(F.expr("target AS node"))
            .agg(score.alias("score"), F.expr("bool_or(is_sink) AS is_sink"))
        )
        scores, metrics = checkpoint_with_metrics(
            next_scores, sunk="coalesce(sum(IF(is_sink, score, 0)), 0)"
        )
        sink_mass = metrics["sunk"]
    return nodes.join(scores.select("node", "score"), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with its `component` (lowest node id) and component `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node picks the lowest-hash member of its
    neighbourhood as its representative, then merges into that node's own representative. This removes a constant
    fraction of the nodes regardless of topology, so long chains take a logarithmic number of iterations, each on
    a smaller graph. Use a self-loop to include an isolated node.
    """
    merges = []
    graph = checkpoint(edges.select("a", "b").distinct())
    for iteration in count():
        neighbours = graph.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        min_hash_neighbour = F.expr(
            f"min_by(neighbour, xxhash64(neighbour, {iteration})) AS merged"
        )
        representatives = neighbours.groupBy("node").agg(min_hash_neighbour)
        resolved = join_lookup(
            representatives.toDF("node", "via"),
            representatives.toDF("via", "merged"),
            ["via"],
        )
        merges.append(checkpoint(resolved.select("node", "merged")))
        contracted = (
            graph.join(merges[-1].toDF("a", "new_a"), "a")
            .join(merges[-1].toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        )
        graph, metrics = checkpoint_with_metrics(
            contracted.distinct(), edges="count(*)"
        )
        if not metrics["edges"]:
            break

    # Resolve the merges in reverse, from the smallest graph, so that the full node set is joined only once.
    roots = merges.pop().toDF("node", "root")
    for earlier_merge in reversed(merges):
        resolved = earlier_merge.join(roots.toDF("merged", "root"), "merged", "left")
        roots = resolved.selectExpr("node", "coalesce(root, merged) AS root")
    roots = checkpoint(roots)
    components = roots.groupBy("root").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return join_lookup(roots, components, ["root"]).select("node", "component", "size")
