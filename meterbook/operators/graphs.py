"""Graph algorithms as iterative joins. Edges have non-null ``source``, ``target`` and ``weight``.

Each loop checkpoints its state every few iterations. This truncates the lineage and limits
recomputation after an executor failure to those iterations.
"""

from functools import reduce
from itertools import combinations_with_replacement, count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.folders import materialize

_CHECKPOINT_INTERVAL = 8
_MAX_EXTRAPOLATIONS = 8
# Louvain's local moving phase stops after this many consecutive sweeps over the nodes
# fail to improve modularity by more than the minimum gain.
_MAX_STALLED_SWEEPS = 3
_MIN_MODULARITY_GAIN = 1e-4


def degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted out-degree (``outgoing``) and in-degree (``incoming``) per ``node``."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, outgoing, incoming)"
    )
    return endpoints.groupBy("node").agg(
        *(F.sum(c).alias(c) for c in ("outgoing", "incoming"))
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each node's PageRank ``score``, its stationary probability in a random walk.

    The state holds each node's probability mass for every iteration since the last checkpoint,
    so the next iterations can start from an extrapolated estimate of the limit.
    """
    transitions = materialize(_build_transitions(edges, damping))
    mass_cols = [f"mass_{step}" for step in range(_CHECKPOINT_INTERVAL + 1)]
    state = transitions.filter("source IS NULL AND chance > 0").selectExpr(
        "target AS node", "chance"
    )
    for epoch in count():
        state = state.toDF("node", mass_cols[0])
        for step in range(1, len(mass_cols)):
            prev_masses = [
                F.expr(f"sum(stays * {mass}) AS {mass}") for mass in mass_cols[:step]
            ]
            next_mass = F.expr(
                f"sum(chance * {mass_cols[step - 1]}) AS {mass_cols[step]}"
            )
            contributions = state.join(transitions, F.expr("node <=> source"))
            state = contributions.groupBy(F.col("target").alias("node")).agg(
                *prev_masses, next_mass
            )
        state = materialize(state)

        deltas = [f"({new} - {old})" for old, new in pairwise(mass_cols)]
        total_mass, residual, *dot_products = state.selectExpr(
            f"sum({mass_cols[-1]}) FILTER (WHERE node IS NOT NULL)",
            f"sum(abs({deltas[-1]}))",
            *(f"sum({a} * {b})" for a, b in combinations_with_replacement(deltas, 2)),
        ).collect()[0]
        if not total_mass or residual < tolerance:
            score = F.col(mass_cols[-1]) / (total_mass or 1.0)
            return state.filter("node IS NOT NULL").select("node", score.alias("score"))
        # Extrapolation is usually much faster, but only power iteration is guaranteed to converge.
        estimate = (
            _extrapolation_expr(mass_cols[1:], dot_products)
            if epoch < _MAX_EXTRAPOLATIONS
            else mass_cols[-1]
        )
        state = state.selectExpr("node", estimate)


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build transition probabilities (``chance``) and self-loops (``stays``) that preserve state.

    Teleports are routed through a virtual node with a null ID. Each iteration is then a single
    join and aggregation, with no separate sum of the mass at dangling nodes.
    """
    nodes = materialize(degrees(edges))
    teleport_prob = 1 - damping
    links = edges.join(nodes, F.expr("source = node")).selectExpr(
        "source", "target", f"{damping}D * weight / outgoing AS chance", "0 AS stays"
    )
    to_virtual = nodes.selectExpr(
        "node", "NULL", f"if(outgoing > 0, {teleport_prob}D, 1D)", "0"
    )
    from_virtual = nodes.selectExpr(
        "NULL", "node", f"{damping / max(nodes.count(), 1)}D", "0"
    )
    self_loops = nodes.selectExpr("node", "node", "0D", "1")
    # A self-loop on the virtual node stops the walk oscillating between it and the real nodes.
    virtual_loop = edges.sparkSession.sql(f"SELECT NULL, NULL, {teleport_prob}D, 1")
    return reduce(
        DataFrame.union, [links, to_virtual, from_virtual, self_loops, virtual_loop]
    )


def _extrapolation_expr(mass_cols: list[str], dot_products: list[float]) -> str:
    """Return SQL combining the iterates to minimize the residual (reduced rank extrapolation)."""
    gram = np.zeros((len(mass_cols), len(mass_cols)))
    gram[np.triu_indices_from(gram)] = dot_products
    # Ridge regularization keeps the system solvable when the deltas are linearly dependent.
    ridge = 1e-13 * np.trace(gram) * np.eye(len(mass_cols))
    weights = np.linalg.solve(
        gram + np.triu(gram, 1).T + ridge, np.ones(len(mass_cols))
    )
    return " + ".join(
        f"{w}D * {m}" for w, m in zip(weights / weights.sum(), mass_cols, strict=True)
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its shortest path ``length``, ties broken by ``hops``."""
    # Zero-weight self-loops carry each node's current shortest path into the next iteration.
    nodes = edges.select("target").union(origins).distinct()
    self_loops = nodes.selectExpr("target", "target", "0L", "0")
    all_edges = materialize(
        edges.selectExpr("source", "target", "weight", "1 AS hop").union(self_loops)
    )
    paths = origins.selectExpr("node", "0L AS length", "0 AS hops")
    iterations = 0
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            paths = (
                paths.join(all_edges, F.expr("node = source"))
                .groupBy("target")
                .agg(
                    F.expr(
                        "min(struct(length + weight AS length, hops + hop AS hops)) AS path"
                    )
                )
                .selectExpr("target AS node", "path.*")
            )
        paths = materialize(paths)
        iterations = iterations + _CHECKPOINT_INTERVAL
        # Convergence check: a path improved by the last iteration has one hop per iteration.
        if paths.filter(F.col("hops") >= iterations).isEmpty():
            return paths


def pointer_components(pointers: DataFrame) -> DataFrame:
    """Assign a connected ``component`` to each node, given exactly one ``next`` pointer per node.

    Each component has exactly one cycle, which every pointer chain reaches. Pointer jumping
    doubles the distance on each iteration, and the cycle's minimum node is the component ID.
    """
    state = materialize(pointers.selectExpr("node", "next", "node AS lowest"))
    for _ in range(state.count().bit_length() + 1):
        successors = state.selectExpr(
            "node AS next", "next AS further", "lowest AS component"
        )
        joined = state.drop("component").join(successors, "next")
        min_node_expr = "least(lowest, component) AS lowest"
        state = materialize(
            joined.selectExpr("node", "further AS next", min_node_expr, "component")
        )
    return state.select("node", "component")


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``community`` by optimizing modularity, treating edges as undirected.

    Uses the Louvain method (Blondel et al., 2008): nodes move to the neighbouring community with
    the highest modularity gain, then communities are aggregated into the nodes of a coarser graph.
    """
    undirected = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "weight"
    )
    graph = materialize(
        undirected.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    return _merge_communities(graph, graph.agg(F.sum("weight")).collect()[0][0] or 1)


def _merge_communities(graph: DataFrame, total_weight: int) -> DataFrame:
    assignments = _move_nodes(graph, total_weight)
    num_nodes, num_communities = assignments.agg(
        F.count("*"), F.count_distinct("community")
    ).collect()[0]
    if num_communities == num_nodes:
        return assignments
    coarse = graph
    for endpoint in ("source", "target"):
        coarse = coarse.join(assignments.toDF(endpoint, "community"), endpoint).drop(
            endpoint
        )
        coarse = coarse.withColumnRenamed("community", endpoint)
    coarse = materialize(
        coarse.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    merged = _merge_communities(coarse, total_weight).toDF("community", "merged")
    return assignments.join(merged, "community").selectExpr(
        "node", "merged AS community"
    )


def _move_nodes(graph: DataFrame, total_weight: int) -> DataFrame:
    """Run the local moving phase until modularity stalls, and return the best assignment found."""
    state = materialize(
        graph.groupBy(F.col("source").alias("node"))
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", F.col("node"))
    )
    best_state = state
    best_modularity = float("-inf")
    stalled_sweeps = 0
    sweep = 0
    while stalled_sweeps < _MAX_STALLED_SWEEPS:
        moves = materialize(_best_moves(graph, state, total_weight))
        modularity, num_pending_moves = moves.selectExpr(
            f"sum(own_gain) / {total_weight}", "count_if(choice <> community)"
        ).collect()[0]
        improved = (modularity or 0.0) > best_modularity + _MIN_MODULARITY_GAIN
        if improved:
            best_state = state
            best_modularity = modularity or 0.0
        if not num_pending_moves:
            break
        stalled_sweeps = 0 if improved else stalled_sweeps + 1
        sweep = sweep + 1
        # Updating all nodes at once can oscillate forever, so alternate between hash-based halves.
        can_move = f"pmod(xxhash64(node, {sweep // 2}) + {sweep}, 2) = 0"
        state = moves.selectExpr(
            "node", "degree", f"if({can_move}, choice, community) AS community"
        )
    return best_state.select("node", "community")


def _best_moves(graph: DataFrame, state: DataFrame, total_weight: int) -> DataFrame:
    """Return each node's best community (``choice``) and the ``own_gain`` of its current one.

    Gains are relative to a singleton community. Summed over all nodes, ``own_gain`` equals the
    modularity up to a constant offset and scale factor.
    """
    neighbours = graph.filter("source <> target").join(
        state.selectExpr("node AS target", "community AS option"), "target"
    )
    candidates = (
        neighbours.selectExpr("source AS node", "option", "weight")
        .union(state.selectExpr("node", "community", "0L"))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    community_degrees = state.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("size")
    )
    gain = F.expr(
        f"weight - degree * ((size - if(option = community, degree, 0)) / {total_weight})"
    )
    return (
        candidates.join(community_degrees, "option")
        .join(state, "node")
        .withColumn("gain", gain)
        .groupBy("node", "degree", "community")
        .agg(
            F.expr("max_by(option, (gain, option = community, -option)) AS choice"),
            F.expr("max(gain) FILTER (WHERE option = community) AS own_gain"),
        )
    )
