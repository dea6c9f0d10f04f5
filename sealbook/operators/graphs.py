"""Iterative graph algorithms implemented as joins and aggregations.

Iterations are checkpointed to the shared folder to truncate lineage and survive executor loss.
Every join has one side with unique join keys, and is salted to handle high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sealbook.functions.grouping import label_linked_nodes
from sealbook.operators.joins import salted_join
from sealbook.sinks.folders import materialize, scratch

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge (``src``, ``dst``) to another.

    The component ID is an arbitrary member node. Uses randomised contraction (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020): each node is relabeled with the
    minimum-hash node reachable within its batch of edges, so the graph shrinks by a constant factor
    per iteration regardless of its diameter.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    with scratch(edges.sparkSession) as checkpoint:
        levels = []
        remaining = checkpoint(_simple_edges(edges))
        while not remaining.isEmpty():
            hashes = (
                f"xxhash64({len(levels)}, {side}) AS {side}_hash"
                for side in ("src", "dst")
            )
            local_labels = remaining.selectExpr("src", "dst", *hashes).mapInArrow(
                label_linked_nodes, f"node {node_type}, label {node_type}, hash bigint"
            )
            min_hash_label = expr("min(struct(hash, label)).label AS component")
            levels.append(checkpoint(local_labels.groupBy("node").agg(min_hash_label)))
            for side, other in (("src", "dst"), ("dst", "src")):
                relabeled = salted_join(
                    remaining, levels[-1].toDF(side, "component"), side, other
                )
                remaining = relabeled.selectExpr(f"component AS {side}", other)
            remaining = checkpoint(_simple_edges(remaining))

        if not levels:
            return edges.select("src", "dst").toDF("node", "component").filter("false")
        components = levels.pop()
        for labels in reversed(levels):
            final_labels = checkpoint(components).toDF("component", "final")
            joined = salted_join(
                labels, final_labels, "component", spread_by="node", how="left"
            )
            components = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(components)


def _simple_edges(edges: DataFrame) -> DataFrame:
    """Return the undirected edges without self-loops or duplicates."""
    pairs = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return pairs.filter("src != dst").distinct()


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth``, given unique ``node`` and nullable ``parent``.

    A root is a node without a parent, or a parent that is not listed as a node. Root and depth are
    null for nodes whose ancestry contains a cycle. Pointer jumping doubles the path length in each
    iteration, so a chain of length n takes about log2(n) iterations.
    """
    paths = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS reached",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS done",
    )
    with scratch(parents.sparkSession) as checkpoint:
        # Each iteration resolves at least one path, as long as any can still reach a root.
        prev_pending, num_pending = None, paths.filter("NOT done").count()
        while num_pending not in (0, prev_pending):
            next_hops = paths.toDF("reached", "next", "next_depth", "next_done")
            joined = salted_join(
                paths.filter("NOT done"), next_hops, "reached", "node", how="left"
            )
            extended = joined.selectExpr(
                "node",
                "coalesce(next, reached) AS reached",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_done, true) AS done",
            )
            paths = checkpoint(paths.filter("done").unionByName(extended))
            prev_pending, num_pending = num_pending, paths.filter("NOT done").count()
        result_cols = (
            "if(done, reached, NULL) AS root",
            "if(done, depth, NULL) AS depth",
        )
        return materialize(paths.selectExpr("node", *result_cols))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the distinct (``src``, ``dst``) edges.

    Returns ``node``, ``score``, ``in_degree`` and ``out_degree``. Nodes must be non-empty strings.
    A score is a uniform *base* (teleportation plus the scores of dangling nodes) plus the inflow
    from incoming edges. Only *sources*, the nodes with outgoing edges, propagate inflow. So all
    iterations but the last run on the edges between sources, usually a small part of the graph.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    with scratch(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.select("src", "dst").distinct())
        nodes = checkpoint(
            edges.selectExpr(
                "stack(2, src, 0, 1, dst, 1, 0) AS (node, incoming, outgoing)"
            )
            .groupBy("node")
            .agg(
                F.sum("incoming").alias("in_degree"),
                F.sum("outgoing").alias("out_degree"),
            )
        )
        uniform_score = 1 / max(nodes.count(), 1)
        sources = nodes.filter("out_degree > 0")
        subgraph = salted_join(
            edges, sources.selectExpr("node AS dst"), "dst", spread_by="src"
        )
        subgraph_links = checkpoint(
            _weighted_edges(subgraph, sources, damping, uniform_score)
        )

        state = edges.sparkSession.sql(f"SELECT '' AS node, {uniform_score}D AS amount")
        next_amount = expr(f"sum(amount * weight) + if(dst = '', {uniform_score}D, 0)")
        for remaining in reversed(range(iterations)):
            links = (
                subgraph_links
                if remaining
                else checkpoint(_weighted_edges(edges, sources, damping, uniform_score))
            )
            contributions = salted_join(
                links, state.toDF("src", "amount"), "src", spread_by="dst"
            )
            state = contributions.groupBy("dst").agg(next_amount).toDF("node", "amount")
            if remaining % _CHECKPOINT_INTERVAL == 0:
                state = checkpoint(state)

        base_score = state.filter("node = ''").select("amount").scalar()
        scored = nodes.join(state, "node", "left").fillna(0)
        score = (base_score + col("amount")).alias("score")
        return materialize(scored.select("node", score, "in_degree", "out_degree"))


def _weighted_edges(
    edges: DataFrame, sources: DataFrame, damping: float, uniform_score: float
) -> DataFrame:
    """Build weighted edges that reduce a PageRank iteration to one join and one sum.

    A real node's amount is its inflow, and a virtual node '' holds the base score. The next base is
    ``uniform_score`` minus what the sources propagate, modeled as an edge from each source to ''.
    Sources propagate the base as well as their inflow, modeled as an edge from '' to each target.
    """
    weights = sources.selectExpr("node AS src", f"{damping}D / out_degree AS weight")
    to_base = sources.selectExpr(
        "node AS src", "'' AS dst", f"{-damping * uniform_score}D AS weight"
    )
    links = salted_join(edges, weights, "src", spread_by="dst").unionByName(to_base)
    from_base = links.groupBy("dst").agg(
        expr("'' AS src"), F.sum("weight").alias("weight")
    )
    return links.unionByName(from_base)
