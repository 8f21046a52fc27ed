"""Iterative graph algorithms on edge tables. Only scalars are collected to the driver."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from pitwall.functions.nulls import all_not_null
from pitwall.operators.joins import join_groups, union_by_name
from pitwall.session import materialize, materialize_with

STEPS_PER_JOB = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` of undirected ``source``, ``target`` edges.

    The label is one of the component's nodes. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into the neighbour with the smallest hash. The graph shrinks
    by a constant factor per pass, so even a long chain takes O(log n) passes.
    """
    edges, edge_count = _simplify_edges(edges)
    mappings = []
    for seed in count():
        if not edge_count:
            break
        mapping = _compute_contraction_mapping(edges, seed)
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            endpoint_mapping = mapping.withColumnRenamed("node", endpoint)
            edges = (
                join_groups(edges, endpoint_mapping, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges, edge_count = _simplify_edges(edges)

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    hubs: DataFrame | None = None,
) -> DataFrame:
    """Add each ``node``'s weighted PageRank ``score`` after a fixed number of iterations.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. Scores start uniform and always
    sum to 1: any mass not propagated along an edge is redistributed uniformly over all nodes.

    When many sources share a large set of targets, their edges may reference a ``hub`` instead of
    a target. ``hubs`` gives the ``share`` of the hub's incoming mass that each ``member`` receives
    within the same iteration.

    A score has two parts: contributions received along edges, and the uniform teleport mass. The
    latter is stored once, on a virtual node with a null id. An iteration is then just a join and a
    sum with no global aggregate, so several iterations can share one job and one edge shuffle.
    """
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes, metrics = materialize_with(
        nodes.join(out_weights, "node", "left"), size=F.count("*")
    )
    node_count = max(metrics["size"], 1)

    target_cols = ["target"] if hubs is None else ["target", "hub"]
    out_edges = edges.withColumnRenamed("source", "node").join(nodes, "node")
    teleport_share = (
        when(all_not_null("outgoing"), 1 - damping).otherwise(1.0) / node_count
    )
    node_links = union_by_name(
        [
            out_edges.withColumn("share", damping * col("weight") / col("outgoing")),
            nodes.withColumn("share", teleport_share),
        ]
    ).select("node", *target_cols, "share")
    # All nodes have the same teleport mass, so the virtual node propagates it along all their links.
    virtual_links = node_links.groupBy(*target_cols).agg(F.sum("share").alias("share"))
    links = materialize(union_by_name([node_links, virtual_links]))
    hops = [(links, ["node"], target_cols)]
    if hubs is not None:
        direct_links = links.filter("hub IS NULL").selectExpr(
            "target", "target AS member", "1D AS share"
        )
        hops.append(
            (
                materialize(union_by_name([direct_links.distinct(), hubs])),
                target_cols,
                ["member"],
            )
        )

    partial_scores = nodes.sparkSession.sql(
        "SELECT BIGINT(NULL) AS node, ? AS part", args=[1 / node_count]
    )
    for iteration in range(1, iterations + 1):
        for transitions, join_keys, group_keys in hops:
            contributions = join_groups(
                transitions, partial_scores, join_keys, "inner"
            ).groupBy(*group_keys)
            partial_scores = contributions.agg(expr("sum(part * share) AS part"))
        partial_scores = partial_scores.toDF("node", "part")
        if iteration % STEPS_PER_JOB == 0 or iteration == iterations:
            partial_scores = materialize(partial_scores)
    teleport_mass = partial_scores.filter("node IS NULL").select(F.max("part")).scalar()
    score = coalesce("part", lit(0.0)) + teleport_mass
    return (
        nodes.join(partial_scores, "node", "left")
        .withColumn("score", score)
        .drop("part", "outgoing")
    )


def _compute_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours.

    One round of pointer jumping follows, which costs a join on nodes but saves passes over edges.
    """
    # A string seed is not inlined into the generated code, so all passes reuse that code.
    source_hash, target_hash, candidate_hash = (
        f"xxhash64('{seed}', {c})" for c in ("source", "target", "offer")
    )
    candidates = edges.selectExpr(
        "explode(array(source, target)) AS node",
        f"if({source_hash} < {target_hash}, source, target) AS offer",
    )
    parents = candidates.groupBy("node").agg(
        expr(f"min_by(offer, {candidate_hash}) AS chosen")
    )
    return join_groups(parents, parents.toDF("chosen", "component"), ["chosen"]).drop(
        "chosen"
    )


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Remove self-loops and duplicate edges, and return the remaining edges and their count."""
    distinct_edges = (
        edges.filter(col("source") != col("target"))
        .select(least("source", "target"), greatest("source", "target"))
        .toDF("source", "target")
        .distinct()
    )
    distinct_edges, metrics = materialize_with(distinct_edges, size=F.count("*"))
    return distinct_edges, metrics["size"]
