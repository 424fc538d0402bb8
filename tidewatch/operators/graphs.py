"""Iterative graph algorithms on an edge list with ``src`` and ``dst`` columns.

Each algorithm runs until convergence rather than for a fixed number of passes. State is materialized to
the shared directory between passes, so losing an executor costs at most one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    try_add,
    when,
    xxhash64,
    zeroifnull,
)

from tidewatch.operators.joins import join_lookup, skew_join_condition
from tidewatch.session import materialize

# Number of steps planned as a single Spark job, so they share one shuffle of the edges.
STEPS_PER_PASS = 12

# ID of a virtual node with the constant value 1 and an edge to every node, which models PageRank teleportation.
TELEPORT_NODE_ID = -1

# Eliminate low-degree nodes for up to this many passes, while the ratio of removable nodes to edges meets
# the minimum. Beyond that a pass costs more than it saves. The remaining nodes are solved iteratively.
ELIMINATION_PASSES = 3
MIN_ELIMINATION_SHARE = 0.02

# Relative changes this small are floating-point errors that further iterations would not remove.
FLOAT_TOLERANCE = 1e-12


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node it is connected to, ignoring edge direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). These never increase the edge count, and shorten long chains geometrically.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    oriented_edges = _orient_edges(edges, col("src"), col("dst"))
    while True:
        oriented_edges = materialize(run_star_contraction(oriented_edges), "links")
        if is_star_forest(oriented_edges):
            break
    roots = oriented_edges.select(
        col("src").alias("node"), col("dst").alias("component")
    )
    return (
        _get_nodes(edges)
        .join(roots, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )


def run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges oriented from the larger node to the smaller."""
    return _small_star(_large_star(edges))


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    return (
        endpoints.groupBy("node")
        .agg(((F.min("end") == 0) & (count("*") > 1)).alias("inner"))
        .where("inner")
        .isEmpty()
    )


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``: its stationary probability in a random walk.

    With probability ``damping`` the walk follows an outgoing edge chosen by ``weight``; otherwise, and
    from dangling nodes, it teleports to a random node. Every score has a relative error below ``tolerance``.

    The scores are proportional to the solution of ``x = 1 + damping * (weighted inflow from x)``. Low-degree
    nodes, the long tail of a site, are first eliminated by exact substitution, which reduces both the rows shuffled
    per step and the number of steps. Their values are back-substituted from their predecessors' at the end.
    """
    edges = materialize(edges.select("src", "dst", "weight"), "edges")
    nodes = materialize(
        _get_nodes(edges).withColumn("id", monotonically_increasing_id()), "nodes"
    )
    transitions = materialize(_build_transitions(edges, nodes, damping), "flows")
    eliminated_in_edges = []
    for _ in range(ELIMINATION_PASSES):
        removable_nodes = materialize(_find_removable_nodes(transitions), "minor")
        if removable_nodes.count() < MIN_ELIMINATION_SHARE * transitions.count():
            break
        transitions, in_edges = _eliminate_nodes(transitions, removable_nodes)
        eliminated_in_edges.append(in_edges)

    values = _iterate_until_converged(transitions, tolerance / 2)
    for in_edges in reversed(eliminated_in_edges):
        values = values.union(materialize(_propagate_values(values, in_edges), "walk"))
    total = values.where(col("id") != TELEPORT_NODE_ID).agg(F.sum("x")).first()[0]
    return nodes.join(values, "id").select(
        "node", (col("x") / lit(total)).alias("score")
    )


def compute_hop_counts(edges: DataFrame, source: object) -> DataFrame:
    """Compute the ``depth`` of each ``node``: its shortest path length from ``source``, or null if unreachable.

    A crawler can produce a chain of a million pages. Such chains are halved after every pass, so they
    take a few passes rather than one step per node.
    """
    edges = materialize(edges.select("src", "dst", lit(1).alias("hops")), "edges")
    nodes = materialize(_get_nodes(edges), "nodes")
    self_loops = nodes.select("node", col("node").alias("dst"), lit(0))
    depth = col("depth")
    hops = col("hops")
    target = col("dst").alias("node")
    # Only nodes whose depth changed in the last step need to propagate it to their neighbours.
    changed = ~depth.eqNullSafe(col("before"))
    join_condition = skew_join_condition("node", "src") & (changed | (hops == 0))
    min_depth = F.min(depth + hops).alias("depth")
    prev_depth = F.min(when(hops == 0, depth)).alias("before")

    reached = nodes.where(col("node") == source).withColumn("depth", lit(0))
    while True:
        # Halving adds edges to nodes that have converged, so every node is active in the first step of a pass.
        edges_with_loops = edges.union(self_loops)
        reached = reached.withColumn("before", lit(None).cast("int"))
        for _ in range(STEPS_PER_PASS):
            reached = (
                reached.join(edges_with_loops, join_condition)
                .groupBy(target)
                .agg(min_depth, prev_depth)
            )
        reached = materialize(reached, "reached")
        if reached.where(changed).isEmpty():
            return nodes.join(reached, "node", "left").drop("before")
        edges = materialize(_halve_chains(edges, source), "edges")


def _halve_chains(edges: DataFrame, source: object) -> DataFrame:
    """Move the outgoing edges of each node with in-degree one to its predecessor, preserving depths."""
    single_in_edges = (
        edges.where(col("dst") != source)
        .groupBy("dst")
        .agg(
            count("*").alias("ways"),
            F.min("src").alias("predecessor"),
            F.min("hops").alias("hops_in"),
        )
        .where(col("ways") == 1)
        .withColumnRenamed("dst", "src")
    )
    return (
        join_lookup(edges, single_in_edges, ["src"], "left")
        .groupBy(coalesce("predecessor", "src").alias("src"), "dst")
        # Hop counts can only overflow in a cycle with no incoming edges, where they keep doubling.
        .agg(F.min(try_add("hops", zeroifnull("hops_in"))).alias("hops"))
        .where((col("src") != col("dst")) & isnotnull("hops"))
    )


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the linear system over node IDs: the value of ``dst`` is the sum of ``p`` times the value of ``src``."""
    out_weights = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("leaving")
    )
    sources = nodes.join(out_weights, "node").withColumnRenamed("node", "src")
    with_dst_id = join_lookup(
        edges,
        nodes.select(col("node").alias("dst"), col("id").alias("dst_id")),
        ["dst"],
    )
    graph_edges = join_lookup(with_dst_id, sources, ["src"]).select(
        "id", "dst_id", damping * col("weight") / col("leaving")
    )
    all_ids = nodes.select("id").union(
        nodes.sparkSession.range(
            TELEPORT_NODE_ID, TELEPORT_NODE_ID + 1, numPartitions=1
        )
    )
    return graph_edges.union(
        all_ids.select(lit(TELEPORT_NODE_ID).cast("bigint"), "id", lit(1.0))
    ).toDF("src", "dst", "p")


def _find_removable_nodes(transitions: DataFrame) -> DataFrame:
    """Find an independent set of nodes removable without adding edges, each with its self-loop weight ``loop``."""
    src = col("src")
    dst = col("dst")
    is_loop = col("is_loop")
    is_outgoing = col("end") == 0
    graph_edges = transitions.where(src != TELEPORT_NODE_ID)
    endpoints = graph_edges.select(
        posexplode(array(src, dst)).alias("end", "id"),
        (src == dst).alias("is_loop"),
        "p",
    )
    in_degree = count_if(~is_loop & ~is_outgoing)
    out_degree = count_if(~is_loop & is_outgoing)
    loop_weight = zeroifnull(F.sum(when(is_loop & is_outgoing, col("p")))).alias("loop")
    candidates = (
        endpoints.groupBy("id")
        .agg(
            (in_degree * out_degree <= in_degree + out_degree).alias("few"), loop_weight
        )
        .where("few")
        .drop("few")
    )
    candidates = materialize(candidates, "candidates")
    # Prioritise by hash: if IDs increase along a chain, ordering by ID would select only its first node.
    ordered = when(xxhash64(src) < xxhash64(dst), array(src, dst)).otherwise(
        array(dst, src)
    )
    neighbours = graph_edges.where(src != dst).select(
        ordered[0].alias("id"), ordered[1].alias("later")
    )
    deferred = (
        join_lookup(neighbours, candidates, ["id"], "left_semi")
        .select(col("later").alias("id"))
        .distinct()
    )
    return candidates.join(deferred, "id", "left_anti")


def _eliminate_nodes(
    transitions: DataFrame, removable_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return equivalent transitions without ``removable_nodes``, and those nodes' in-edges for back-substitution."""
    p = col("p")
    src_removed = isnotnull("src_loop")
    dst_removed = isnotnull("dst_loop")
    for endpoint in ("src", "dst"):
        transitions = join_lookup(
            transitions,
            removable_nodes.toDF(endpoint, f"{endpoint}_loop"),
            [endpoint],
            "left",
        )
    transitions = materialize(transitions, "marked")
    in_edges = transitions.where(dst_removed & ~src_removed).select(
        "src", "dst", (p / (1 - col("dst_loop"))).alias("p")
    )
    out_edges = transitions.where(src_removed & ~dst_removed).select(
        col("src").alias("via"), "dst", p.alias("onward")
    )
    shortcut_edges = (
        in_edges.withColumnRenamed("dst", "via")
        .join(out_edges, "via")
        .select("src", "dst", p * col("onward"))
    )
    unaffected_edges = transitions.where(~src_removed & ~dst_removed).select(
        "src", "dst", "p"
    )
    return (
        materialize(
            unaffected_edges.union(shortcut_edges)
            .groupBy("src", "dst")
            .agg(F.sum(p).alias("p")),
            "flows",
        ),
        in_edges,
    )


def _propagate_values(values: DataFrame, transitions: DataFrame) -> DataFrame:
    inflow = F.sum(col("p") * col("x")).alias("x")
    return (
        values.join(transitions, skew_join_condition("src", "id"))
        .groupBy(col("dst").alias("id"))
        .agg(inflow)
    )


def _iterate_until_converged(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Iterate until the value ``x`` of each ``id`` is within a factor of 1 +- ``tolerance`` of the solution.

    This holds once no node's residual exceeds ``tolerance`` times its contribution from ``TELEPORT_NODE_ID``.
    """
    x = col("x")
    p = col("p")
    is_graph_node = col("id") != TELEPORT_NODE_ID
    is_teleport = col("src") == TELEPORT_NODE_ID
    exceeds_tolerance = F.abs("change") > tolerance * col(
        "fed"
    ) + FLOAT_TOLERANCE * col("size")
    values = materialize(
        transitions.where(is_teleport).select("dst", "p").toDF("id", "x"), "walk"
    )
    while True:
        contributions = values.join(
            transitions, skew_join_condition("src", "id")
        ).select("dst", p * x, when(is_teleport, p))
        unconverged_count, total_residual, teleport_mass = (
            values.select("id", (-x).alias("x"), lit(0.0).alias("fed"))
            .union(contributions)
            .where(is_graph_node)
            .groupBy("id")
            .agg(
                F.sum(x).alias("change"),
                F.sum("fed").alias("fed"),
                F.max(greatest(-x, lit(0.0))).alias("size"),
            )
            .agg(count_if(exceeds_tolerance), F.sum("change"), F.sum("fed"))
            .first()
        )
        if not unconverged_count:
            return values
        # The total mass converges slowest, so rescale the values to balance the mass lost with the teleport mass.
        values = values.withColumn(
            "x",
            when(
                is_graph_node, x * (teleport_mass / (teleport_mass - total_residual))
            ).otherwise(x),
        )
        for _ in range(STEPS_PER_PASS):
            values = _propagate_values(values, transitions)
        values = materialize(values, "walk")


def _orient_edges(df: DataFrame, u: Column, v: Column) -> DataFrame:
    """Return the distinct edges between two node columns, oriented from larger to smaller, without self-loops."""
    larger, smaller = greatest(u, v), least(u, v)
    return df.where(u != v).select(larger.alias("src"), smaller.alias("dst")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("src").agg(
        least(F.min("dst"), "src").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, ["src"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = _with_min_neighbour(edges.union(edges.select("dst", "src")))
    return _orient_edges(
        symmetric_edges.where(col("dst") > col("src")), col("dst"), col("lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_to_connect = when(col("dst") == col("lowest"), col("src")).otherwise(
        col("dst")
    )
    return _orient_edges(_with_min_neighbour(edges), node_to_connect, col("lowest"))
