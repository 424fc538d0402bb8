"""Connected components for grouping duplicates. Each task first reduces its edges to a spanning forest."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tidewatch.llm.tasks import Batches, map_batches
from tidewatch.operators.graphs import is_star_forest, run_star_contraction
from tidewatch.operators.joins import join_lookup
from tidewatch.session import materialize

# Number of edges a task buffers at a time. Affects only speed and memory use, not results.
EDGES_PER_TASK = 500_000


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each node index below ``num_nodes``, return the smallest index in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def with_component_root(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``root``, the smallest node reachable from each ``node`` via the materialized ``edges`` (src, dst).

    Each iteration merges edges within partitions, then runs star contraction across partitions,
    until every component is a star. Intermediate state is materialized as a table in shared storage.
    """
    num_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    while not is_star_forest(
        edges := materialize(
            _merge_edges_per_partition(edges.repartition(num_tasks), edges_per_task),
            "stars",
        )
    ):
        edges = run_star_contraction(edges)
    return nodes.join(edges.toDF("node", "root"), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_leader(nodes: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` among the nodes with the same ``root``."""
    return join_lookup(
        nodes, nodes.groupBy("root").agg(F.min("first").alias("leader")), ["root"]
    )


def _merge_edges_per_partition(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def merge_partition(batches: Batches) -> Batches:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    return map_batches(edges, merge_partition, "src long, dst long")


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    roots = nodes[find_local_roots(len(nodes), *np.split(endpoint_indices, 2))]
    return pa.record_batch({"src": nodes[nodes != roots], "dst": roots[nodes != roots]})
