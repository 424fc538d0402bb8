"""Find near-duplicate embeddings within spherical k-means cells (Abbas et al., "SemDeDup", 2023).

Each vector is assigned to the cell of its nearest centroid. Two similar vectors can fall on opposite sides of a
cell boundary, so vectors are also assigned to cells with a nearby boundary. If two vectors are ``d`` apart, one is
within ``d / 2`` of the boundary between their cells, so more distant cells never need to be probed.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tidewatch.llm.components import (
    find_local_roots,
    with_component_leader,
    with_component_root,
)
from tidewatch.llm.tasks import Batches, map_batches
from tidewatch.llm.tiles import compare_in_tiles
from tidewatch.llm.vectors import (
    Vectors,
    choose_block_rows,
    iter_block_products,
    spherical_kmeans,
    to_unit_matrix,
)
from tidewatch.operators.joins import join_lookup
from tidewatch.session import materialize

FLOAT_TOLERANCE = 1e-7


def group_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    probes: int = 6,
    reach: float = 2.0,
    cell_rows: int = 128,
    sample_rows: int = 65_536,
    block_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) with cosine similarity >= ``threshold`` and mark one per group as kept.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that is the row's own id).

    Pairs below the threshold are never linked, and matching pairs that share a cell are always found. Among its
    candidate cells, a vector is assigned to the ``probes`` nearest and to any whose boundary is within ``reach``
    times the typical distance for a pair at the threshold. For random directions, about one in 10,000 pairs exactly
    at the threshold is missed with 200 cells, and one in 1,000 with 4,000. An infinite ``reach`` gives full recall.

    One centroid is fitted per ``cell_rows`` rows, on a sample of at most ``sample_rows`` rows with at least eight
    per centroid. Above a million input rows, cells therefore grow unless the sample size is increased. Identical
    vectors are deduplicated before comparison. Large cells are compared in blocks of ``block_rows``, which
    defaults to slightly more than the average cell size.

    Rows with a null id, or a vector that is null, zero, non-finite or of mismatched dimension, are kept and never
    linked. Duplicate rows link to each other and get the same result. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vectors = Vectors.of(embeddings)
    sample = np.unique(
        to_unit_matrix(vectors.sample(sample_rows, seed)["vector"], vectors.width),
        axis=0,
    )
    num_cells = min(math.ceil(vectors.count / cell_rows), math.ceil(len(sample) / 8))
    centroids = _deduplicate_centroids(
        spherical_kmeans(sample, num_cells, np.random.default_rng(seed)), threshold
    )
    margin = math.sqrt(2 - 2 * threshold) / 2
    slack = reach * math.sqrt((1 - threshold) / vectors.width)

    digest = struct(
        xxhash64("vector").alias("low"), xxhash64(lit(1), "vector").alias("high")
    )
    distinct = vectors.usable.groupBy("vector").agg(
        F.min("vec_id").alias("first"), count("*").alias("copies")
    )
    assigned = _assign_cells(distinct, centroids, margin, probes, slack)
    assigned = materialize(
        assigned.withColumns({"node": monotonically_increasing_id(), "digest": digest}),
        "placed-vectors",
    )

    members = assigned.drop("first", "digest").withColumns(
        {"cell": explode("cells"), "visitor": lit(False)}
    )
    block_rows = block_rows or choose_block_rows(
        1.3 * probes * vectors.count / max(len(centroids), 1), vectors.width
    )
    compare = partial(_link_blocks, width=vectors.width, threshold=threshold)
    edges = materialize(
        compare_in_tiles(
            members, compare, "src long, dst long, links long", block_rows
        ),
        "vector-links",
    )

    components = with_component_root(
        assigned.drop("vector", "cells"), edges.where("src != dst").select("src", "dst")
    )
    degrees = edges.groupBy(col("src").alias("node")).agg(F.sum("links").alias("links"))
    groups = with_component_leader(components).join(degrees, "node", "left")
    component_id = coalesce("leader", "vec_id")
    return join_lookup(
        vectors.rows.select("vec_id", digest.alias("digest")),
        groups,
        ["digest"],
        "left",
    ).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids that are near-duplicates of earlier ones, as they only split a large group across many cells."""
    first_matches = [
        (cosines >= threshold - FLOAT_TOLERANCE).argmax(axis=1)
        for cosines in iter_block_products(centroids, centroids)
    ]
    return (
        centroids[np.concatenate(first_matches) == np.arange(len(centroids))]
        if first_matches
        else centroids
    )


def _assign_cells(
    df: DataFrame, centroids: np.ndarray, margin: float, probes: int, slack: float
) -> DataFrame:
    """Add a ``cells`` column listing the cells each vector is assigned to.

    A vector's distance to the boundary between its nearest cell and another is the gap between its cosine
    similarities to the two centroids, divided by the distance between them. A cell is assigned if its boundary
    is within ``margin``, and either it is among the ``probes`` nearest or the gap is within ``slack``.
    """
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

    def assign_batches(batches: Batches) -> Batches:
        centroids = centroids_bc.value
        last_probe = min(probes, len(centroids_bc.value)) - 1
        for batch in batches:
            cells = []
            for cosines in iter_block_products(
                to_unit_matrix(batch["vector"], centroids.shape[1]), centroids
            ):
                gaps = cosines.max(axis=1, keepdims=True) - cosines
                centroid_distances = np.sqrt(
                    np.maximum(
                        2 - 2 * centroids[cosines.argmax(axis=1)] @ centroids.T, 0
                    )
                )
                max_gap = np.maximum(
                    np.partition(gaps, last_probe, axis=1)[:, [last_probe]], slack
                )
                cells += map(
                    np.flatnonzero,
                    gaps
                    <= np.minimum(margin * centroid_distances, max_gap)
                    + FLOAT_TOLERANCE,
                )
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    return map_batches(
        df,
        assign_batches,
        StructType([*df.schema, StructField("cells", ArrayType(IntegerType()))]),
    )


def _link_blocks(
    block: pa.Table, others: pa.Table, width: int, threshold: float
) -> pa.Table:
    """Return each linked node (``src``), its root within the two blocks (``dst``) and its linked row count (``links``)."""
    is_match = (
        to_unit_matrix(block["vector"], width)
        @ to_unit_matrix(others["vector"], width).T
        >= threshold
    )
    if others is block:
        combined, (src, dst) = block, np.nonzero(np.triu(is_match, 1))
    else:
        combined, (src, dst) = pa.concat_tables([block, others]), np.nonzero(is_match)
        dst = dst + len(block)
    is_new = ~_share_lower_cell(combined, src, dst)
    src, dst = src[is_new], dst[is_new]
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    degrees = np.bincount(src, copies[dst], len(combined)) + np.bincount(
        dst, copies[src], len(combined)
    )
    roots = nodes[find_local_roots(len(combined), src, dst)]
    return pa.table(
        {"src": nodes, "dst": roots, "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)


def _share_lower_cell(table: pa.Table, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Flag pairs that also share a lower-numbered cell, so each pair is counted only in its lowest shared cell."""
    is_linked = np.bincount(np.concatenate([src, dst]), minlength=len(table)) > 0
    linked = table.filter(is_linked).combine_chunks()
    linked_idx = np.cumsum(is_linked) - 1
    row_idx = pc.list_parent_indices(linked["cells"]).to_numpy()
    cells = pc.list_flatten(linked["cells"]).to_numpy()
    distinct_cells, col_idx = np.unique(cells, return_inverse=True)
    membership = np.zeros((len(linked), len(distinct_cells)), np.float32)
    membership[row_idx, col_idx] = cells < linked["cell"].to_numpy()[row_idx]
    return (membership @ membership.T)[linked_idx[src], linked_idx[dst]] > 0
