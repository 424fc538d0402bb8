"""Approximate nearest neighbour search by cosine similarity, calibrated to a target recall.

A k-means tree is fitted on a sample and broadcast, and every vector is assigned to a leaf. The leaves are
concatenated and split into equal-sized cells, so small leaves share a cell and a skewed leaf spans many.
Each query is routed to the cells of the leaves it probes. Neither side is collected or broadcast, apart
from the bounded samples for fitting and calibration.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from tidewatch.llm.kmeans_tree import KMeansTree
from tidewatch.llm.tasks import Batches, map_batches
from tidewatch.llm.tiles import STEP_ROWS, compare_in_tiles
from tidewatch.llm.vectors import (
    MAX_PRODUCT_ENTRIES,
    Vectors,
    choose_block_rows,
    to_unit_matrix,
)
from tidewatch.session import get_shuffle_partitions, materialize

MATCH_SCHEMA = "query long, query_id long, vec_id long, leaf int, score double"
ROUTE_SCHEMA = "stops array<struct<first: long, last: long, leaves: array<int>>>"

# Multiplier for the number of probed leaves while calibration is below the target recall.
WIDENING_FACTOR = 1.2

# Matrix products can differ this much for identical vectors, depending on their position in the matrix.
FLOAT_TOLERANCE = 1e-12

QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query (``visits``) and the ``recall`` achieved on the query sample."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree index: materialized ``rows`` with their ``leaf``, the broadcast ``tree`` and leaf ``sizes``."""

    rows: DataFrame
    width: int
    tree: Broadcast[KMeansTree]
    sizes: np.ndarray
    block_rows: int
    max_k: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        max_k: int = 100,
        branching: int = 16,
        leaf_points: int = 32,
        sample_rows: int = 65_536,
        block_rows: int | None = None,
        seed: int = 0,
    ) -> TreeIndex:
        """Index every valid row (``vec_id``, ``embedding``) in a tree fitted on at most ``sample_rows`` of them.

        Rows with a null id or a null, zero, non-finite or wrong-dimension vector are skipped, and duplicate
        rows count once. Each task compares about ``block_rows`` rows with as many queries; the default
        gives each shuffle partition a few blocks.

        Ties are broken by the smaller id. Among identical vectors, a search for up to ``max_k`` neighbours can
        therefore only return the ``max_k + 1`` smallest ids, so only those are indexed.
        """
        vectors = Vectors.of(embeddings)
        width = vectors.width
        points = to_unit_matrix(vectors.sample(sample_rows, seed)["vector"], width)
        tree = embeddings.sparkSession.sparkContext.broadcast(
            KMeansTree(points, branching, leaf_points, seed)
        )

        def assign_leaves(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "leaf",
                    pa.array(
                        tree.value.leaf_of(to_unit_matrix(batch["vector"], width))
                    ),
                )

        window = Window.partitionBy("vector").orderBy("vec_id")
        rank_cols = {
            "place": dense_rank().over(window),
            "repeat": row_number().over(window) - F.rank().over(window),
        }
        deduplicated = (
            vectors.usable.withColumns(rank_cols)
            .where(f"place <= {max_k + 1} AND repeat = 0")
            .drop(*rank_cols)
        )
        schema = deduplicated.withColumn("leaf", lit(0)).schema.toNullable()
        rows = materialize(
            map_batches(deduplicated, assign_leaves, schema), "tree-index"
        )
        sizes = np.zeros(tree.value.leaves, np.int64)
        for leaf, size in rows.groupBy("leaf").count().collect():
            sizes[leaf] = size
        block_rows = block_rows or choose_block_rows(
            vectors.count / get_shuffle_partitions(rows.sparkSession) / 4, width
        )
        return cls(rows, width, tree, sizes, block_rows, max_k)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 512
    ) -> Calibration:
        """Increase the number of probed leaves until the search reaches the target ``recall`` at ``k``.

        Ground truth comes from a brute-force search of the index for at most ``sample_queries`` queries.
        """
        width = self.width
        sample = Vectors.of(queries, width).sample(sample_queries, seed=1)
        sample = sample.append_column("node", pa.array(np.arange(len(sample))))
        broadcast_sample = queries.sparkSession.sparkContext.broadcast(sample)

        def search_brute_force(batches: Batches) -> Batches:
            for batch in batches:
                blocks = (
                    pa.table(batch.slice(start, STEP_ROWS))
                    for start in range(0, len(batch), STEP_ROWS)
                )
                matches = pa.concat_tables(
                    _search_block(rows, broadcast_sample.value, width, k)
                    for rows in blocks
                )
                yield from _local_top_k(matches, k).to_batches()

        ground_truth = _global_top_k(
            map_batches(self.rows, search_brute_force, MATCH_SCHEMA), k
        )
        query_vectors = to_unit_matrix(sample["vector"], width)
        required_probes = []
        for query, leaves in (
            ground_truth.groupBy("query").agg(collect_list("leaf")).collect()
        ):
            probe_order = enumerate(self.tree.value.best_bins(query_vectors[query]), 1)
            leaf_ranks = dict(
                islice(
                    ((leaf, rank) for rank, leaf in probe_order if leaf in leaves),
                    len(set(leaves)),
                )
            )
            required_probes += [leaf_ranks[leaf] for leaf in leaves]
        required_probes = np.array(required_probes or [1])
        num_probes = 1
        while np.mean(required_probes <= num_probes) < recall and num_probes < len(
            self.sizes
        ):
            num_probes = min(math.ceil(num_probes * WIDENING_FACTOR), len(self.sizes))
        return Calibration(num_probes, float(np.mean(required_probes <= num_probes)))

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return the top ``k`` rows in each query's best ``num_probes`` leaves; see :func:`find_nearest_neighbours`."""
        if not 0 < k <= self.max_k:
            raise ValueError(f"This index finds between 1 and {self.max_k} neighbours.")
        width = self.width
        tree = self.tree
        cell_rows = max(self.block_rows * 7 // 8, 1)
        broadcast_offsets = queries.sparkSession.sparkContext.broadcast(
            np.concatenate([[0], np.cumsum(self.sizes)])
        )

        def assign_cells(batches: Batches) -> Batches:
            for batch in batches:
                start, end = (
                    broadcast_offsets.value[batch["leaf"].to_numpy() + side]
                    for side in (0, 1)
                )
                positions = start + batch["node"].to_numpy() % (end - start)
                yield batch.append_column("cell", pa.array(positions // cell_rows))

        def route_queries(batches: Batches) -> Batches:
            leaf_offsets = broadcast_offsets.value.tolist()
            cell_range_type = pa.struct(
                {
                    "first": pa.int64(),
                    "last": pa.int64(),
                    "leaves": pa.list_(pa.int32()),
                }
            )
            for batch in batches:
                for start in range(0, len(batch), QUERY_BATCH_SIZE):
                    chunk = batch.slice(start, QUERY_BATCH_SIZE)
                    probe_orders = map(
                        tree.value.best_bins, to_unit_matrix(chunk["vector"], width)
                    )
                    cell_ranges = [
                        _plan_query_route(order, num_probes, k, leaf_offsets, cell_rows)
                        for order in probe_orders
                    ]
                    yield chunk.append_column(
                        "stops", pa.array(cell_ranges, pa.list_(cell_range_type))
                    )

        row_hash = xxhash64("vec_id", "vector")
        rows = self.rows.withColumn("node", row_hash)
        index_rows = map_batches(
            rows, assign_cells, f"{rows.schema.toDDL()}, cell long"
        ).withColumn("visitor", lit(False))
        # Routing is CPU-heavy on a small input, so Spark would create too few tasks without a repartition.
        repartitioned = Vectors.of(queries, width).usable.repartition(
            get_shuffle_partitions(queries.sparkSession), "vec_id"
        )
        unique_queries = repartitioned.distinct().withColumn("node", row_hash)
        routes = map_batches(
            unique_queries,
            route_queries,
            f"{unique_queries.schema.toDDL()}, {ROUTE_SCHEMA}",
        )
        query_rows = materialize(routes, "routes").select(
            *unique_queries.columns, inline("stops"), lit(True).alias("visitor")
        )
        query_rows = query_rows.withColumn(
            "cell", explode(sequence("first", "last"))
        ).drop("first", "last")
        cell_members = index_rows.unionByName(query_rows, allowMissingColumns=True)
        compare = partial(_search_block, width=width, k=k)
        matches = compare_in_tiles(
            cell_members,
            compare,
            MATCH_SCHEMA,
            self.block_rows,
            among_residents=False,
            order="leaf",
        )
        return _global_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Find the approximate ``k`` nearest ``embeddings`` per query; both inputs have ``vec_id`` and ``embedding``.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity. Ties are broken by the smaller id, and a query never matches its own id. Each query gets ``k``
    results unless there are fewer candidates. ``recall`` is the target fraction of true nearest neighbours.

    In both inputs, rows with a null id or a null, zero, non-finite or wrong-dimension vector are skipped,
    and duplicate rows count once. The result is empty if either input is empty.
    """
    index = TreeIndex.build(embeddings, max_k=k)
    return index.search(queries, k, index.calibrate(queries, k, recall).visits)


def _plan_query_route(
    probe_order: Iterator[int],
    num_probes: int,
    k: int,
    leaf_offsets: list[int],
    cell_rows: int,
) -> list[tuple]:
    """Return a query's cell ranges and the leaves to probe in each, adding probes if there are too few candidates."""
    leaves_by_range = defaultdict(list)
    num_candidates = 0
    for probe_idx, leaf in enumerate(probe_order):
        if probe_idx >= num_probes and num_candidates > k:
            break
        start = leaf_offsets[leaf]
        end = leaf_offsets[leaf + 1]
        num_candidates += end - start
        first, last = start // cell_rows, max(end - 1, start) // cell_rows
        # Only a leaf's first and last cells are shared with other leaves.
        for cell_range in {(first, first), (first + 1, last - 1), (last, last)}:
            leaves_by_range[cell_range].append(leaf)
    return [
        (first, last, leaves)
        for (first, last), leaves in leaves_by_range.items()
        if first <= last
    ]


def _search_block(rows: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows, restricted to its ``leaves`` if that column is present."""
    row_vectors = to_unit_matrix(rows["vector"], width)
    query_vectors = to_unit_matrix(queries["vector"], width)
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    similarities = np.full((len(queries), max(len(rows), k)), -np.inf)
    for query_idx, row_idx in _group_by_leaf(rows, queries):
        is_self_match = query_ids[query_idx, None] == row_ids[row_idx]
        similarities[np.ix_(query_idx, row_idx)] = np.where(
            is_self_match, -np.inf, query_vectors[query_idx] @ row_vectors[row_idx].T
        )
    kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
    query_idx, row_idx = np.nonzero(similarities > kth_similarity - FLOAT_TOLERANCE)

    # Rescore pair by pair so that identical vectors get identical scores and ties break deterministically.
    chunks = np.array_split(
        np.arange(len(query_idx)), len(query_idx) * width // MAX_PRODUCT_ENTRIES + 1
    )
    scores = np.concatenate(
        [
            (query_vectors[query_idx[chunk]] * row_vectors[row_idx[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    matches = {
        "query": queries["node"].take(query_idx),
        "query_id": query_ids[query_idx],
        "vec_id": row_ids[row_idx],
        "leaf": rows["leaf"].take(row_idx),
        "score": scores.clip(-1, 1),
    }
    return _local_top_k(pa.table(matches), k)


def _group_by_leaf(
    rows: pa.Table, queries: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each leaf, yield the indices of the queries that probe it and of the rows it contains."""
    if "leaves" not in queries.column_names:
        yield np.arange(len(queries)), np.arange(len(rows))
        return
    row_leaves = rows["leaf"].to_numpy()
    query_idx = pc.list_parent_indices(queries["leaves"]).to_numpy()
    probed_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
    for leaf in np.intersect1d(probed_leaves, row_leaves):
        yield query_idx[probed_leaves == leaf], np.flatnonzero(row_leaves == leaf)


def _local_top_k(matches: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches per query within one task."""
    sorted_matches = matches.sort_by(
        [("query", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    queries = sorted_matches["query"].to_numpy()
    return sorted_matches.filter(
        np.arange(len(queries)) - np.searchsorted(queries, queries) < k
    )


def _global_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query", "query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(window)).where(col("rank") <= k)
