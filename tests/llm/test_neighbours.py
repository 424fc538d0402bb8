"""Tests that tree search meets its calibrated recall and matches brute force when visiting every leaf."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    INVALID_VECTORS,
    compute_cosine_matrix,
    create_embeddings_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples
from tidewatch.llm.kmeans_tree import KMeansTree
from tidewatch.llm.neighbours import TreeIndex, find_nearest_neighbours
from tidewatch.llm.queries import nearest_embeddings
from tidewatch.llm.vectors import normalise_rows


def find_reference_neighbours(vectors: np.ndarray, step: int) -> list[tuple]:
    scores, rows = compute_cosine_matrix(vectors), []
    for query in range(0, len(vectors), step):
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores[query], kind="stable").tolist()
            if vec_id != query
        ]
        rows += [
            (query, rank, vec_id, float(scores[query, vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:5], 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_best_bins_starts_at_assigned_leaf_and_visits_all_leaves():
    points = normalise_rows(np.random.default_rng(0).standard_normal((2000, 8)))
    tree = KMeansTree(points, branching=4, leaf_points=10)
    assert tree.leaves > 200
    for point, leaf in zip(points[:20], tree.leaf_of(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaves)
        )


def test_query_meets_recall_target_with_exact_scores(spark, stored_data):
    embeddings = pq.read_table(stored_data / "sf0.1/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    actual = collect_tuples(nearest_embeddings(spark, str(stored_data / "sf0.1")))
    expected = find_reference_neighbours(vectors, 50)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    scores = compute_cosine_matrix(vectors)
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual], abs=1e-14
    )


def test_calibration_generalises_to_unseen_queries_and_prunes_most_leaves(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((40, 16)).repeat(100, 0)
        + 0.4 * rng.standard_normal((4000, 16))
    ).astype("f4")
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = TreeIndex.build(embeddings_df, leaf_points=8, sample_rows=1000)
    calibration = index.calibrate(
        embeddings_df.where("vec_id % 10 = 1"), 5, recall=0.95, sample_queries=200
    )
    assert (
        index.sizes.sum() == 4000
        and calibration.recall >= 0.95
        and 1 < calibration.visits < len(index.sizes) / 8
    )
    actual = collect_tuples(
        index.search(embeddings_df.where("vec_id % 10 = 0"), 5, calibration.visits)
    )
    assert recall(actual, find_reference_neighbours(vectors, 10)) >= 0.9


@pytest.mark.parametrize("max_k", [5, 500])
def test_splits_duplicate_vectors_into_blocks_and_breaks_ties_by_lowest_id(
    spark, max_k
):
    vectors = np.random.default_rng(2).standard_normal((600, 16)).astype("f4")
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = TreeIndex.build(embeddings_df, max_k=max_k, block_rows=48)
    assert_rows_equal(
        index.search(embeddings_df.where("vec_id % 5 = 0"), 5, len(index.sizes)),
        find_reference_neighbours(vectors, 5),
    )


def test_handles_edge_case_rows(spark):
    ones, opposite = [1.0] * 16, [-2.0] * 16
    rows = [
        (20, ones),
        (20, ones),
        (21, opposite),
        (22, opposite),
        (None, ones),
        *enumerate(INVALID_VECTORS),
    ]
    embeddings_df = with_conflicting_columns(create_embeddings_df(spark, rows))
    expected = [
        (20, 1, 21, -1),
        (20, 2, 22, -1),
        (21, 1, 22, 1),
        (21, 2, 20, -1),
        (22, 1, 21, 1),
        (22, 2, 20, -1),
    ]
    assert_rows_equal(find_nearest_neighbours(embeddings_df, embeddings_df), expected)


def test_returns_no_neighbours_for_empty_input_or_self_match(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    for embeddings_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert_rows_equal(find_nearest_neighbours(embeddings_df, queries_df), [])
