"""Tests that near-duplicate embedding groups match a brute-force all-pairs comparison."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    INVALID_VECTORS,
    compute_cosine_matrix,
    compute_component_ids,
    table,
    create_embeddings_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tidewatch.llm.embedding_dedup import group_embedding_duplicates
from tidewatch.llm.queries import embedding_duplicates
from tidewatch.llm.sql import EMBEDDING_DUPLICATES


def generate_near_duplicate_vectors() -> np.ndarray:
    """Generate pairs and chains around the threshold, exact duplicates, and a cluster with a third of the rows."""
    rng = np.random.default_rng(0)
    base = rng.standard_normal((150, 64))
    first_hop = base + 0.47 * rng.standard_normal(base.shape)
    second_hop = first_hop + 0.4 * rng.standard_normal(base.shape)
    dense_cluster = base[0] + 0.25 * rng.standard_normal((250, 64))
    return rng.permutation(
        np.vstack([base, first_hop, second_hop, dense_cluster, base[:20], base[:20]])
    ).astype(np.float32)


@pytest.mark.parametrize(
    "options", [{"cell_rows": 16, "block_rows": 40}, {"cell_rows": 8, "reach": np.inf}]
)
def test_edges_across_cells_and_blocks_are_counted_once(spark, options):
    vectors = generate_near_duplicate_vectors()
    adjacency = compute_cosine_matrix(vectors) >= 0.9
    roots = compute_component_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert_rows_equal(
        group_embedding_duplicates(
            create_embeddings_df(spark, enumerate(vectors.tolist())), **options
        ),
        expected,
    )


def test_query_matches_sql(spark, stored_data, tmp_path):
    vectors = [
        *generate_near_duplicate_vectors()[:300].tolist(),
        None,
        [0.0] * 64,
        [float("nan")] * 64,
        [None] + [1.0] * 63,
    ]
    create_embeddings_df(spark, enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    for data_dir in (tmp_path, stored_data / "sf0.001"):
        with duckdb.connect() as connection:
            connection.register(
                "embeddings",
                spark.read.parquet(f"{data_dir}/embeddings.parquet").toArrow(),
            )
            assert_rows_equal(
                embedding_duplicates(spark, str(data_dir)),
                pa.table(connection.sql(EMBEDDING_DUPLICATES)),
            )


def test_edge_case_rows(spark):
    ones, orthogonal = [1.0] * 16, [1.0, -1.0] * 8
    rows = [
        (20, ones),
        (21, [1e-30] * 16),
        (22, orthogonal),
        (22, orthogonal),
        (None, ones),
        *enumerate(INVALID_VECTORS),
    ]
    expected = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (22, 1, 22, True),
        (None, 0, None, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(len(INVALID_VECTORS))]
    assert_rows_equal(
        group_embedding_duplicates(
            with_conflicting_columns(create_embeddings_df(spark, rows))
        ),
        expected,
    )


def test_extreme_magnitudes(spark):
    df = table(
        spark,
        "vec_id long, embedding array<double>",
        [(1, [1e300, 2e300]), (2, [1e-300, 2e-300])],
    )
    assert_rows_equal(
        group_embedding_duplicates(df), [(1, 1, 1, True), (2, 1, 1, False)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_valid_embeddings(spark, rows):
    assert_rows_equal(
        group_embedding_duplicates(create_embeddings_df(spark, rows)),
        [(row[0], 0, row[0], True) for row in rows],
    )
