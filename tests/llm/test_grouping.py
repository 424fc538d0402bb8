"""Tests that tiling compares each pair in a cell once and connected components are independent of partitioning."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest

from tests.llm.support import compute_component_ids, table
from tests.support import assert_rows_equal, collect_tuples
from tidewatch.llm.components import with_component_root
from tidewatch.llm.sampling import bounded_sample
from tidewatch.llm.tiles import compare_in_tiles


@pytest.mark.parametrize("among_residents", [True, False])
@pytest.mark.parametrize("step_rows", [5, 1000])
def test_skewed_cell_is_split_without_missing_or_duplicate_pairs(
    spark, among_residents, step_rows
):
    members = [
        (node, 0 if node < 150 else node % 7, node % 3 == 0) for node in range(200)
    ]
    members += [(200, 8, True), (201, 9, False)]

    def generate_pairs(residents: pa.Table, candidates: pa.Table) -> pa.Table:
        nodes = residents["node"].to_pylist()
        pairs = list(
            combinations(nodes, 2)
            if candidates is residents
            else product(nodes, candidates["node"].to_pylist())
        )
        columns = [
            list(map(min, pairs)),
            list(map(max, pairs)),
            [len(residents) + len(candidates)] * len(pairs),
        ]
        return pa.table(
            [pa.array(column, pa.int64()) for column in columns],
            ["low", "high", "rows"],
        )

    members_df = table(spark, "node long, cell int, visitor boolean", members)
    options = {"among_residents": among_residents, "step_rows": step_rows}
    pairs_df = compare_in_tiles(
        members_df, generate_pairs, "low long, high long, rows long", 16, **options
    )
    expected = [
        (left[0], right[0])
        for left, right in combinations(members, 2)
        if left[1] == right[1]
        and (left[2] != right[2] or (among_residents and not left[2]))
    ]
    actual = collect_tuples(pairs_df)
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert max(row[2] for row in actual) < 60


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_chain_and_star_components_are_merged_across_tasks(spark, links_per_task):
    nodes = random.Random(1).sample(range(-1000, 1000), 500)
    edges = [
        *zip(nodes[:200], nodes[1:201]),
        *((nodes[250], node) for node in nodes[250:450]),
        (nodes[1], nodes[0]),
    ]
    components_df = with_component_root(
        table(spark, "node long", zip(nodes)),
        table(spark, "src long, dst long", edges),
        links_per_task,
    )
    assert_rows_equal(components_df, compute_component_ids(nodes, edges).items())


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        collect_tuples(
            bounded_sample(spark.range(0, 5000, 1, num_partitions), 5000, 40)
        )
        for num_partitions in (1, 7)
    )
    assert len(sample_a) == 40 and sample_a == sample_b
