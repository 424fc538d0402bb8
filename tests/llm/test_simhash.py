"""Tests SimHash fingerprints and near-duplicate groups against reference implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, unhex
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    compute_component_ids,
    table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tidewatch.llm import simhash
from tidewatch.llm.queries import simhash_duplicates


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_query_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.choice([1, 3, 4, 5, 300])) for _ in range(60)]
    texts += [
        f"{text.upper()} {generate_text(rng, rng.randrange(4))}" for text in texts * 2
    ] + EDGE_CASE_TEXTS
    create_texts_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    roots = compute_component_ids(fingerprints, find_close_pairs(fingerprints, 4))
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )
    assert_rows_equal(
        simhash_duplicates(spark, str(tmp_path)),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.mark.parametrize("distance", [0, 4])
def test_groups_match_brute_force_with_small_and_skewed_buckets(spark, distance):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(150)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(900)
    )
    fingerprints = [
        centre ^ mask
        for centre, mask in zip(centres * 4 + centres[:1] * 300, flip_masks)
    ]
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, "row long, node long", enumerate(nodes))
    groups_df = simhash.group_fingerprints(
        fingerprints_df, distance, cell_rows=16, block_rows=32
    )
    expected = compute_component_ids(
        nodes, find_close_pairs(dict(zip(nodes, nodes)), distance)
    )
    assert_rows_equal(groups_df.select("node", "root"), expected.items())


@pytest.mark.parametrize("cells", [1, 10**5, 10**8, 10**12])
def test_near_duplicates_share_a_bucket_at_any_corpus_size(cells):
    masks = simhash.build_band_masks(cells, 4)
    rng = random.Random(2)
    assert len(masks) <= simhash.MAX_BAND_MASKS
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)


def test_pivots_prune_nearly_all_distant_pairs():
    fingerprints, pivots = np.split(
        np.random.default_rng(3).integers(
            0, 2**64, 500 + simhash.NUM_PIVOTS, np.uint64
        ),
        [500],
    )
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    assert 500 <= simhash.filter_pairs_by_pivots(distances, distances, 4).sum() < 510


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    rows = [
        (3, "same"),
        (3, "same"),
        (None, "SAME"),
        (9, " same "),
        (None, "alone"),
        (5, None),
        (6, ""),
        (3, "other"),
    ]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    expected_groups = [
        (3, 3),
        (3, 3),
        (None, 3),
        (9, 3),
        (None, None),
        (5, 5),
        (6, 5),
        (3, 3),
    ]
    assert_rows_equal(
        simhash.group_simhash_duplicates(docs_df).drop("fingerprint"), expected_groups
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(3, "same"), (None, "alone"), (5, None), (3, "other")],
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_utf8_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61ff")).cast("string").alias("text")
    )
    assert simhash.group_simhash_duplicates(
        invalid_utf8_df
    ).first().fingerprint % 2**64 == plain_fingerprint("a�")
    assert_rows_equal(simhash.drop_near_duplicates(create_texts_df(spark, [])), [])
