"""Tests that k-NN voting matches brute force and classifies the quality of held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tidewatch.llm.quality import QualityModel
from tidewatch.llm.queries import quality_scores
from tidewatch.llm.vectors import normalise_rows

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic data: prose at even IDs, and the same text in upper case with a trailing "!" at odd IDs.
TEXTS = [
    transform(generate_text(random.Random(seed), 40))
    for seed in range(60)
    for transform in (str, lambda text: f"{text.upper()}!")
]


def test_held_out_accuracy(spark, stored_data):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(stored_data / "sf0.1/labels.parquet").to_pylist()
    }
    rows = [
        row
        for row in collect_records(quality_scores(spark, str(stored_data / "sf0.1")))
        if row["held_out"]
    ]
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if true_labels.get(row["doc_id"]) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    for name, flip in (("true", 0), ("false", 1)):
        labels = [
            (
                doc_id,
                (doc_id + 1 + flip * (zlib.crc32(str(doc_id).encode()) % 5 == 0)) % 2,
            )
            for doc_id in range(len(TEXTS))
        ]
        create_texts_df(spark, TEXTS).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        table(spark, LABELS_SCHEMA, labels).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
    assert_rows_equal(
        quality_scores(spark, f"{tmp_path}/true"),
        quality_scores(spark, f"{tmp_path}/false"),
    )


def test_votes_match_brute_force_knn():
    rng = np.random.default_rng(0)
    examples, queries = (
        normalise_rows(rng.standard_normal((num_rows, 8))) for num_rows in (3000, 1500)
    )
    labels = rng.integers(0, 2, 3000).astype(float)
    expected = []
    for similarities in queries @ examples.T:
        nearest = np.argsort(-similarities)[:7]
        expected.append(np.average(labels[nearest], weights=similarities[nearest]))
    assert QualityModel(None, None, examples, labels).vote(queries, 7) == pytest.approx(
        expected
    )


def test_vote_includes_ties_and_falls_back_to_mean_label():
    model = QualityModel(
        None,
        None,
        np.array([[1.0, 0, 0]] * 4 + [[0, 1.0, 0]]),
        np.array([1.0, 0, 0, 0, 1]),
    )
    assert model.vote(np.array([[1.0, 0, 0], [0, 0, 1.0]]), 1) == pytest.approx(
        [0.25, 0.4]
    )


def test_handles_edge_case_rows_and_respects_max_examples(spark):
    rows = [*enumerate(TEXTS + EDGE_CASE_TEXTS), (None, TEXTS[0]), (1, TEXTS[1])]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(len(TEXTS) + 2)] + [
        (None, 1),
        (0, None),
        (0, 1),
        (2, 7),
        (999, 0),
    ]
    model = QualityModel.fit(
        docs_df,
        with_conflicting_columns(table(spark, LABELS_SCHEMA, labels)),
        max_examples=70,
    )
    assert len(model.examples) == 70
    scores = collect_records(model.score(docs_df, neighbours=5, keep=["text"]))
    assert len(scores) == len(rows) and all(0 <= row["score"] <= 1 for row in scores)
    assert all(
        (row["score"] > 0.5) == row["text"].islower()
        for row in scores
        if row["text"] in TEXTS
    )


def test_handles_empty_labels_and_empty_input(spark):
    empty_df = create_texts_df(spark, [])
    model = QualityModel.fit(empty_df, table(spark, LABELS_SCHEMA, []))
    assert_rows_equal(
        model.score(create_texts_df(spark, ["text", None])), [(0, 0.5), (1, 0.5)]
    )
    assert_rows_equal(model.score(empty_df), [])
