"""Tests for n-gram hypervector profiles and language identification on held-out documents."""

from __future__ import annotations

import random
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    generate_text,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tidewatch.llm.language import LanguageModel, build_trigram_profile
from tidewatch.llm.queries import languages

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Syllables for two synthetic languages.
SYLLABLES = {"north": "ka lo mi ter sun", "south": "ña ré gui zo qué"}


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]


@pytest.mark.parametrize(
    ("one", "other", "shared"),
    [
        ("abcd", "abcd", 4),
        ("abcd", "dcba", 0),
        ("abcd", "ABC, 12", 2),
        ("ab ab ab", "ab", 2),
        ("x", "x", 1),
    ],
)
def test_profile_dot_product_estimates_shared_trigram_count(one, other, shared):
    assert build_trigram_profile(one, 2**16) @ build_trigram_profile(
        other, 2**16
    ) / 2**16 == pytest.approx(shared, abs=0.1)


def test_profile_does_not_truncate_long_text():
    words = [chr(0x4E00 + index) + chr(0x5E00 + index) for index in range(1000)]
    profile = build_trigram_profile(" ".join(words), 2**16)
    assert profile @ profile / 2**16 == pytest.approx(2999, rel=0.03)
    assert profile @ build_trigram_profile(
        " ".join(words[-30:]), 2**16
    ) / 2**16 == pytest.approx(89, abs=10)


def test_held_out_accuracy(spark, stored_data):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(stored_data / "sf0.01/documents.parquet").to_pylist()
    }
    rows = collect_records(languages(spark, str(stored_data / "sf0.01")))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, examples):
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, *_ in examples]
    rows = [
        (doc_id, text, "leaked" if held_out[doc_id] else lang)
        for doc_id, text, lang in examples
    ]
    table(spark, LABELLED_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(doc_id, held_out[doc_id], lang) for doc_id, _, lang in examples]
    assert_rows_equal(languages(spark, str(tmp_path)).drop("score"), expected)


def test_edge_case_rows(spark, examples):
    edge_cases = [
        (1, None, "mute"),
        (2, "", None),
        (3, "12 ² Ⅷ _ ́", "mute"),
        (None, "kalo miter " * 50_000, None),
    ]
    edge_cases += [
        (4, "ñaré guizo", "north"),
        (4, "ñaré guizo", "north"),
        (5, "совсем другой язык", None),
    ]
    model = LanguageModel.fit(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, examples + edge_cases))
    )
    docs = with_conflicting_columns(table(spark, LABELLED_SCHEMA, edge_cases))
    assert model.languages == ("north", "south")
    assert_rows_equal(
        model.identify(docs.where("doc_id < 4")),
        [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)],
    )
    accepted_df = model.accepted(docs)
    assert accepted_df.columns == docs.columns
    assert_rows_equal(
        accepted_df.select("doc_id", "lang", "score"),
        [(None, "north", "extra")] + [(4, "north", "extra")] * 2,
    )
    assert model.accepted(docs, wanted=["north"]).count() == 1


def test_tie_breaking_and_empty_input(spark):
    tied_model = LanguageModel.fit(
        table(spark, LABELLED_SCHEMA, [(1, "same", "b"), (2, "same", "a")])
    )
    assert tied_model.nearest("same") == ("a", pytest.approx(1))
    empty_df = table(spark, LABELLED_SCHEMA, [])
    assert LanguageModel.fit(empty_df).nearest("same") == ("und", 0.0)
    assert (
        tied_model.identify(empty_df).count()
        == LanguageModel.fit(empty_df).accepted(empty_df).count()
        == 0
    )
