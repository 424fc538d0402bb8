"""Tests that the word cache reduces repeated encoding without changing token IDs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.llm import word_cache
from tidewatch.llm.word_cache import MAX_CACHED_WORD_BYTES, WordCache

# Synthetic data: words that differ only in padding, and words at and above the maximum cacheable length.
WORDS = st.sampled_from(
    [
        "",
        " ",
        "a",
        "a ",
        "a\x00",
        "é",
        "😀",
        *(char * MAX_CACHED_WORD_BYTES for char in "aé"),
    ]
)


def code_points(words: list[str]) -> list[bytes]:
    return [word.encode("utf-32-le") for word in words]


def assert_cached_ids_match(cache: WordCache, batches: list[list[list[str]]]) -> None:
    for texts in batches:
        actual = cache.ids(pa.array(texts, pa.list_(pa.string())))
        assert actual.to_pylist() == [list(map(ord, "".join(words))) for words in texts]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.lists(WORDS, max_size=5), max_size=3), max_size=6),
    st.integers(0, 9),
)
def test_returns_correct_ids_at_any_capacity(batches, capacity):
    assert_cached_ids_match(WordCache(code_points, capacity), batches)


def test_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        word_cache, "HASH_FACTORS", np.zeros_like(word_cache.HASH_FACTORS)
    )
    assert_cached_ids_match(
        WordCache(code_points), [[["a", "b"]], [["b", "c", "a"]], [["c"], ["d", "b"]]]
    )


def test_full_cache_evicts_newest_words_and_returns_correct_ids():
    cache_misses = []

    def encode(words: list[str]) -> list[bytes]:
        cache_misses.extend(words)
        return [word.encode("utf-32-le") for word in words]

    cache = WordCache(encode, capacity=3)
    for texts in ([["a", "bc"], []], [["a", "d", "a"]], [["e"], ["a", "d"]], [["d"]]):
        assert cache.ids(pa.array(texts)).to_pylist() == [
            list(map(ord, "".join(words))) for words in texts
        ]
    assert cache_misses == ["a", "bc", "d", "e", "d"]
