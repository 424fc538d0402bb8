"""Tests that the plain-word fast path matches the tokenizer's IDs and is skipped where they would differ."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tidewatch.llm.plain_words import TRAILING_PUNCTUATION, LETTERS, PlainWordEncoder
from tidewatch.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from tidewatch.llm.token_files import TextEncoder

# Synthetic fragments that must exclude a word from the fast path, such as accents, digits and special tokens.
EDGE_CASE_FRAGMENTS = [
    "́",
    "İ",
    "Σ",
    "'s",
    "7",
    "^",
    " ",
    "\x00",
    "<|endoftext|>",
    "</w>",
]


def load(name: str = WORD_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


@pytest.fixture(scope="module")
def assert_same_ids():
    tokenizer = load()
    encoder = TextEncoder(get_tokenizer_path(WORD_TOKENIZER), drops_spacing=True)

    def assert_matches_tokenizer(texts: list[str]) -> None:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    return assert_matches_tokenizer


def test_accepts_only_plain_words():
    accepted = ["word", "Größe,", "Слово?"]
    rejected = ["", ".", "a..", "a.b", "it's", "İzmir", "é", "a1", "a\n"]
    assert PlainWordEncoder.of(load()).accepts(accepted + rejected) == [True] * len(
        accepted
    ) + [False] * len(rejected)


def test_all_letter_and_punctuation_pairs_match_tokenizer(assert_same_ids):
    assert_same_ids(
        [
            " ".join(first + second for second in LETTERS + TRAILING_PUNCTUATION)
            for first in LETTERS
        ]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"theTHEéßЯ   \n", *TRAILING_PUNCTUATION, *EDGE_CASE_FRAGMENTS]
        ),
        max_size=60,
    ).map("".join)
)
def test_mixed_plain_and_fallback_words_match_tokenizer(assert_same_ids, text):
    assert_same_ids([text, text.swapcase()])


def test_disables_fast_path_for_incompatible_tokenizers():
    with_added_token = load()
    without_punctuation_split = load()
    with_added_token.add_tokens(["kalomi"])
    without_punctuation_split.pre_tokenizer = Sequence(
        [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    assert [
        PlainWordEncoder.of(tokenizer)
        for tokenizer in (
            with_added_token,
            without_punctuation_split,
            load("byte_bpe_50k.json"),
        )
    ] == [None] * 3
