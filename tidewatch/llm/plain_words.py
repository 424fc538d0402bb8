"""A tokenizer fast path for words made of letters and at most one trailing punctuation mark.

Most tokenization time goes into normalisation and pre-tokenization, which for these words only map each letter
and split off the punctuation. The character mapping is therefore computed once, and the words are passed
directly to the tokenizer's BPE model.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tidewatch.llm.word_cache import ID_BYTES

# Common Latin and Cyrillic letters. None of them has a context-dependent form.
LETTERS = "".join(
    filter(str.isalpha, map(chr, chain(range(0x180), range(0x400, 0x460))))
)
TRAILING_PUNCTUATION = ".,;:!?"

WORDS_PER_CALL = 256


class PlainWordEncoder:
    """Encodes plain words for a tokenizer that ends the last token of every word with ``suffix``."""

    def __init__(self, tokenizer: Tokenizer, suffix: str) -> None:
        def normalise_char(char: str) -> str:
            return "".join(
                tokenizer.encode(char, add_special_tokens=False).tokens
            ).removesuffix(suffix)

        self._letters = "".join(
            letter for letter in LETTERS if suffix not in normalise_char(letter)
        )
        self._spellings = {
            ord(letter): normalise_char(letter) for letter in self._letters
        }
        self._spellings |= {
            ord(punct): f" {normalise_char(punct)}" for punct in TRAILING_PUNCTUATION
        } | {ord(" "): " "}
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._ends_word = np.array([(token or "").endswith(suffix) for token in tokens])
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = WhitespaceSplit()

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> PlainWordEncoder | None:
        """Return an encoder if it matches the tokenizer's ids on test words for every supported character, else None."""
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if not suffix or any(
            not token.strip(LETTERS + TRAILING_PUNCTUATION) for token in added_tokens
        ):
            return None
        encoder = cls(tokenizer, suffix)
        test_words = [
            f"{letter}a{letter}{punct}"
            for letter, punct in zip(
                encoder._letters, cycle(["", *TRAILING_PUNCTUATION])
            )
        ]
        expected = [
            np.array(tokenizer.encode(word, add_special_tokens=False).ids, np.int32)
            for word in test_words
        ]
        return (
            encoder
            if list(encoder.encode(test_words)) == [ids.tobytes() for ids in expected]
            else None
        )

    def accepts(self, words: list[str]) -> list[bool]:
        pattern = f"^[{self._letters}]+[{TRAILING_PUNCTUATION}]?$"
        return (
            pc.match_substring_regex(pa.array(words, pa.string()), pattern)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def encode(self, words: list[str]) -> Iterator[bytes]:
        """Yield each word's token ids, packed as 32-bit integers. Words must pass :meth:`accepts`."""
        for offset in range(0, len(words), WORDS_PER_CALL):
            batch = words[offset : offset + WORDS_PER_CALL]
            (encoding,) = self._merger.encode_batch_fast(
                [" ".join(batch).translate(self._spellings)]
            )
            ids = np.array(encoding.ids, np.int32)
            # The tokenizer treats trailing punctuation as a separate word.
            cumulative_word_counts = np.cumsum(
                [1 + (word[-1] in TRAILING_PUNCTUATION) for word in batch]
            )
            end_offsets = (
                np.searchsorted(np.cumsum(self._ends_word[ids]), cumulative_word_counts)
                + 1
            ) * ID_BYTES
            packed = ids.tobytes()
            yield from [
                packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
            ]
