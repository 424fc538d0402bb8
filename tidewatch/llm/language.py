"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. An n-gram's vector is the product of its letters' vectors,
each rotated by its position, which makes it nearly orthogonal to that of any other n-gram. A text's profile
is the sum of the vectors of its distinct n-grams, and a language's prototype is the sum of its texts'
profiles. A text is assigned to the prototype with the highest cosine similarity. Vectors are stored as bits,
so multiplication is XOR.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, posexplode, struct

from tidewatch.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    iter_text_chunks,
    clean_text_col,
)
from tidewatch.llm.vectors import normalise_rows

UNDETERMINED = "und"

# More labels than this indicate bad input, such as the wrong column. Also limits the collect and broadcast size.
MAX_LANGUAGES = 1000

CODE_POINT_BITS = 21
NGRAM_SIZE = 3

# Maximum number of bit vectors that can be summed without overflowing uint8.
BUNDLE_ROWS = 255


def build_trigram_profile(text: str, dimensions: int) -> np.ndarray:
    """Return the sum of the text's distinct trigram vectors, or a zero vector if it has no letters.

    Text is lowercased and each run of non-word characters collapses to one space. Trigrams are deduplicated,
    so a heavily repeated phrase does not dominate the profile.
    """
    if not any(map(str.isalpha, text)):
        return np.zeros(dimensions)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = _build_word_char_mask()[codes]
    codes = np.where(in_word, codes, ord(" "))[
        in_word | np.append(True, in_word[:-1])
    ].astype(np.int64)
    num_windows = len(codes) - NGRAM_SIZE + 1
    ngrams = _sorted_unique(
        sum(
            codes[pos : pos + num_windows] << CODE_POINT_BITS * pos
            for pos in range(NGRAM_SIZE)
        )
    )
    ngram_codes = (
        ngrams >> CODE_POINT_BITS * np.arange(NGRAM_SIZE)[:, None]
        & 2**CODE_POINT_BITS - 1
    )

    alphabet = _sorted_unique(ngram_codes.ravel())
    vectors = np.stack(
        [_build_rotated_vectors(code, dimensions) for code in alphabet.tolist()], axis=1
    )
    indices = np.searchsorted(alphabet, ngram_codes)
    negative_counts = np.zeros(dimensions, np.int64)
    for start in range(0, len(ngrams), BUNDLE_ROWS):
        ngram_vectors = np.bitwise_xor.reduce(
            vectors[
                np.arange(NGRAM_SIZE)[:, None], indices[:, start : start + BUNDLE_ROWS]
            ]
        )
        negative_counts += np.unpackbits(ngram_vectors, axis=1).sum(
            axis=0, dtype=np.uint8
        )
    return len(ngrams) - 2.0 * negative_counts


@dataclass(frozen=True)
class LanguageModel:
    """A classifier holding alphabetically sorted ``languages`` and a unit-length row of ``prototypes`` for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = 4096) -> LanguageModel:
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``. Rows are not deduplicated."""
        if dimensions < 8 or dimensions % 8:
            raise ValueError("The dimensions must be a positive multiple of 8.")
        labelled_df = docs.where(isnotnull("lang")).select(
            clean_text_col().alias("text"), col("lang").cast("string")
        )
        if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")

        def sum_profiles(batches: Batches) -> Batches:
            sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(dimensions))
            for chunk in iter_text_chunks(batches):
                for text, language in zip(
                    chunk["text"].to_pylist(), chunk["lang"].to_pylist()
                ):
                    sums[language] += build_trigram_profile(text, dimensions)
            for language, total in sums.items():
                if total.any():
                    yield pa.record_batch(
                        {"lang": [language], "bundle": [total.astype(np.int64)]}
                    )

        totals = (
            map_batches(labelled_df, sum_profiles, "lang string, bundle array<long>")
            .select("lang", posexplode("bundle").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by([("lang", "ascending"), ("dimension", "ascending")])
        )
        prototypes = np.asarray(totals["value"], np.float64).reshape(-1, dimensions)
        return cls(
            tuple(totals["lang"].unique().to_pylist()), normalise_rows(prototypes)
        )

    def identify(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns, ``lang_pred`` for each full ``text``, and a cosine ``score`` in [0, 1].

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
        Ties go to the first language. No other columns are read. Empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_chunk(texts: pa.Array) -> list[tuple]:
            return list(zip(*map(broadcast_model.value.nearest, texts.to_pylist())))

        return map_texts(docs, predict_chunk, "lang_pred string, score double", keep)

    def accepted(
        self,
        docs: DataFrame,
        wanted: Sequence[str] | None = None,
        min_score: float = 0.04,
    ) -> DataFrame:
        """Filter to rows predicted to be in a ``wanted`` language, by default any language in the model.

        A null ``lang`` is filled with the prediction. The default ``min_score`` is just above the chance-level
        score of a text that has nothing in common with any language.
        """
        packed_df = docs.select("text", struct("*").alias("doc"))
        is_wanted = col("lang_pred").isin(
            *(self.languages if wanted is None else wanted)
        )
        filtered_df = self.identify(packed_df, keep=["doc"]).where(
            is_wanted & (col("score") >= min_score)
        )
        labelled_doc = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
        return filtered_df.select(labelled_doc.alias("doc")).select("doc.*")

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the predicted language and score for a single text."""
        profile = build_trigram_profile(text, self.prototypes.shape[1])
        if not self.languages or not profile.any():
            return UNDETERMINED, 0.0
        similarities = self.prototypes @ normalise_rows(profile)
        return self.languages[similarities.argmax()], min(
            max(float(similarities.max()), 0.0), 1.0
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


@cache
def _build_word_char_mask() -> np.ndarray:
    """Return a mask over all code points that is true for letters and marks, such as accents and vowel signs."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)


@lru_cache(2**14)
def _build_rotated_vectors(code: int, dimensions: int) -> np.ndarray:
    """Return a letter's bit-packed vector for each n-gram position, derived deterministically from its code point."""
    bits = np.unpackbits(
        np.frombuffer(
            hashlib.shake_128(chr(code).encode()).digest(dimensions // 8), np.uint8
        )
    )
    return np.stack([np.packbits(np.roll(bits, pos)) for pos in range(NGRAM_SIZE)])
