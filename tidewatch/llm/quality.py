"""Document quality scoring by weighted k-nearest neighbours in a latent semantic space.

A text's terms are its words and word shapes, such as ``Aa.`` or ``A!``, hashed into a fixed number of features
and weighted by TF-IDF. Additional features encode length, lexical diversity and the rate of consecutive
repeated words. A truncated singular value decomposition of the labelled texts gives the latent space
(Deerwester et al., 1990). Their latent vectors are broadcast, and every document is compared with all of them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from tidewatch.llm.sampling import bounded_sample
from tidewatch.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    iter_text_chunks,
    clean_text_col,
)
from tidewatch.llm.vectors import iter_block_products, normalise_rows
from tidewatch.llm.word_cache import WordCache

NUM_WORD_FEATURES = 1536
NUM_SHAPE_FEATURES = 512
NUM_TERM_FEATURES = NUM_WORD_FEATURES + NUM_SHAPE_FEATURES

# Length, diversity and repetition each use NUM_BINS bins, weighted by BIN_WEIGHT relative to the whole TF-IDF vector.
NUM_BINS = 16
BIN_WEIGHT = 0.5
NUM_FEATURES = NUM_TERM_FEATURES + 3 * NUM_BINS

MAX_CACHED_WORDS = 200_000

# Cosine similarities that differ by less than this are treated as tied.
FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: IDF weights (``rarity``), the latent ``basis``, and projected ``examples`` with their ``labels``."""

    rarity: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 8192,
        dimensions: int = 64,
        seed: int = 0,
    ) -> QualityModel:
        """Fit the model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

        Document frequencies come from all documents. The latent space and the k-NN examples come from at most
        ``max_examples`` labelled documents, which bounds the data collected or broadcast.

        Labels that are null, neither 0 nor 1, or have no matching document are ignored. For duplicate ids,
        labels are averaged and the lexicographically greatest text is used.
        """
        idf = _compute_idf(docs)
        doc_labels = (
            labels.where(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = bounded_sample(
            doc_labels, doc_labels.count(), max_examples, seed
        )
        texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        word_cache = WordCache(_hash_word_terms, MAX_CACHED_WORDS)

        def extract_features(chunk: pa.Array) -> list[list[bytes]]:
            return [
                [row.tobytes() for row in _build_term_vectors(chunk, word_cache, idf)]
            ]

        sample = (
            map_texts(texts, extract_features, "terms binary", ["doc_id", "label"])
            .toArrow()
            .sort_by("doc_id")
        )
        features = np.frombuffer(
            b"".join(sample["terms"].to_pylist()), np.float32
        ).reshape(-1, NUM_FEATURES)
        basis = _compute_top_singular_vectors(
            features, dimensions, np.random.default_rng(seed)
        )
        examples = normalise_rows((features @ basis).astype(np.float64))
        return cls(idf, basis.astype(np.float64), examples, sample["label"].to_numpy())

    def score(
        self, docs: DataFrame, neighbours: int = 15, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns and a ``score`` from 0 to 1 for each full ``text``; higher is better.

        The score is the mean label of the nearest examples, including ties at the cutoff, weighted by cosine
        similarity. Null text is scored as an empty string. A text with no similar example gets the overall mean
        label, or 0.5 if the model has no examples. No other column is read. Empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        word_cache = WordCache(_hash_word_terms, MAX_CACHED_WORDS)

        def score_texts(texts: pa.Array) -> list[np.ndarray]:
            model = broadcast_model.value
            return [
                model.vote(
                    normalise_rows(
                        _build_term_vectors(texts, word_cache, model.rarity)
                        @ model.basis
                    ),
                    neighbours,
                )
            ]

        return map_texts(docs, score_texts, "score double", keep)

    def vote(self, latent_vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Score unit-length latent vectors by a similarity-weighted vote of their nearest examples."""
        if not len(self.labels):
            return np.full(len(latent_vectors), 0.5)
        kth_idx = -min(neighbours, len(self.labels))
        scores = []
        for similarities in iter_block_products(latent_vectors, self.examples):
            kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, [kth_idx]]
            row_idx, neighbour_idx = np.nonzero(
                similarities
                >= np.maximum(kth_similarity - FLOAT_TOLERANCE, FLOAT_TOLERANCE)
            )
            weights = similarities[row_idx, neighbour_idx]
            weight_sums = np.bincount(row_idx, weights, len(similarities))
            weighted_label_sums = np.bincount(
                row_idx, weights * self.labels[neighbour_idx], len(similarities)
            )
            scores.append(
                np.divide(
                    weighted_label_sums,
                    weight_sums,
                    out=np.full(len(similarities), self.labels.mean()),
                    where=weight_sums > 0,
                )
            )
        return np.concatenate(scores)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term feature over all documents."""

    def count_doc_freqs(batches: Batches) -> Batches:
        word_cache = WordCache(_hash_word_terms, MAX_CACHED_WORDS)
        doc_freqs = np.zeros(NUM_TERM_FEATURES + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            doc_freqs += np.append(
                np.count_nonzero(
                    _count_terms(_extract_term_indices(chunk["text"], word_cache)),
                    axis=0,
                ),
                len(chunk),
            )
        yield pa.record_batch({"term": np.arange(len(doc_freqs)), "holders": doc_freqs})

    partial_counts = map_batches(
        docs.select(clean_text_col().alias("text")),
        count_doc_freqs,
        "term long, holders long",
    )
    # The extra last entry holds the total document count.
    doc_freqs = np.zeros(NUM_TERM_FEATURES + 1)
    for term, total in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = total
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


@lru_cache(2**16)
def _char_shape(letter: str) -> str:
    return (
        "A"
        if letter.isupper()
        else "a" if letter.isalpha() else "0" if letter.isdigit() else letter
    )


def _hash_word_terms(words: list[str]) -> Iterator[bytes]:
    for word in words:
        normalised = word.strip(punctuation).lower()
        shape = "".join(
            [char_class for char_class, _ in groupby(map(_char_shape, word))]
        )
        term_indices = [
            crc32(normalised.encode()) % NUM_WORD_FEATURES,
            NUM_WORD_FEATURES + crc32(shape.encode()) % NUM_SHAPE_FEATURES,
        ]
        yield array("i", term_indices if word else []).tobytes()


def _extract_term_indices(texts: pa.Array, words: WordCache) -> pa.ListArray:
    """Return the interleaved word and word-shape feature indices for each text."""
    return words.ids(pc.ascii_split_whitespace(texts))


def _count_terms(term_indices: pa.ListArray) -> np.ndarray:
    flat_indices = (
        pc.list_parent_indices(term_indices).to_numpy() * NUM_TERM_FEATURES
        + term_indices.flatten().to_numpy()
    )
    return np.bincount(
        flat_indices, minlength=len(term_indices) * NUM_TERM_FEATURES
    ).reshape(-1, NUM_TERM_FEATURES)


def _build_term_vectors(
    texts: pa.Array, words: WordCache, idf: np.ndarray
) -> np.ndarray:
    term_indices = _extract_term_indices(texts, words)
    counts = _count_terms(term_indices)
    num_words = counts[:, :NUM_WORD_FEATURES].sum(axis=1)
    num_distinct = np.count_nonzero(counts[:, :NUM_WORD_FEATURES], axis=1)
    diversity = np.log1p(num_distinct) / np.log1p(np.maximum(num_words, 1))
    text_indices = pc.list_parent_indices(term_indices).to_numpy()[::2]
    word_indices = term_indices.flatten().to_numpy()[::2]
    num_repeats = np.bincount(
        text_indices[1:][(np.diff(text_indices) == 0) & (np.diff(word_indices) == 0)],
        minlength=len(texts),
    )
    text_stats = (
        np.log2(1 + num_words),
        diversity * (NUM_BINS - 1),
        2 * num_repeats / np.maximum(num_words, 1),
    )
    tfidf = normalise_rows(np.sqrt(counts, dtype=np.float32) * idf)
    return np.hstack([tfidf, *map(_soft_bin, text_stats)], dtype=np.float32)


def _soft_bin(values: np.ndarray) -> np.ndarray:
    """Interpolate each value between its two nearest bins, so that similar values share a feature."""
    weights = 1 - np.abs(
        np.minimum(values, NUM_BINS - 1)[:, None] - np.arange(NUM_BINS)
    )
    return BIN_WEIGHT * normalise_rows(np.maximum(weights, 0))


def _compute_top_singular_vectors(
    matrix: np.ndarray, num_components: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration (Halko et al., 2011)."""
    subspace = rng.standard_normal((matrix.shape[1], num_components + 16), np.float32)
    for _ in range(4):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace)).Q
    return (
        subspace
        @ np.linalg.svd(matrix @ subspace, full_matrices=False).Vh[:num_components].T
    )
