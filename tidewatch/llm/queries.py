"""Queries that apply this package's operators to a data directory, each as a function of (spark, data_dir).

The directory contains the ``documents``, ``labels``, ``embeddings`` and ``pages`` Parquet tables. Tokenizer
files are loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tidewatch.llm.embedding_dedup import group_embedding_duplicates
from tidewatch.llm.html_text import extract_main_text
from tidewatch.llm.language import LanguageModel
from tidewatch.llm.mixing import schedule_sources, compute_temperature_weights
from tidewatch.llm.neighbours import find_nearest_neighbours
from tidewatch.llm.pii import ENTITY_TYPES, SENSITIVE_TERM_KIND, redact_pii
from tidewatch.llm.quality import QualityModel
from tidewatch.llm.sentence_pieces import SentencePieceModel, round_trip_pieces
from tidewatch.llm.simhash import group_simhash_duplicates
from tidewatch.llm.token_files import TextEncoder, write_token_files
from tidewatch.session import new_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(directory, name)


def assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to a fold number for train/holdout splits."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity threshold of 0.9 and flag the one to keep per group."""
    return group_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and its duplicate group (Hamming distance up to 4)."""
    groups = group_simhash_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts by kind, a digest of the entity spans, and all spans to redact."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return redact_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(entity_type.name) for entity_type in ENTITY_TYPES),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span.kind != SENSITIVE_TERM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(SENSITIVE_TERM_KIND),
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's position, length and checksum."""
    encoder = TextEncoder(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), drops_spacing=True
    )
    files = write_token_files(
        read_table(spark, data_dir, "documents"),
        new_scratch_dir(spark, "tokens"),
        encoder,
        end_id=2,
    )
    return files.checksums()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a temperature-weighted interleaving that downweights large sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs, compute_temperature_weights(docs))


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return compute_piece_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def compute_piece_digests(
    docs: DataFrame, tokenizer_dir: str | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode ``docs``, returning the ``keep`` columns, ``n_tokens``, both digests and the ``ids``."""
    return round_trip_pieces(
        docs,
        SentencePieceModel.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir)),
        keep,
    ).select(
        *keep,
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and flagging the rest as held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(3).eqNullSafe(1)
    predictions = LanguageModel.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on four fifths of the labels, and classify at a threshold of 0.3."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    scores = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    ).score(docs)
    predicted = (col("score") >= 0.3).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its character count."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each embedding whose ``vec_id`` is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 50 == 0), k=5
    )
