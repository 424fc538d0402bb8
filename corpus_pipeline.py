"""Build a tokenised training mix from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Every stage takes (spark, docs, data_dir) and processes the full output of the previous stage. Each result is
materialised as Parquet for the next stage, so losing an executor requires recomputing at most one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from tidewatch.llm.language import LanguageModel
from tidewatch.llm.mixing import mix_sources, compute_temperature_weights, with_position
from tidewatch.llm.pii import redact_pii
from tidewatch.llm.queries import compute_piece_digests, read_table
from tidewatch.llm.simhash import drop_near_duplicates
from tidewatch.session import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents that match no known language."""
    return LanguageModel.fit(docs).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it from the text. No document is dropped."""
    text = col("sanitised")
    length = when(size("spans") > 0, F.length(text)).otherwise(col("doc.n_chars"))
    doc = col("doc").withField("text", text).withField("n_chars", length)
    return (
        redact_pii(docs.select("text", struct("*").alias("doc")))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave sources with temperature weights that downsample large ones, dropping documents over quota."""
    return mix_sources(docs, compute_temperature_weights(docs))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ``position`` in the mix, SentencePiece ``ids``, token count and digests."""
    return compute_piece_digests(with_position(docs), keep=["doc_id", "position"])


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", hide_personal_data),
    ("mix_sources", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
