"""Synthetic corpora and vectors, and reference implementations for the operator tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic texts covering empty input, unusual whitespace, uncommon scripts and very long input.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces   and more" + " " * 70 + "end ",
    "İstanbul ΟΔΟΣ straße é ́ ﬁn non breaking wide \x1c\x85 \x00 nul",
    "😀😀 𝒳 \U0010fffd 漢字かな 한국어 ▁ a▁b ▁▁c �",
    "<s> </s> <unk> <0x41> <|endoftext|> it's they'LL x<|startoftext|>y ^ x^2",
    "a" * 20_001,
    "long text, " * 30_000,
]

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [float("nan")] * 16,
    [1.0] * 15 + [float("inf")],
    [1.0] * 15 + [None],
    [1.0],
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        create_arrow_table(struct, list(rows)), struct
    ).repartition(num_partitions)


def create_texts_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "vec_id long, embedding array<float>", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    names = """doc row node cell cells visitor first copies size lane range slot block offset position in_mix leaf
    score ids vector entities terms text_hash spans sanitised content repeat lang_pred label shard column0 a.b"""
    return df.select("*", *(lit("extra").alias(name) for name in names.split()))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ter sun va rel po"
) -> str:
    """Generate text from random words of one to three syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def compute_cosine_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return np.array([(unit_vectors * vector).sum(axis=1) for vector in unit_vectors])


def compute_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
