"""Tests that each pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import random
from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    table,
    with_conflicting_columns,
)
from tidewatch.llm.queries import PIECE_MODEL, get_tokenizer_path
from tidewatch.session import materialize


def generate_documents() -> list[tuple]:
    """Generate documents from a large and a small source, with duplicates, a fake email and texts without words."""
    texts = [generate_text(random.Random(seed), 400) for seed in range(120)]
    texts[:20] = [f"{text} write to someone@example.org" for text in texts[:20]]
    texts += [texts[30], f"{texts[31]} ka", None, "1234 !!"]
    sources = ["small"] * 20 + ["large"] * 104
    return [
        (doc_id, text, "north", source, len(text or ""))
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]


def test_output_tokens_reflect_all_stages(spark, tmp_path):
    rows = generate_documents()
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    processor = SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_MODEL)))
    texts = {
        row["doc_id"]: processor.decode(row["ids"])
        for row in collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    }
    source_counts = Counter(rows[doc_id][3] for doc_id in texts)
    assert (
        max(texts) < 120
        and source_counts["small"] == 20
        and 70 <= source_counts["large"] < 100
    )
    assert all(
        text.endswith("[EMAIL]") if doc_id < 20 else text == rows[doc_id][1]
        for doc_id, text in texts.items()
    )


def test_stages_preserve_columns_for_edge_case_rows(spark, tmp_path):
    rows = generate_documents() + [
        (None, text, None, None, None) for text in EDGE_CASE_TEXTS
    ]
    docs_df = input_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows + rows[:3])
    )
    counts = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_df.dtypes
        assert all(
            row["n_chars"] in (None, len(row["text"] or "")) and row["ids"] == "extra"
            for row in collect_records(docs_df)
        )
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        counts[name] = docs_df.where("doc_id IS NOT NULL").count()
    assert [counts[name] for name in ("language_id", "simhash_near_dedup", "pii")] == [
        125,
        120,
        120,
    ]
    assert 20 < counts["mix_sources"] == counts["sentencepiece"] < 120


def test_handles_empty_input(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
