"""Tests that the backtracking encoder produces the same token IDs as the SentencePiece library."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_records,
    table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tidewatch.llm.queries import PIECE_MODEL, sentence_pieces, get_tokenizer_path
from tidewatch.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel.load(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_MODEL)))


def test_encoding_matches_library_on_random_texts(model, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(8))) for _ in range(5000)]
    for alphabet in ("ab", "a ", " \n▁", "-=*. ", "tion ers", "é😀\U0010fffd x"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)
        ]
    texts += [
        char * length + suffix
        for char in " -.a"
        for length in range(70)
        for suffix in ("", "the")
    ] + pieces
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_pieces_match_library_without_word_splitting(model, library):
    text = "Unsplittable   sentences, reconsidered: theinternationalisation of 3.14"
    assert model.pieces(library.normalize(text)) == library.encode(text, out_type=str)


def test_query_matches_library(spark, stored_data, tmp_path, library):
    def compute_digests(text: str | None) -> tuple:
        ids = library.encode(text or "")
        hash_inputs = (",".join(map(str, ids)), library.decode(ids))
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    texts = (
        EDGE_CASE_TEXTS
        + pq.read_table(stored_data / "sf0.001/documents.parquet")["text"].to_pylist()
    )
    create_texts_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        sentence_pieces(spark, str(tmp_path)),
        [(doc_id, *compute_digests(text)) for doc_id, text in enumerate(texts)],
    )


def test_edge_case_rows_round_trip(spark, model):
    rows = [(None, " no  id 😀"), (1, None), (4, "twice\n"), (4, "twice\n")]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    decoded_df = decode_pieces(
        encode_pieces(docs_df, model, keep=docs_df.columns), model
    )
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded", "`a.b`"),
        [(doc_id, text or "", "extra") for doc_id, text in rows],
    )
    assert (
        decode_pieces(encode_pieces(create_texts_df(spark, []), model), model).count()
        == 0
    )


def test_invalid_ids_decode_to_null(spark, model):
    ids_df = table(
        spark,
        "row int, ids array<int>",
        enumerate([None, [5, None], [-1], [32_000], [], [1, 272, 2]]),
        1,
    )
    assert [
        row["decoded"]
        for row in collect_records(decode_pieces(ids_df, model).orderBy("row"))
    ] == [None] * 4 + ["", "the"]
