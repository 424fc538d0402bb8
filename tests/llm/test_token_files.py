"""Tests that token files store the tokenizer's exact IDs in order and support selective reads."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    table,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tidewatch.llm.mixing import MixtureWeights, schedule_sources
from tidewatch.llm.queries import WORD_TOKENIZER, token_files, get_tokenizer_path
from tidewatch.llm.token_files import StorageLayout, TextEncoder, write_token_files

TEXTS = [generate_text(random.Random(seed), seed % 90) for seed in range(600)]


def compute_reference_ids(
    texts: list[str | None], tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.fixture
def encoder() -> TextEncoder:
    return TextEncoder(get_tokenizer_path(WORD_TOKENIZER), drops_spacing=True)


def test_query_round_trips_token_ids(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + TEXTS
    create_texts_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    ids = compute_reference_ids(texts)
    checksums = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids)
    expected = zip(
        range(len(texts)),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        checksums,
    )
    assert_rows_equal(token_files(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_configured_parquet_layout(
    spark, tmp_path, encoder, encoding, stored_as
):
    layout = StorageLayout(encoding, row_group_bytes=4096, page_rows=8)
    write_token_files(
        create_texts_df(spark, TEXTS), f"{tmp_path}/out", encoder, 2, layout, shards=3
    )
    files = [
        pq.ParquetFile(path)
        for path in sorted((tmp_path / "out/tokens").glob("*.parquet"))
    ]
    assert len(files) == 3
    assert [
        ids for file in files for ids in file.read()["ids"].to_pylist()
    ] == compute_reference_ids(TEXTS)
    for file in files:
        doc_id_meta, _, _, ids_meta, _ = map(
            file.metadata.row_group(0).column, range(5)
        )
        assert file.num_row_groups > 1 and stored_as in ids_meta.encodings
        assert (
            doc_id_meta.has_column_index
            and doc_id_meta.has_offset_index
            and ids_meta.has_offset_index
        )


def test_supports_range_reads_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoder, capsys
):
    files = write_token_files(
        create_texts_df(spark, TEXTS),
        f"{tmp_path}/out",
        encoder,
        2,
        StorageLayout(page_rows=8),
    )
    ids = compute_reference_ids(TEXTS)
    tokens = list(chain.from_iterable(ids))
    for start, end in [
        (0, 1),
        (1, 2),
        (777, 30_000),
        (len(tokens) - 3, len(tokens) + 9),
        (5, 5),
        (10**9, 10**9 + 1),
    ]:
        rows = collect_records(files.between(start, end).orderBy("start"))
        assert [token for row in rows for token in row["ids"]] == tokens[start:end]
    single_doc_df = files.documents().where("doc_id = 345")
    assert single_doc_df.first().ids == ids[345]
    single_doc_df.drop("ids").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,345)" in plan and "ids:array" not in plan


def test_preserves_source_mix_order(spark, tmp_path, encoder):
    rows = [
        (doc_id, text, "web" if doc_id < 400 else "books")
        for doc_id, text in enumerate(TEXTS)
    ]
    docs_df = table(spark, "doc_id long, text string, source string", rows)
    mix_df = schedule_sources(docs_df, MixtureWeights({"web": 2, "books": 1})).where(
        "in_mix"
    )
    files = write_token_files(
        mix_df, f"{tmp_path}/out", encoder, 2, shards=3, order_by=["position"]
    )
    expected_order = [
        row["doc_id"] for row in collect_records(mix_df.orderBy("position"))
    ]
    written_rows = collect_records(files.documents().orderBy("start"))
    assert (
        [row["doc_id"] for row in written_rows]
        == expected_order
        != sorted(expected_order)
    )
    assert [row["ids"] for row in written_rows] == compute_reference_ids(
        [TEXTS[doc_id] for doc_id in expected_order]
    )


def test_handles_edge_case_rows_with_whitespace_preserving_tokenizer(spark, tmp_path):
    tokenizer_name = "byte_bpe_50k.json"
    rows = [(None, " no  id"), (1, None), (4, "twice \n"), (4, "twice \n"), (7, "")]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    files = write_token_files(
        docs_df, f"{tmp_path}/out", TextEncoder(get_tokenizer_path(tokenizer_name)), 2
    )
    ids = compute_reference_ids([text for _, text in rows], tokenizer_name)
    expected = zip(
        [row[0] for row in rows],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert [tuple(row) for row in files.documents().orderBy("start").collect()] == list(
        expected
    )


def test_handles_empty_input(spark, tmp_path, encoder):
    files = write_token_files(create_texts_df(spark, []), f"{tmp_path}/out", encoder, 2)
    assert (
        files.documents().count()
        == files.between(0, 9).count()
        == files.checksums().count()
        == 0
    )
