"""Store token ids as Parquet list columns, optimized for reading a few documents or only their token counts.

A token directory contains two tables. ``tokens`` has one file per shard, sorted within and across files
(by ``doc_id`` by default). ``shards`` has one row per file with its start offset in the global token stream.
Row groups and pages are kept small, and Parquet's page index records the ids and offsets on each page.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, pairwise
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tidewatch.llm.plain_words import WORDS_PER_CALL, PlainWordEncoder
from tidewatch.llm.tasks import (
    Batches,
    map_batches,
    quoted_col,
    iter_text_chunks,
    clean_text_col,
)
from tidewatch.llm.word_cache import ID_BYTES, WordCache
from tidewatch.session import get_shuffle_partitions, materialize, temporary_settings

DOCUMENT_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
SHARD_SCHEMA = "shard int, shard_tokens long, shard_start long"

SEPARATOR = "^"

# Spark's default batch sizes assume flat rows. With about 1,000 ids per row, small batches read several times faster.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet storage settings for token ids.

    ``dictionary`` encoding uses the fewest bits needed for the distinct ids present, and suits natural text.
    ``delta`` encoding stores differences, and suits sequential ids. Readers use statistics to skip row groups
    of ``row_group_bytes`` and, within a row group, pages of at most ``page_rows`` documents.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_rows: int = 64
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("The encoding must be 'dictionary' or 'delta'.")
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integers that are not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


class TextEncoder:
    """Encodes text using a ``tokenizers`` file, without special tokens, padding or truncation.

    Set ``drops_spacing`` if the tokenizer splits on whitespace and discards it. Texts are then encoded
    word by word, which gives the same result several times faster.
    """

    def __init__(
        self, tokenizer_path: str | Path, *, drops_spacing: bool = False
    ) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._drops_spacing = drops_spacing

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._drops_spacing:
            return self._words.ids(pc.ascii_split_whitespace(texts))
        return pa.array(map(self._encode_text, texts.to_pylist()), pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _plain(self) -> PlainWordEncoder | None:
        return PlainWordEncoder.of(self._tokenizer)

    def _encode_text(self, text: str) -> list[int]:
        # Only the batch API can skip computing offsets, which takes a third of the encoding time.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        if self._plain is None:
            return self._encode_with_dividers(words)
        is_plain = self._plain.accepts(words)
        plain_ids = self._plain.encode(list(compress(words, is_plain)))
        fallback_ids = self._encode_with_dividers(
            [word for word, accepted in zip(words, is_plain) if not accepted]
        )
        return map(
            next, [plain_ids if accepted else fallback_ids for accepted in is_plain]
        )

    def _encode_with_dividers(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in separator-joined batches, falling back to one call per word if the separator is ambiguous."""
        separator_id, *extra_separator_ids = self._encode_text(SEPARATOR) or [-1]
        for offset in range(0, len(words), WORDS_PER_CALL):
            batch = words[offset : offset + WORDS_PER_CALL]
            ids = np.array(self._encode_text(f" {SEPARATOR} ".join(batch)), np.int32)
            packed, split_offsets = (
                ids.tobytes(),
                (np.flatnonzero(ids == separator_id) * ID_BYTES).tolist(),
            )
            if len(split_offsets) == len(batch) - 1 and not extra_separator_ids:
                yield from [
                    packed[a + ID_BYTES : b]
                    for a, b in pairwise([-ID_BYTES, *split_offsets, len(packed)])
                ]
            else:
                yield from (
                    np.array(self._encode_text(word), np.int32).tobytes()
                    for word in batch
                )


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by :func:`write_token_files`."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        No token data is read unless ``ids`` is selected. If the files are sorted by ``doc_id``, filtering
        on it reads only the matching pages.
        """
        return self._positioned(self._tokens())

    def checksums(self) -> DataFrame:
        """Return :meth:`documents` with ``ids`` replaced by ``ids_crc32``, computed eagerly in a single scan.

        The CRC is calculated over the ids as little-endian 32-bit integers.
        """

        def compute_crcs(batches: Batches) -> Batches:
            for batch in batches:
                ids, offsets = (
                    batch["ids"].values.to_numpy().astype("<u4"),
                    batch["ids"].offsets.to_numpy().tolist(),
                )
                crcs = pa.array(
                    [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)],
                    pa.int64(),
                )
                yield batch.drop_columns("ids").append_column("ids_crc32", crcs)

        tokens = self._tokens()
        with temporary_settings(self.spark, SMALL_BATCH_CONF):
            crcs = materialize(
                map_batches(
                    tokens,
                    compute_crcs,
                    f"{tokens.drop('ids').schema.toDDL()}, ids_crc32 long",
                ),
                "crcs",
            )
        return self._positioned(crcs, "ids_crc32")

    def between(self, start: int, end: int) -> DataFrame:
        """Return the :meth:`documents` that overlap the global token range ``[start, end)``, trimmed to that range."""
        rel_start = start - col("shard_start")
        rel_end = end - col("shard_start")
        overlapping = self._shards().where(
            (rel_end > 0) & (rel_start < col("shard_tokens")) & lit(start < end)
        )
        first, last = overlapping.agg(
            F.min(struct("shard", rel_start)), F.max(struct("shard", rel_end))
        ).first()
        if first is None:
            return self.documents().limit(0)
        shard, offset = col("shard"), col("offset")
        first_offset = (
            self._tokens()
            .where((shard == first[0]) & (offset <= max(first[1], 0)))
            .agg(F.max(offset))
            .first()[0]
        )
        start_filter = (shard > first[0]) | (
            (shard == first[0]) & (offset >= first_offset)
        )
        end_filter = (shard < last[0]) | ((shard == last[0]) & (offset < last[1]))
        doc_start = col("start")
        slice_start = greatest(doc_start, lit(start))
        length = least(doc_start + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - doc_start + 1).cast("int"), length.cast("int")
        )
        docs = self._positioned(self._tokens().where(start_filter & end_filter))
        return docs.withColumns({"start": slice_start, "n_tokens": length, "ids": ids})

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(f"{DOCUMENT_SCHEMA}, shard int").parquet(
            f"{self.path}/tokens"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _positioned(self, tokens: DataFrame, value_col: str = "ids") -> DataFrame:
        start = (col("shard_start") + col("offset")).alias("start")
        return tokens.join(self._shards(), "shard").select(
            "doc_id", start, "n_tokens", value_col
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
    order_by: Sequence[str] = (),
) -> TokenFiles:
    """Encode each ``text``, append ``end_id``, and write the token ids to a new directory.

    Documents are sorted by the ``order_by`` columns, nulls first, and then by ``doc_id``. Order by
    ``position`` to preserve the interleaving of a dataset mix.

    At most ``shards`` files are written, by default one per shuffle partition. Null or empty text produces
    only ``end_id``. Null ids sort first, ties on id are broken by a hash of the text, and duplicate rows
    are preserved. Empty input produces a directory with no documents. The shards table is written last,
    so partial output from a failed run cannot be read by mistake.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_shard(batches: Batches) -> Batches:
        shard_offset = 0
        for chunk in iter_text_chunks(batches):
            encoded = broadcast_encoder.value.encode(chunk["text"])
            ends = np.cumsum(encoded.value_lengths())
            offsets = np.concatenate([[0], ends]) + np.arange(len(chunk) + 1)
            ids = pa.ListArray.from_arrays(
                offsets, np.insert(encoded.flatten().to_numpy(), ends, end_id)
            )
            columns = [
                chunk["doc_id"],
                shard_offset + offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "offset", "n_tokens", "ids"])
            shard_offset += offsets[-1]

    sort_keys = {f"key{index}": quoted_col(name) for index, name in enumerate(order_by)}
    sort_keys["doc_id"] = col("doc_id").cast("long")
    # Include the input partition id in the range key so duplicate rows can be spread across shards.
    sorted_docs = (
        docs.select(clean_text_col(), *sort_keys.values(), spark_partition_id())
        .toDF("text", *sort_keys, "origin")
        .repartitionByRange(
            shards or get_shuffle_partitions(spark),
            *sort_keys,
            xxhash64("text"),
            "origin",
        )
        .sortWithinPartitions(*sort_keys, xxhash64("text"))
    )
    tokens = map_batches(sorted_docs, encode_shard, DOCUMENT_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    tokens.write.options(**layout.options()).parquet(f"{path}/tokens")

    written_tokens = spark.read.schema(tokens.schema).parquet(f"{path}/tokens")
    shard_sizes = written_tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")
    return TokenFiles(spark, path)
