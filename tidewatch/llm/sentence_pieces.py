"""Left-to-right SentencePiece BPE encoding using longest-match search with backtracking.

Byte-pair encoding is defined by repeatedly merging the highest-scoring adjacent pair, but its output can be
validated locally: a sequence of pieces is the encoding of its text if and only if re-encoding each adjacent
pair yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The encoder therefore takes the longest piece compatible with the previous one and backtracks if there is none.
Only one valid sequence ends at any given position, so a failed position is never retried and the running
time is linear in the length of the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache, partial
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tidewatch.llm.tasks import map_texts, distribute_package
from tidewatch.llm.word_cache import WordCache

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Texts are split into words before these delimiters. Each word is encoded independently and cached.
MARKS = f"{SPACE_MARKER}.,\n"

MAX_CACHED_PAIRS = 2**18

# Number of pieces in the text used to validate a model. The first pieces are used, as they include any special ones.
PROBE_PIECES = 2000


class SentencePieceModel:
    """A SentencePiece BPE model with byte fallback and no user-defined symbols."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = model_proto
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        self._ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in regular_ids
        }
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._gets_along = lru_cache(MAX_CACHED_PAIRS)(self._survives_merging)
        self._words = WordCache(self._encode_words)

    def __reduce__(self) -> tuple[type, tuple[bytes]]:
        return SentencePieceModel, (self._model,)

    @classmethod
    def load(cls, model_file: str | Path) -> SentencePieceModel:
        """Load a model file, raising ``ValueError`` if the model type is unsupported."""
        model = cls(Path(model_file).read_bytes())
        probe = "".join(list(model._ids)[:PROBE_PIECES]) + "\U0010fffd" * 2
        if model.encode(pa.array([probe])).to_pylist() != [
            model._library.encode(probe)
        ]:
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback."
            )
        return model

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        normalised = map(self._library.normalize, texts.to_pylist())
        for delimiter, boundary_pattern in self._word_starts.items():
            normalised = map(partial(boundary_pattern.sub, f" {delimiter}"), normalised)
        return self._words.ids(pc.split_pattern(pa.array(normalised, pa.string()), " "))

    def decode(self, sequences: pa.ListArray) -> list[str | None]:
        """Decode each list of ids, returning null if the list is null or contains a null or out-of-range id."""
        ids = sequences.flatten().fill_null(-1)
        is_invalid = pc.or_(pc.less(ids, 0), pc.greater_equal(ids, len(self._library)))
        invalid_rows = set(
            pc.list_parent_indices(sequences).filter(is_invalid).to_pylist()
        )
        return [
            (
                self._library.decode(row.values.to_numpy().tolist())
                if row.is_valid and index not in invalid_rows
                else None
            )
            for index, row in enumerate(sequences)
        ]

    def pieces(self, text: str) -> list[str]:
        """Split normalised text into pieces. Out-of-vocabulary characters are returned individually."""
        longest = list(text)
        for last_index, piece in self._matcher.iter(text):
            longest[last_index + 1 - len(piece)] = piece
        is_compatible = self._gets_along
        prefixes = self._shorter
        failed_bitmap = bytearray(len(text) // 8 + 1)
        stack = [""]
        position = 0
        piece = longest[0] if text else ""
        while position < len(text):
            end = position + len(piece)
            if not piece:
                failed_bitmap[position >> 3] |= 1 << (position & 7)
                position -= len(stack[-1])
                piece = prefixes.get(stack.pop(), "")
            elif failed_bitmap[end >> 3] >> (end & 7) & 1 or not is_compatible(
                stack[-1], piece
            ):
                piece = prefixes.get(piece, "")
            else:
                stack.append(piece)
                position = end
                piece = longest[end] if end < len(text) else ""
        return stack[1:]

    @cached_property
    def _word_starts(self) -> dict[str, re.Pattern]:
        """Per-delimiter patterns for split points that preserve the ids: no piece spans the delimiter's left edge."""
        bigrams = {pair for piece in self._ids for pair in zip(piece, piece[1:])}
        preceding = {
            char: re.escape("".join(left for left, right in bigrams if right == char))
            for char in MARKS
        }
        return {
            char: re.compile(f"{re.escape(char)}(?<![ {preceding[char]}].)", re.DOTALL)
            for char in MARKS
        }

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Map each multi-character piece to its longest proper prefix in the vocabulary, or its first character."""
        return {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in self._ids
                ),
                piece[0],
            )
            for piece in self._ids
            if len(piece) > 1
        }

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for piece in self._shorter:
            matcher.add_word(piece, piece)
        matcher.make_automaton()
        return matcher

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as the same pieces. ``left`` is empty at the start of a text."""
        parts, scores = list(left + right), self._scores
        while True:
            merged = map(str.__add__, parts, parts[1:])
            candidates = [
                (-scores[piece], index)
                for index, piece in enumerate(merged)
                if piece in scores
            ]
            if not candidates:
                return parts == ([left, right] if left else [right])
            _, index = min(candidates)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            ids = array("i")
            for piece in self.pieces(word):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
            yield ids.tobytes()


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the token ``ids`` of each full ``text``, matching SentencePiece exactly.

    Null or empty text produces an empty list. Each row is encoded independently of its other columns,
    and duplicate rows are preserved. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        lambda texts: [broadcast_model.value.encode(texts)],
        "ids array<int>",
        keep,
    )


def decode_pieces(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, which is null if the list is null or has a null or unknown id."""
    distribute_package(encoded.sparkSession)
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(sequences: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.decode(sequences), pa.string())

    return encoded.withColumn("decoded", arrow_udf(decode, "string")("ids"))


def round_trip_pieces(
    docs: DataFrame, model: SentencePieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` in one pass to show how tokenization alters a text."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def round_trip(texts: pa.Array) -> tuple[pa.ListArray, list[str | None]]:
        ids = broadcast_model.value.encode(texts)
        return ids, broadcast_model.value.decode(ids)

    return map_texts(docs, round_trip, "ids array<int>, decoded string", keep)
