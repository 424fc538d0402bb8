"""Word-level tokenization cache that avoids re-encoding frequent words."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4

# Together these limits keep a cache at about 50 MB. Uncached words are encoded on demand.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 48

# Inserting copies the whole cache, so it is only worthwhile with enough new words to amortize the cost.
COPIES_PER_NEW_WORD = 100

HASH_FACTORS = np.random.default_rng(0).integers(
    0, 2**64, MAX_CACHED_WORD_BYTES // 4, np.uint64
)


class WordCache:
    """Caches the results of ``encode``, which returns each word's token ids packed as 32-bit integers.

    Words and ids are stored in Arrow arrays in insertion order, so a cache hit never converts a word to a
    Python object. Lookups binary-search a sorted array of hashes and then compare the full word.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        capacity: int = MAX_CACHED_WORDS,
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def ids(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each list of words, concatenated in order."""
        words = pc.dictionary_encode(word_lists.flatten())
        word_ids = self._look_up(words.dictionary.cast(pa.string())).take(words.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(_lengths_to_offsets(word_lists.value_lengths())),
            word_ids.values,
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        hashes = _hashes(words.take(cacheable))
        order = np.argsort(hashes)
        cacheable = cacheable[order]
        hashes = hashes[order]
        slots = self._find(words.take(cacheable), hashes)
        is_miss = slots < 0
        hits = cacheable[~is_miss]
        misses = np.delete(np.arange(len(words)), hits)
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate([hits, misses])] = np.arange(len(words))
        ids = pa.concat_arrays(
            [self._ids.take(slots[~is_miss]), self._encoded(words.take(misses))]
        ).take(inverse_order)
        to_insert = cacheable[is_miss][: self._capacity]
        if len(to_insert) * COPIES_PER_NEW_WORD > len(self._words):
            self._remember(
                words.take(to_insert),
                ids.take(to_insert),
                hashes[is_miss][: self._capacity],
            )
        return ids

    def _find(self, words: pa.StringArray, hashes: np.ndarray) -> np.ndarray:
        """Return each word's index in the cache, or -1 on a miss."""
        if not len(self._words):
            return np.full(len(words), -1)
        slots = self._places.take(np.searchsorted(self._hashes, hashes), mode="clip")
        return np.where(pc.equal(self._words.take(slots), words), slots, -1)

    def _encoded(self, words: pa.StringArray) -> pa.ListArray:
        packed = list(self._encode(words.to_numpy(zero_copy_only=False).tolist()))
        offsets = _lengths_to_offsets(
            np.fromiter(map(len, packed), np.int32, len(words)) // ID_BYTES
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _remember(
        self, words: pa.StringArray, ids: pa.ListArray, hashes: np.ndarray
    ) -> None:
        """Insert words already sorted by hash. The newest entries are evicted first, as frequent words appear early."""
        num_retained = min(len(self._words), self._capacity - len(words))
        if num_retained < len(self._words):
            is_retained = self._places < num_retained
            self._hashes, self._places = (
                self._hashes[is_retained],
                self._places[is_retained],
            )
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._places = np.insert(
            self._places, insert_positions, num_retained + np.arange(len(words))
        )
        self._words = pa.concat_arrays([self._words[:num_retained], words])
        self._ids = pa.concat_arrays([self._ids[:num_retained], ids])


def _hashes(words: pa.StringArray) -> np.ndarray:
    """Compute a multilinear hash of each word. Words must not exceed ``MAX_CACHED_WORD_BYTES``."""
    *_, padded = pc.ascii_rpad(words, MAX_CACHED_WORD_BYTES).buffers()
    return np.ndarray((len(words), len(HASH_FACTORS)), np.uint32, padded) @ HASH_FACTORS


def _lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
