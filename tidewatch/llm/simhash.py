"""Near-duplicate text detection using SimHash fingerprints and pivot filtering.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances to any third
differ by at most ``d``. Distances to a set of reference fingerprints (pivots) are therefore precomputed, and a
pair is pruned if its distances to any pivot differ by more than ``d`` (Mico et al., "LAESA", 1994).
The few remaining candidates are verified by exact Hamming distance.

Pivot distances concentrate around 32, so they are unsuitable for partitioning a corpus. Banding does this with
no loss of recall: the 64 bits are split into ``d + a`` bands, and a near-duplicate pair matches on at least ``a``.
Each combination of ``a`` bands partitions the table into cells of a few hundred rows, and pivot filtering is
applied within each cell.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tidewatch.llm.components import (
    find_local_roots,
    with_component_leader,
    with_component_root,
)
from tidewatch.llm.tasks import map_texts, clean_text_col
from tidewatch.llm.tiles import compare_in_tiles
from tidewatch.operators.joins import join_lookup
from tidewatch.session import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
NUM_PIVOTS = 32
SHINGLE_BATCH_SIZE = 2**15

# Maximum number of cells per fingerprint, unless the distance threshold alone requires more. Cells grow instead.
MAX_BAND_MASKS = 128


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    normalised = b" ".join(text.lower().split())
    if not normalised:
        return 0
    boundaries = np.flatnonzero(
        np.frombuffer(b" " + normalised + b" ", np.uint8) == ord(" ")
    )
    shingle_size = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-shingle_size]
    ends = boundaries[shingle_size:] - 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(starts), SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalised[start:end], HASH_SEED) for start, end in spans],
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > len(starts)).tobytes(), "big")


def group_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components of fingerprints that differ in at most ``max_distance`` bits.
    Null text is treated as empty, and all texts with no words form one group. Identical rows are grouped
    like any other duplicates. Rows with a null id are matched as usual but never supply the group's id, so
    ``component_id`` is null only if all ids in the group are null. Empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = with_component_leader(group_fingerprints(fingerprints, max_distance))
    return join_lookup(fingerprints, groups, ["node"]).select(
        "row.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the smallest id per :func:`group_simhash_duplicates` group, with all its columns."""
    components = group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representatives = components.groupBy("root").agg(
        F.min("first").cast("string").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("content"))
    # The window and the join use the same scalar key, so the texts are shuffled only once.
    return (
        docs.select(_row_key().cast("string").alias("row"), struct("*").alias("doc"))
        .withColumn("content", xxhash64(col("doc").dropFields("text").cast("string")))
        .withColumn("repeat", row_number)
        .where("repeat = 1")
        .join(representatives, "row")
        .select("doc.*")
    )


def group_fingerprints(
    df: DataFrame, max_distance: int, cell_rows: int = 256, block_rows: int = 1024
) -> DataFrame:
    """Return each distinct fingerprint ``node`` with its minimum ``row`` as ``first`` and its component ``root``.

    ``cell_rows`` and ``block_rows`` control task size and do not affect the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"The distance must be between 0 and {FINGERPRINT_BITS // 2 - 1} bits."
        )
    node = col("node")
    pivots = (
        np.random.default_rng(HASH_SEED).integers(-(2**63), 2**63, NUM_PIVOTS).tolist()
    )
    distances = array(
        *(bit_count(node.bitwiseXOR(pivot)).cast("byte") for pivot in pivots)
    )
    distinct = df.groupBy(node).agg(F.min("row").alias("first"))
    distance_table = materialize(
        distinct.withColumn("distances", distances), "pivot-table"
    )

    num_cells = max(math.ceil(distance_table.count() / cell_rows), 1)
    masks = enumerate(build_band_masks(num_cells, max_distance))
    cell_ids = array(
        *(
            i * num_cells + pmod(xxhash64(node.bitwiseAND(mask)), num_cells)
            for i, mask in masks
        )
    )
    members = distance_table.select(
        node, "distances", explode(cell_ids).alias("cell"), lit(False).alias("visitor")
    )
    compare = partial(_link_blocks, max_distance=max_distance)
    edges = materialize(
        compare_in_tiles(members, compare, "src long, dst long", block_rows),
        "fingerprint-links",
    )
    return with_component_root(distance_table.drop("distances"), edges)


def _row_key() -> Column:
    """Build a row key from the id and text hash that sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(clean_text_col()).alias("text_hash"),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_texts(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [np.array(fingerprints, np.uint64).view(np.int64)]

    keyed_docs = docs.select(_row_key().alias("row"), "text")
    return materialize(
        map_texts(keyed_docs, fingerprint_texts, "node long", keep=["row"]),
        "fingerprints",
    )


def build_band_masks(num_cells: int, max_distance: int) -> list[int]:
    """Build bit masks wide enough to fill ``num_cells``. Any pair within ``max_distance`` matches on at least one."""
    for bands_per_mask in count(1):
        num_bands = max_distance + bands_per_mask
        at_limit = (
            num_bands == FINGERPRINT_BITS
            or math.comb(num_bands + 1, max_distance) > MAX_BAND_MASKS
        )
        if (
            2 ** (FINGERPRINT_BITS * bands_per_mask // num_bands) >= num_cells
            or at_limit
        ):
            break
    bands = [
        (1 << FINGERPRINT_BITS * (index + 1) // num_bands)
        - (1 << FINGERPRINT_BITS * index // num_bands)
        for index in range(num_bands)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(bands, bands_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def filter_pairs_by_pivots(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a boolean matrix of the row pairs whose distances to every pivot differ by at most ``max_distance``."""
    max_diff = np.zeros((len(left), len(right)), np.int8)
    for left_distances, right_distances in zip(
        np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)
    ):
        np.maximum(
            max_diff, np.abs(left_distances[:, None] - right_distances), out=max_diff
        )
    return max_diff <= max_distance


def _link_blocks(block: pa.Table, others: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the near-duplicate pairs between two blocks of the pivot distance table."""
    distances = (
        np.asarray(pc.list_flatten(side["distances"])).reshape(-1, NUM_PIVOTS)
        for side in (block, others)
    )
    left_idx, right_idx = np.nonzero(filter_pairs_by_pivots(*distances, max_distance))
    nodes = block["node"].to_numpy()
    if others is not block:
        nodes = np.concatenate([nodes, others["node"].to_numpy()])
        right_idx = right_idx + len(block)
    is_match = (
        np.bitwise_count((nodes[left_idx] ^ nodes[right_idx]).view(np.uint64))
        <= max_distance
    )
    roots = nodes[find_local_roots(len(nodes), left_idx[is_match], right_idx[is_match])]
    return pa.table({"src": nodes, "dst": roots}).filter(nodes != roots)
