"""Bounded-size sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

HASH_RANGE = 2**53


def bounded_sample(
    df: DataFrame, row_count: int, max_rows: int, seed: int = 0
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of the ``row_count`` rows by hashing their content.

    Rows are prefiltered by hash, which keeps the sort small regardless of the number of partitions.
    Rows are deduplicated, so input with many duplicates can yield a smaller sample than requested.
    """
    row_hash = pmod(xxhash64(lit(seed), *df.columns), lit(HASH_RANGE))
    fraction = (2 * max_rows + 100) / max(row_count, 1)
    return (
        df.where(row_hash < fraction * HASH_RANGE)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
