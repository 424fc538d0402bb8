"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    explode,
    sequence,
    struct,
    xxhash64,
)

from tidewatch.functions.times import time_bucket_index, add_seconds


def skew_join_condition(left_col: str, right_col: str) -> Column:
    """Build an equi-join condition that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which
    is not the case for a side that was just grouped by the join key. Also joining on the key's hash forces
    a new shuffle on both sides. A side that Spark finds to be small at runtime is still broadcast.
    The two columns must have the same type.
    """
    return (col(left_col) == col(right_col)) & (
        xxhash64(left_col) == xxhash64(right_col)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per join key, handling skew as in :func:`skew_join_condition`."""
    left, right = (
        side.withColumn("_join_hash", xxhash64(*on)) for side in (df, lookup)
    )
    return left.join(right, [*on, "_join_hash"], how).drop("_join_hash")


def proximity_semi_join(
    events: DataFrame,
    reference_events: DataFrame,
    key_cols: Sequence[str],
    seconds: int,
) -> DataFrame:
    """Return each event once if it is at most ``seconds`` before or after a reference event with the same key.

    Time is divided into buckets of that width. Only a bucket's first and last reference events affect matches in it
    or adjacent buckets, so each event joins to one summary row rather than to every nearby reference event.
    """
    range_start = add_seconds(F.min("ts"), -seconds)
    range_end = add_seconds(F.max("ts"), seconds)
    bucket_ranges = (
        reference_events.groupBy(
            *key_cols, time_bucket_index("ts", seconds).alias("_cell")
        )
        .agg(
            struct(range_start.alias("since"), range_end.alias("until")).alias("_span")
        )
        .withColumn("_cell", explode(sequence(col("_cell") - 1, col("_cell") + 1)))
        .groupBy(*key_cols, "_cell")
        .agg(collect_list("_span").alias("_spans"))
    )
    return (
        join_lookup(
            events.withColumn("_cell", time_bucket_index("ts", seconds)),
            bucket_ranges,
            [*key_cols, "_cell"],
        )
        .where(
            exists(
                "_spans", lambda span: col("ts").between(span["since"], span["until"])
            )
        )
        .select(*events.columns)
    )
