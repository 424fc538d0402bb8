"""Per-key ordered window operations that stay parallel under key skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task. Here the timelines of hot keys are first
split into segments, and windows are partitioned by key and segment. The small amount of context a segment
needs from the others (boundary rows or a running aggregate) is computed from the hot keys only and added
to it. Results are identical to those of the unsplit window, and the events are still shuffled only once.

Sampling the split points takes one narrow scan, which runs eagerly when an operator is called. It affects
only partitioning: every row contributes to the result. If a key is split, the cross-segment context takes
another scan, so an analysis that chains several of these operators materializes its narrow input first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

SEGMENT_COL = "_piece"
LAST_SEGMENT_COL = "_last_piece"
IS_OWN_ROW_COL = "_own"

# Session config for the average number of rows per segment. It affects performance only, never results.
SEGMENT_ROWS_CONF_KEY = "spark.tidewatch.pieceRows"
DEFAULT_SEGMENT_ROWS = 20_000

# Caps the total number of split points, which bounds every broadcast here. Past the cap, segments get larger.
MAX_SPLIT_POINTS = 100_000

# About one row per segment is sampled to detect hot keys. Fewer samples than this may be noise.
HOT_KEY_MIN_SAMPLES = 3


@dataclass(frozen=True)
class Timeline:
    """The partition columns (``key``) and sort columns (``order``) of an event sequence; all must be non-null.

    A DataFrame has no arrival order, so events with the same timestamp need a tie-breaking column. Rows with
    equal key and sort values cannot be split across segments, so deduplicate first if a feed can have many.
    """

    key: tuple[str, ...]
    order: tuple[str, ...] = ("ts", "seq")
    descending: bool = False

    def reversed(self) -> Timeline:
        return replace(self, descending=not self.descending)

    def window(self, *extra_partition_cols: str) -> WindowSpec:
        """Return an ordered window spec partitioned by the key and any extra columns."""
        direction = desc if self.descending else asc
        return Window.partitionBy(*self.key, *extra_partition_cols).orderBy(
            *map(direction, self.order)
        )


def get_segment_rows(df: DataFrame) -> int:
    """Return the target number of rows that one task sorts for one key."""
    return int(
        df.sparkSession.conf.get(SEGMENT_ROWS_CONF_KEY, str(DEFAULT_SEGMENT_ROWS))
    )


def with_lookback_rows(
    events: DataFrame, timeline: Timeline, kind: Column, depth: int = 1
) -> DataFrame:
    """Add ``SEGMENT_COL``, and copy into each segment the ``depth`` preceding rows of every non-null ``kind``.

    A function over ``timeline.window(SEGMENT_COL)`` that looks no further back than those rows gives the same
    value as over the whole timeline. ``IS_OWN_ROW_COL`` is false on the copied rows; drop them afterwards.
    """
    segmented = _split_hot_keys(events, timeline)
    if segmented is None:
        return events.withColumns({SEGMENT_COL: lit(0), IS_OWN_ROW_COL: lit(True)})

    boundary_rows = (
        segmented.withColumn("_kind", kind)
        .where((col(LAST_SEGMENT_COL) > 0) & isnotnull("_kind"))
        .withColumn(
            "_from_edge",
            row_number().over(timeline.reversed().window(SEGMENT_COL, "_kind")),
        )
        .where(col("_from_edge") <= depth)
    )
    # A row is needed up to and including the segment that contains the `depth`-th next row of its kind.
    last_target_segment = coalesce(
        lead(SEGMENT_COL, depth).over(timeline.window("_kind")), LAST_SEGMENT_COL
    )
    lookback_rows = (
        boundary_rows.withColumn("_until", last_target_segment)
        .where(col("_until") > col(SEGMENT_COL))
        .withColumn(SEGMENT_COL, explode(sequence(col(SEGMENT_COL) + 1, "_until")))
    )
    columns = [*events.columns, SEGMENT_COL]
    return segmented.select(*columns, lit(True).alias(IS_OWN_ROW_COL)).union(
        lookback_rows.select(*columns, lit(False))
    )


def running_max(
    events: DataFrame, timeline: Timeline, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` in the timeline up to and including the row's position."""
    return _running(events, timeline, value, output_col, F.max, greatest)


def running_min(
    events: DataFrame, timeline: Timeline, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``value`` in the timeline up to and including the row's position."""
    return _running(events, timeline, value, output_col, F.min, least)


def running_sum(
    events: DataFrame, timeline: Timeline, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the sum of the non-null ``value`` up to and including the row's position."""
    return _running(
        events,
        timeline,
        value,
        output_col,
        F.sum,
        lambda prefix, local: zeroifnull(prefix) + local,
    )


def _running(
    events: DataFrame,
    timeline: Timeline,
    value: Column,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    local_agg = aggregate(value).over(timeline.window(SEGMENT_COL))
    segmented = _split_hot_keys(events, timeline)
    if segmented is None:
        return events.withColumn(SEGMENT_COL, lit(0)).select(
            *events.columns, local_agg.alias(output_col)
        )

    # Safe to broadcast: one row per segment of a split key, so fewer than 2 * MAX_SPLIT_POINTS rows.
    key_window = Window.partitionBy(*timeline.key, LAST_SEGMENT_COL).orderBy(
        SEGMENT_COL
    )
    prefix_agg = aggregate(col("_total")).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        segmented.where(col(LAST_SEGMENT_COL) > 0)
        .groupBy(*timeline.key, LAST_SEGMENT_COL, SEGMENT_COL)
        .agg(aggregate(value).alias("_total"))
        .select(*timeline.key, SEGMENT_COL, prefix_agg.alias("_carried"))
    )
    joined = segmented.join(
        broadcast(prefix_totals), [*timeline.key, SEGMENT_COL], "left"
    )
    return joined.select(
        *events.columns, combine(col("_carried"), local_agg).alias(output_col)
    )


def _split_hot_keys(events: DataFrame, timeline: Timeline) -> DataFrame | None:
    """Add ``SEGMENT_COL`` (0-based, in timeline order) and the key's ``LAST_SEGMENT_COL``; None if no key is hot."""
    # The null check keeps the join an equi-join for a timeline without key columns.
    keyed_events = events.withColumn(
        "_key_hash", xxhash64(*timeline.key, isnull(timeline.order[0]))
    )
    sampled_splits = _sample_split_points(keyed_events, timeline)
    collected_splits = sampled_splits.toArrow()
    if not collected_splits.num_rows:
        return None
    split_points = broadcast(
        events.sparkSession.createDataFrame(collected_splits, sampled_splits.schema)
    )

    # Binary search for the number of split points at or before the row, unrolled to stay in generated code.
    segment = col(SEGMENT_COL)
    position = struct(*timeline.order)
    segmented = keyed_events.join(split_points, "_key_hash", "left").withColumn(
        SEGMENT_COL, lit(0)
    )
    for bit in reversed(
        range(max(collected_splits[LAST_SEGMENT_COL].to_pylist()).bit_length())
    ):
        candidate = segment + 2**bit
        split_reached = try_element_at("_cuts", candidate) <= position
        segmented = segmented.withColumn(
            SEGMENT_COL, when(split_reached, candidate).otherwise(segment)
        )

    last_segment = zeroifnull(LAST_SEGMENT_COL)
    ordered_segment = last_segment - segment if timeline.descending else segment
    return segmented.select(
        *events.columns,
        ordered_segment.alias(SEGMENT_COL),
        last_segment.alias(LAST_SEGMENT_COL),
    )


def _sample_split_points(keyed_events: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each hot key's sorted split points, at most ``MAX_SPLIT_POINTS`` across all keys.

    Rows are sampled by a hash threshold, so split points follow row density, even within a single second.
    """
    sample_hash = xxhash64(*timeline.key, *timeline.order)
    candidate = struct(
        sample_hash.alias("draw"),
        "_key_hash",
        struct(*timeline.order).alias("position"),
    )
    return (
        keyed_events.where(
            sample_hash <= (2**64 - 1) // get_segment_rows(keyed_events) - 2**63
        )
        .groupBy(pmod(sample_hash, lit(MAX_SPLIT_POINTS)))
        .agg(F.min(candidate).alias("cut"))
        .groupBy("cut._key_hash")
        .agg(sort_array(collect_list("cut.position")).alias("_cuts"))
        .withColumn(LAST_SEGMENT_COL, size("_cuts"))
        .where(col(LAST_SEGMENT_COL) >= HOT_KEY_MIN_SAMPLES)
    )
