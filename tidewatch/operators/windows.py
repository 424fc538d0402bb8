"""Sliding-window aggregations.

Counting does not replicate an event into each of its windows. An event contributes to a *span* of windows,
so a key's count changes only at span boundaries. A running sum over those deltas gives *runs*: ranges of
windows, from ``FIRST_WINDOW_COL`` to ``LAST_WINDOW_COL``, in which the count is constant. The cost per
event is the same whether it falls in 12 windows or in 120, and runs can be filtered or ranked before
they are exploded into one row per window.

Events are pre-aggregated into spans, so the row count per key is bounded by the number of windows,
however many events the key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
    window,
)

from tidewatch.functions.times import (
    time_bucket_index,
    time_bucket_start,
    add_seconds,
    lookback_windows,
)
from tidewatch.session import get_shuffle_partitions
from tidewatch.streaming.slices import BufferedStream, Rows

# A run's first and last window index (both inclusive).
FIRST_WINDOW_COL = "first_window"
LAST_WINDOW_COL = "last_window"

# A span's start (inclusive) and end (exclusive) window index.
ENTRY_WINDOW_COL = "_enters"
EXIT_WINDOW_COL = "_leaves"

# Slice length for trailing counts, in lookback periods. Each slice reprocesses one period at its start.
LOOKBACKS_PER_SLICE = 8
SLICE_COL = "_slice"


@dataclass(frozen=True)
class SlidingWindows:
    """Windows ``[end - size, end)`` whose ends are the multiples of ``slide`` seconds since the epoch.

    The window with index ``n`` ends at ``n * slide``. ``slide == size`` gives tumbling windows.
    """

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                "The window size must be a positive multiple of the slide."
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain each event."""
        return self.size // self.slide

    def first_holding(self, ts: Column | str) -> Column:
        """Return the index of the earliest window that contains ``ts``."""
        return time_bucket_index(ts, self.slide) + 1

    def end_of(self, window_index: Column) -> Column:
        return timestamp_seconds(window_index * self.slide)

    def holding(self, time_col: Column | str) -> Column:
        """Return Spark's grouping column for these windows. ``time_col`` is a timestamp or a pane."""
        return window(time_col, f"{self.size} seconds", f"{self.slide} seconds")

    def pane(self, ts: Column | str) -> Column:
        """Return the ``slide``-second tumbling window that contains ``ts``. Every window consists of whole panes."""
        return window(ts, f"{self.slide} seconds")


def aggregate_by_window(
    events: DataFrame,
    key: Sequence[str],
    windows: SlidingWindows,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate batch or streaming events per key and window, adding ``window_start`` and ``window_end``."""
    return (
        events.groupBy(*key, windows.holding("ts"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            *key,
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *measures,
        )
    )


def count_by_window(
    events: DataFrame,
    key: Sequence[str],
    windows: SlidingWindows,
    *,
    distinct: str | None = None,
) -> Rows:
    """Return the counts of :func:`compute_count_runs` as one row per key and ``window_end``."""
    return compute_count_runs(events, key, windows, distinct=distinct).transform(
        each_window, windows
    )


def compute_count_runs(
    events: DataFrame,
    key: Sequence[str],
    windows: SlidingWindows,
    *,
    distinct: str | None = None,
    weight: str | None = None,
    clock: str | None = None,
) -> Rows:
    """Count batch or streaming events per key and window, returning runs with a positive ``cnt``.

    With ``distinct``, ``distinct_cnt`` is the exact distinct count of that non-null column.
    With ``weight``, each row is weighted by the positive event count in that column.
    With ``clock``, an event counts only in the windows that end after the time in that column.
    """
    if distinct and clock:
        raise ValueError("Distinct counts cannot be combined with a clock.")
    boundaries = {
        ENTRY_WINDOW_COL: windows.first_holding(
            greatest("ts", clock) if clock else "ts"
        ),
        EXIT_WINDOW_COL: windows.first_holding("ts") + windows.overlap,
    }
    changes = {
        ENTRY_WINDOW_COL: {"cnt": col("cnt")},
        EXIT_WINDOW_COL: {"cnt": -col("cnt")},
    }
    spans = _count_by_window_span(
        events,
        [*key, distinct] if distinct else key,
        windows,
        boundaries,
        windows.size,
        weight,
    )
    if distinct:
        spans = spans.transform(_compute_distinct_deltas, key, distinct)
        (
            changes[ENTRY_WINDOW_COL]["distinct_cnt"],
            changes[EXIT_WINDOW_COL]["distinct_cnt"],
        ) = col("entering"), -col("leaving")
    return spans.transform(_accumulate_deltas, key, changes)


def compute_count_runs_with_baseline(
    events: DataFrame, key: Sequence[str], windows: SlidingWindows, baseline: int
) -> Rows:
    """Like :func:`compute_count_runs`, plus ``prior_cnt``: the count in the ``baseline`` seconds before the window."""
    extended_windows = SlidingWindows(windows.size + baseline, windows.slide)
    first_window = windows.first_holding("ts")
    cnt = col("cnt")
    zero = lit(0).cast("bigint")
    boundaries = {
        ENTRY_WINDOW_COL: first_window,
        EXIT_WINDOW_COL: first_window + windows.overlap,
        "_forgotten": first_window + extended_windows.overlap,
    }
    changes = {
        ENTRY_WINDOW_COL: {"cnt": cnt, "prior_cnt": zero},
        EXIT_WINDOW_COL: {"cnt": -cnt, "prior_cnt": cnt},
        "_forgotten": {"cnt": zero, "prior_cnt": -cnt},
    }
    return _count_by_window_span(
        events, key, windows, boundaries, extended_windows.size
    ).transform(_accumulate_deltas, key, changes)


def each_window(runs: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode runs into one row per ``window_end``."""
    return (
        runs.withColumn(
            "window_end", explode(sequence(FIRST_WINDOW_COL, LAST_WINDOW_COL))
        )
        .withColumn("window_end", windows.end_of(col("window_end")))
        .drop(FIRST_WINDOW_COL, LAST_WINDOW_COL)
    )


def compute_trailing_counts(
    events: DataFrame,
    key: Sequence[str],
    lookback_seconds: int,
    counted: Column | None = None,
) -> DataFrame:
    """Compute trailing counts of events matching ``counted``, for every second ``ts`` in which a key has an event.

    ``cnt`` is the count in that second, ``recent`` the count in the ``lookback_seconds`` up to and including
    it, and ``latest`` the last second in that range with a match. By default every event is counted.

    Each event increments a running sum and decrements it on expiry, which avoids a self-join. A key's
    per-second counts are summed in short, independent time slices.
    """
    ts, cnt = col("ts"), col("cnt")
    increment = struct(ts, cnt.alias("_change"), lit(True).alias("_is_event"))
    decrement = struct(
        add_seconds(ts, lookback_seconds).alias("ts"),
        (-cnt).alias("_change"),
        lit(False).alias("_is_event"),
    )
    running_window = Window.partitionBy(*key, SLICE_COL).orderBy(ts, "_is_event")
    trailing_count = F.sum("_change").over(running_window)
    latest_ts = when(
        trailing_count > 0, F.max(when(col("_change") > 0, ts)).over(running_window)
    )
    return (
        events.groupBy(*key, time_bucket_start(ts, 1).alias("ts"))
        .agg((count("*") if counted is None else count_if(counted)).alias("cnt"))
        .withColumn(
            SLICE_COL,
            lookback_windows(
                ts, LOOKBACKS_PER_SLICE * lookback_seconds, lookback_seconds
            ),
        )
        .select(*key, SLICE_COL, inline(array(increment, decrement)))
        .withColumns(
            {"cnt": col("_change"), "recent": trailing_count, "latest": latest_ts}
        )
        .where(
            col("_is_event")
            & (ts >= add_seconds(f"{SLICE_COL}.start", lookback_seconds))
        )
        .select(*key, ts, cnt, "recent", "latest")
    )


def _count_by_window_span(
    events: DataFrame,
    group_cols: Sequence[str],
    windows: SlidingWindows,
    boundaries: Mapping[str, Column],
    retention_seconds: int,
    weight: str | None = None,
) -> Rows:
    """Count events by ``group_cols`` and ``boundaries``: the window indices at which their contribution changes.

    No event affects windows that end more than ``retention_seconds`` after it. Streaming state holds one
    count per group and pane until the pane closes, however many windows contain that pane.
    """
    span_cols = [*group_cols, *boundaries]
    total_count = F.sum("cnt").alias("cnt")
    event_spans = events.withColumns(
        {**boundaries, "cnt": col(weight) if weight else lit(1)}
    )
    event_spans = event_spans.where(col(ENTRY_WINDOW_COL) < col(EXIT_WINDOW_COL))
    if not events.isStreaming:
        return event_spans.groupBy(*span_cols).agg(total_count)

    # The aggregation drops a late event whose pane has closed, but it still counts in its open windows. So all
    # events also bypass the aggregation, and only those it dropped are kept from that branch afterwards.
    pane_counts = (
        event_spans.groupBy(windows.pane("ts"), *span_cols)
        .agg(total_count)
        .select(*span_cols, "cnt", lit(0).alias("_pane"))
    )
    passthrough = event_spans.select(*span_cols, "cnt", windows.first_holding("ts"))

    def is_pane_closed(watermark: int) -> Column:
        return col("_pane") <= watermark // windows.slide

    def finalize_slice(
        buffered: DataFrame, slice_start: int, slice_end: int
    ) -> DataFrame:
        # A slice covers the windows that end in it; boundaries outside that range are clamped to it.
        start_window, end_window = (
            lit(second // windows.slide + 1) for second in (slice_start, slice_end)
        )
        overlapping = buffered.where(
            (col(ENTRY_WINDOW_COL) < end_window)
            & (greatest(*boundaries) > start_window)
        )
        clamped = overlapping.withColumns(
            {
                name: least(greatest(name, start_window), end_window)
                for name in boundaries
            }
        )
        return clamped.groupBy(*span_cols).agg(total_count)

    return BufferedStream(
        pane_counts.union(passthrough),
        finalize_slice,
        retention_seconds,
        windows.slide,
        is_pane_closed,
    )


def _compute_distinct_deltas(
    spans: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    """Per key and span, count the distinct values that enter at its first window and that expire after its last."""
    value_window = Window.partitionBy(*key, value).orderBy(
        ENTRY_WINDOW_COL, EXIT_WINDOW_COL
    )
    overlaps_previous = lag(EXIT_WINDOW_COL).over(value_window) > col(ENTRY_WINDOW_COL)
    overlaps_next = lead(ENTRY_WINDOW_COL).over(value_window) < col(EXIT_WINDOW_COL)
    return (
        spans.withColumns({"_was_there": overlaps_previous, "_stays": overlaps_next})
        .groupBy(*key, ENTRY_WINDOW_COL, EXIT_WINDOW_COL)
        .agg(
            F.sum("cnt").alias("cnt"),
            (count("*") - count_if("_was_there")).alias("entering"),
            (count("*") - count_if("_stays")).alias("leaving"),
        )
    )


def _accumulate_deltas(
    spans: DataFrame, key: Sequence[str], changes: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Build runs from a running sum of ``changes``, which maps each boundary column to its delta per measure."""
    delta_structs = [
        struct(
            col(boundary_col).alias(FIRST_WINDOW_COL),
            *(delta.alias(name) for name, delta in measures.items()),
        )
        for boundary_col, measures in changes.items()
    ]
    key_window = Window.partitionBy(*key).orderBy(FIRST_WINDOW_COL)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(name).over(running_window) for name in changes[ENTRY_WINDOW_COL]
    }
    return (
        spans.repartition(get_shuffle_partitions(spans.sparkSession), *key)
        .select(*key, inline(array(*delta_structs)))
        .withColumns(
            {
                LAST_WINDOW_COL: lead(FIRST_WINDOW_COL).over(key_window) - 1,
                **running_totals,
            }
        )
        .where((col(FIRST_WINDOW_COL) <= col(LAST_WINDOW_COL)) & (col("cnt") > 0))
    )
