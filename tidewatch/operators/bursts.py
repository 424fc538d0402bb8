"""Burst detection: multiple events for the same key that accumulate before a deadline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    min_by,
    struct,
)

from tidewatch.functions.times import add_seconds
from tidewatch.operators.sequences import match_asof_forward
from tidewatch.operators.timeline import Timeline
from tidewatch.streaming.slices import Rows, apply_by_time_slice


def detect_bursts(
    events: DataFrame,
    timeline: Timeline,
    within: int,
    min_count: int = 2,
    *,
    measures: Mapping[str, Column] | None = None,
    happened: str = "ts",
) -> Rows:
    """Detect bursts in a batch or streaming DataFrame.

    Every event sets a deadline ``within`` seconds after its ``happened`` timestamp. Deadlines are never
    cancelled, and each one clears all pending events for the key, including those exactly at the deadline.
    Events cleared together form a burst if there are at least ``min_count`` of them.

    ``happened`` may name a timestamp column earlier than ``ts``, for events ordered by arrival time. A
    deadline that has already expired on arrival then fires immediately after its event.

    Returns the key, ``deadline``, ``cleared_at`` (equal to the deadline unless it had already expired),
    ``cnt``, the struct ``first`` with the earliest event, and the aggregates in ``measures``.
    """
    tiebreak_cols = [name for name in timeline.order if name != "ts"]

    def detect_in_slice(df: DataFrame) -> DataFrame:
        # Insert deadlines into the timeline as rows, so each event can be matched to the next deadline row.
        ts = col("ts")
        deadline = add_seconds(happened, within)
        event_row = _build_sort_key(
            ts, ends_instant=lit(False), deadline=lit(None).cast("timestamp")
        )
        deadline_row = _build_sort_key(
            greatest(ts, deadline), ends_instant=deadline >= ts, deadline=deadline
        )
        merged = df.select("*", inline(array(event_row, deadline_row)))
        merged_timeline = Timeline(
            timeline.key, ("_at", "_ends_instant", *tiebreak_cols, "_is_deadline")
        )
        is_deadline = col("_is_deadline")
        event = struct(*(name for name in df.columns if name not in timeline.key))
        return (
            match_asof_forward(
                merged, merged_timeline, ~is_deadline, {"_by": is_deadline}
            )
            .groupBy(
                *timeline.key,
                col("_by._deadline").alias("deadline"),
                col("_by._at").alias("cleared_at"),
                struct(*(f"_by.{name}" for name in tiebreak_cols)).alias("_set_by"),
            )
            .agg(
                count("*").alias("cnt"),
                min_by(event, struct(*timeline.order)).alias("first"),
                *(measure.alias(name) for name, measure in (measures or {}).items()),
            )
            .where(col("cnt") >= min_count)
            .drop("_set_by")
        )

    return apply_by_time_slice(
        events, detect_in_slice, "cleared_at", look_back=2 * within
    )


def _build_sort_key(ts: Column, ends_instant: Column, deadline: Column) -> Column:
    return struct(
        ts.alias("_at"),
        ends_instant.alias("_ends_instant"),
        deadline.isNotNull().alias("_is_deadline"),
        deadline.alias("_deadline"),
    )
