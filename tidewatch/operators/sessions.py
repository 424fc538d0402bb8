"""Sessionisation: splitting each key's events into sessions at inactivity gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, session_window

from tidewatch.functions.times import time_bucket_index, add_seconds
from tidewatch.operators.joins import join_lookup


def sessionise(
    events: DataFrame,
    key_cols: Sequence[str],
    max_gap: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate batch or streaming events into sessions. A gap of more than ``max_gap`` seconds starts a new one.

    Returns the key, ``started_at``, ``ended_at`` and the aggregates in ``measures``. A stream emits each
    session once, when the watermark shows that it has ended.
    """
    if events.isStreaming:
        # The extra microsecond keeps the session open for an event exactly max_gap seconds after the previous one.
        grouped = events.groupBy(
            *key_cols, session_window("ts", f"{max_gap} seconds 1 microsecond")
        )
    else:
        grouped = _with_session_id(events, key_cols, max_gap).groupBy(
            *key_cols, "_session"
        )
    bounds = {"started_at": F.min("ts"), "ended_at": F.max("ts")}
    sessions = grouped.agg(
        *(expr.alias(name) for name, expr in {**bounds, **measures}.items())
    )
    return sessions.select(*key_cols, *bounds, *measures)


def _with_session_id(
    events: DataFrame, key_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Assign sequential session IDs within each key.

    A key's events in a time bucket of ``max_gap`` seconds always share a session, so only one summary row
    per bucket has to be sorted, however many events the key has.
    """
    bucketed_events = events.withColumn("_cell", time_bucket_index("ts", max_gap))
    key_window = Window.partitionBy(*key_cols).orderBy("_cell")
    session_ids = (
        bucketed_events.groupBy(*key_cols, "_cell")
        .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
        .withColumn(
            "_after_pause",
            col("_first") > add_seconds(lag("_last").over(key_window), max_gap),
        )
        .select(
            *key_cols,
            "_cell",
            count_if("_after_pause").over(key_window).alias("_session"),
        )
    )
    return join_lookup(bucketed_events, session_ids, [*key_cols, "_cell"])
