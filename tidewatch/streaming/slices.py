"""Streaming support for ranking and pattern matching, which Spark only offers for batch DataFrames.

A streaming aggregation buffers each row, or each count per key and pane, once in the state store until the
watermark passes it. Emitted rows are appended to a table. Whenever the watermark advances, the batch
operator runs on the newly completed time slice plus its lookback period, which produces the final results
for that slice.

State is keyed by the whole row rather than by account or item, so a hot key is distributed across all state
partitions instead of being buffered in one. No rows are processed in Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    window,
)
from pyspark.sql.types import StructType

from tidewatch.functions.times import add_seconds

# The default slice length is a pattern's lookback divided by this value. Shorter slices emit final results
# with lower latency, but reread the lookback period more often.
SLICES_PER_LOOKBACK = 30


@dataclass(frozen=True)
class BufferedStream:
    """A streaming result computed per time slice, which :class:`tidewatch.streaming.job.StreamJob` can write.

    ``held`` is the append-mode aggregation. ``is_released(watermark)`` selects the rows of a micro-batch to
    store, given the previous batch's watermark. ``finish(buffered_df, start, end)`` computes a slice's results
    from the rows stored for it and for the preceding ``look_back`` seconds. Slice boundaries are multiples of
    ``default_step``, and all timestamps are epoch seconds.
    """

    held: DataFrame
    finish: Callable[[DataFrame, int, int], DataFrame]
    look_back: int
    default_step: int
    is_released: Callable[[int], Column] = lambda watermark: lit(True)

    def transform(
        self, transform_fn: Callable[..., DataFrame], *args: object
    ) -> BufferedStream:
        """Chain a transformation that operates on individual result rows or within a single window."""
        return replace(
            self,
            finish=lambda *slice_args: transform_fn(self.finish(*slice_args), *args),
        )

    def select(self, *columns: Column | str) -> BufferedStream:
        return self.transform(lambda df: df.select(*columns))

    def where(self, condition: Column | str) -> BufferedStream:
        return self.transform(lambda df: df.where(condition))

    @property
    def schema(self) -> StructType:
        return self.finish(
            self.held.sparkSession.createDataFrame([], self.held.schema).limit(0), 0, 0
        ).schema


# Operator return type: a DataFrame for batch input, a BufferedStream for streaming input.
Rows = DataFrame | BufferedStream


def apply_by_time_slice(
    events: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    result_ts_col: str,
    look_back: int,
    *,
    merge_copies: bool = False,
) -> Rows:
    """Apply ``transform_fn`` to a batch DataFrame, or per time slice to a stream with a watermark on ``ts``.

    Each result must depend only on events at its ``result_ts_col`` timestamp and in the preceding ``look_back``
    seconds. With ``merge_copies``, rows are deduplicated on all columns. Events that arrive too late
    are dropped entirely, so later results never contradict earlier ones.
    """
    if not events.isStreaming:
        return transform_fn(events.distinct() if merge_copies else events)
    # Recompute ts to strip its watermark metadata, so the one-second window is the only watermarked grouping column.
    df = events.withColumns({"_when": col("ts"), "ts": add_seconds("ts", 0)})
    aggregated_df = df.groupBy(window("_when", "1 second"), *events.columns).agg(
        count("*").alias("_copies")
    )
    if not merge_copies:
        aggregated_df = aggregated_df.withColumn(
            "_copy", explode(sequence(lit(1), "_copies"))
        )
    step = max(look_back // SLICES_PER_LOOKBACK, 1)
    return apply_to_finalized_rows(
        aggregated_df.select(*events.columns),
        transform_fn,
        result_ts_col,
        look_back,
        step,
    )


def apply_to_finalized_rows(
    aggregated_df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    result_ts_col: str,
    look_back: int,
    default_step: int,
) -> Rows:
    """Like :func:`apply_by_time_slice`, for rows an aggregation emits by the time the watermark passes their ``ts``."""
    if not aggregated_df.isStreaming:
        return transform_fn(aggregated_df)

    def compute_slice(buffered_df: DataFrame, start: int, end: int) -> DataFrame:
        return transform_fn(
            buffered_df.where(_in_time_range("ts", start - look_back, end))
        ).where(_in_time_range(result_ts_col, start, end))

    return BufferedStream(aggregated_df, compute_slice, look_back, default_step)


def _in_time_range(ts_col: str, start: int, end: int) -> Column:
    return (col(ts_col) >= timestamp_seconds(lit(start))) & (
        col(ts_col) < timestamp_seconds(lit(end))
    )
