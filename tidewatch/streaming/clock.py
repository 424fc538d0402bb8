"""A per-row event-time clock for jobs with zero tolerance for out-of-order events.

Spark's watermark advances between micro-batches, so which rows count as late depends on batch boundaries.
The event clock of a row is the running maximum of ``ts`` in ``seq`` order, including the row itself. It
depends only on the feed, so rules based on it are deterministic.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    posexplode,
    timestamp_micros,
    unix_micros,
)

from tidewatch.operators.timeline import Timeline, get_segment_rows, running_max
from tidewatch.session import cached, materialize
from tidewatch.streaming.job import StreamJob


class OutOfSequenceError(ValueError):
    """Raised when a job that relies on arrival order receives a ``seq`` lower than one already processed."""


@dataclass(frozen=True)
class FeedProgress:
    """The high-water marks of a feed: its maximum ``seq``, and its ``clock`` in epoch microseconds."""

    seq: int = -(2**63)
    clock: int = -1

    def after(self, batch_df: DataFrame) -> FeedProgress | None:
        """Return the progress after this batch, or None if it is empty. Raise if ``seq`` goes backwards."""
        min_seq, max_seq, max_ts_micros = batch_df.agg(
            F.min("seq"), F.max("seq"), unix_micros(F.max("ts"))
        ).first()
        if min_seq is None:
            return None
        if min_seq < self.seq:
            raise OutOfSequenceError(
                f"seq {min_seq} came after seq {self.seq}. Files must appear in seq order."
            )
        return FeedProgress(max_seq, max(max_ts_micros, self.clock))


def with_event_clock(events: DataFrame, *partition_cols: str) -> DataFrame:
    """Add the ``clock`` column to a batch DataFrame, dropping rows with a null ``ts``.

    Rows are sorted within segments of consecutive ``seq``, each seeded with the maximum ``ts`` of the preceding
    segments. If the input contains several feeds, ``partition_cols`` identify them and each gets its own clock.
    """
    segment_id = call_function("div", col("seq"), lit(get_segment_rows(events)))
    segmented_df = events.where(isnotnull("ts")).withColumn("_stretch", segment_id)
    keys = [*partition_cols, "_stretch"]
    max_ts_df = segmented_df.groupBy(*keys).agg(
        array(lit(None), F.max("ts")).alias("times")
    )
    boundaries_df = materialize(
        max_ts_df.select(*keys, posexplode("times").alias("is_end", "ts")), "stretches"
    )
    running_max_df = running_max(
        boundaries_df,
        Timeline(partition_cols, ("_stretch", "is_end")),
        col("ts"),
        "_carried",
    )
    clock = greatest(
        "_carried", F.max("ts").over(Window.partitionBy(*keys).orderBy("seq"))
    )
    segment_starts_df = running_max_df.where("is_end = 0").select(*keys, "_carried")
    return segmented_df.join(segment_starts_df, keys).select(
        *events.columns, clock.alias("clock")
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows, which no sort key can separate, and record their count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def with_streaming_event_clock(
    job: StreamJob, events: DataFrame, *, merge_copies: bool = False
) -> DataFrame:
    """Apply :func:`with_event_clock` to a stream. Fails with :class:`OutOfSequenceError` if not in ``seq`` order.

    One query adds the clock and writes to an intermediate table, carrying the clock across micro-batches; the
    returned stream reads that table. Set ``merge_copies`` for feeds that can have duplicate ``seq`` values.
    """
    schema_df = (
        deduplicate_with_counts(events) if merge_copies else events
    ).withColumn("clock", col("ts"))
    arrivals_table = job.inner_table("arrivals", schema_df.schema)

    def write_with_clock(batch_df: DataFrame, load_id: str) -> None:
        if arrivals_table.has(load_id):
            return
        prev_progress = FeedProgress(**arrivals_table.note())
        with cached(
            deduplicate_with_counts(batch_df) if merge_copies else batch_df
        ) as df:
            if progress := prev_progress.after(df):
                clock = greatest("clock", timestamp_micros(lit(prev_progress.clock)))
                arrivals_table.write(
                    with_event_clock(df).withColumn("clock", clock),
                    load_id,
                    note=asdict(progress),
                )

    job.for_each_input("arrivals", events.where(isnotnull("ts")), write_with_clock)
    return job.follow(arrivals_table)
