"""Emit each order's outcome as soon as an event determines it, with corrections for late-arriving payments."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tidewatch.functions.times import HOUR, MICROS_PER_SECOND
from tidewatch.operators.timeline import Timeline, running_min
from tidewatch.plans.orders.payments import (
    PAYMENT_TIMEOUT_SECONDS,
    SUCCESS,
    TIMEOUT,
    is_create,
    is_pay,
    filter_valid_order_events,
)
from tidewatch.session import cached
from tidewatch.sinks.tables import Parts, Table
from tidewatch.streaming.clock import FeedProgress
from tidewatch.streaming.job import StreamJob

NOTIFICATION_SCHEMA = "create_seq bigint, order_id bigint, outcome string, trigger_seq bigint, corrects boolean"
ORDER_EVENT_SCHEMA = "order_id bigint, ts timestamp, seq bigint, event_type string"


class OrderNotificationLog:
    """Maintains a ``log`` table with one row each time a create event's outcome is set or corrected.

    A create event succeeds when the first payment within its payment window arrives. It times out if any event
    at or after its deadline arrives first. Late events are never dropped, so a watermark cannot bound the state.
    Instead, create and pay events are stored in hourly partitions, and each micro-batch reads only those it needs.
    """

    def __init__(
        self, job: StreamJob, path: str, within: int = PAYMENT_TIMEOUT_SECONDS
    ) -> None:
        self.log = Table(job.spark, path, NOTIFICATION_SCHEMA)
        self.history = job.inner_table("steps", ORDER_EVENT_SCHEMA, Parts.hours("ts"))
        self.within = within

    def announce(self, order_events: DataFrame, load_id: str) -> None:
        """Write the notifications triggered by a micro-batch. Batches must arrive in ``seq`` order."""
        if self.history.has(load_id):
            return
        prev_progress = FeedProgress(**self.history.note())
        with cached(filter_valid_order_events(order_events)) as events:
            if not (progress := prev_progress.after(events)):
                return
            new_events = events.where(is_create() | is_pay())
            stored_events = self._known_steps(
                new_events, prev_progress, progress
            ).withColumn("is_new", lit(False))
            creations = self._creations(
                stored_events.union(new_events.withColumn("is_new", lit(True)))
            )
            with cached(creations):
                self.log.write(
                    self._notices(self._with_expiry(creations, events), prev_progress),
                    load_id,
                )
            self.history.write(new_events, load_id, note=asdict(progress))

    def close(self, load_id: str) -> None:
        """Write timeouts for the create events still pending at the end of input."""
        max_event_time = FeedProgress(**self.history.note()).clock // MICROS_PER_SECOND
        recent_events = self.history.read(self._hours_until(max_event_time)).withColumn(
            "is_new", lit(False)
        )
        pending = self._creations(recent_events).where(
            isnull("paid") & (col("deadline") > max_event_time)
        )
        timeout_cols = {
            "outcome": lit(TIMEOUT),
            "trigger_seq": lit(None).cast("bigint"),
            "corrects": lit(False),
        }
        self.log.write(pending.withColumns(timeout_cols), load_id)

    def _hours_until(self, end_time: int) -> list[str]:
        return [
            str(hour)
            for hour in range((end_time - self.within) // HOUR, end_time // HOUR + 1)
        ]

    def _known_steps(
        self, new_events: DataFrame, prev_progress: FeedProgress, progress: FeedProgress
    ) -> DataFrame:
        """Read the relevant history for orders with new events or with a deadline that passed in this batch."""
        event_time = unix_seconds("ts")
        hour_range = sequence(
            floor((event_time - self.within) / HOUR),
            floor((event_time + self.within) / HOUR),
        )
        affected_hours = new_events.select(explode(hour_range).alias("hour")).select(
            timestamp_seconds(col("hour") * HOUR)
        )
        partitions = self.history.parts.of(
            affected_hours.toDF("ts")
        ) + self._hours_until(prev_progress.clock // MICROS_PER_SECOND)
        stored_events = self.history.read(partitions)
        is_due = is_create() & (event_time + self.within).between(
            prev_progress.clock // MICROS_PER_SECOND + 1,
            progress.clock // MICROS_PER_SECOND,
        )
        return stored_events.join(
            new_events.union(stored_events.where(is_due)).select("order_id").distinct(),
            "order_id",
            "left_semi",
        )

    def _creations(self, events: DataFrame) -> DataFrame:
        """Return each create event with its ``deadline`` and ``paid``, the first-arriving payment in its window.

        Event time is split into buckets as wide as the timeout. A matching payment is either later in the create
        event's bucket or before the deadline in the next one, so two running minima replace a many-to-many join.
        """
        event_time = unix_seconds("ts")
        seq = col("seq")
        deadline_or_pay_time = when(is_create(), event_time + self.within).otherwise(
            event_time
        )

        def build_scan_key(
            side: int, time_col: Column, position: Column, tiebreaker: Column
        ) -> Column:
            bucket = floor(time_col / self.within)
            return struct(
                lit(side).alias("side"),
                bucket.alias("cell"),
                position.alias("position"),
                tiebreaker.alias("tie"),
            )

        backward_key = build_scan_key(
            0, event_time, bitwise_not(event_time), bitwise_not(seq)
        )
        forward_key = build_scan_key(
            1,
            deadline_or_pay_time,
            2 * deadline_or_pay_time + is_pay().cast("int"),
            seq,
        )
        keyed_events = events.select("*", inline(array(backward_key, forward_key)))
        payment = when(is_pay(), struct(seq, "is_new"))
        return (
            running_min(
                keyed_events,
                Timeline(("order_id", "side", "cell"), ("position", "tie")),
                payment,
                "paid",
            )
            .where(is_create())
            .groupBy(
                seq.alias("create_seq"),
                "order_id",
                "is_new",
                (event_time + self.within).alias("deadline"),
            )
            .agg(F.min("paid").alias("paid"))
        )

    @staticmethod
    def _with_expiry(creations: DataFrame, events: DataFrame) -> DataFrame:
        """Add ``expiry``, the minimum ``seq`` of the ``events`` at or after the deadline."""
        min_seq_by_second = events.groupBy(unix_seconds("ts").alias("deadline")).agg(
            F.min("seq").alias("create_seq")
        )
        combined = creations.unionByName(
            min_seq_by_second, allowMissingColumns=True
        ).withColumn("is_step", isnull("order_id"))
        latest_first = Timeline(
            (), ("deadline", "is_step", "create_seq"), descending=True
        )
        is_event_marker = col("is_step")
        return running_min(
            combined, latest_first, when(is_event_marker, col("create_seq")), "expiry"
        ).where(~is_event_marker)

    @staticmethod
    def _notices(creations: DataFrame, prev_progress: FeedProgress) -> DataFrame:
        create_seq = col("create_seq")
        is_new = col("is_new")
        was_past_deadline = col("deadline") <= prev_progress.clock // MICROS_PER_SECOND
        success_seq = when(isnotnull("paid"), greatest("paid.seq", create_seq))
        timeout_seq = when(was_past_deadline, create_seq).when(
            isnotnull("expiry"), greatest("expiry", create_seq)
        )
        timed_out = isnotnull(timeout_seq) & coalesce(
            timeout_seq < success_seq, lit(True)
        )

        def build_notification(
            outcome: str, trigger_seq: Column, is_correction: Column
        ) -> Column:
            return struct(
                lit(outcome).alias("outcome"),
                trigger_seq.alias("trigger_seq"),
                is_correction.alias("corrects"),
            )

        timeout = when(
            timed_out & (is_new | ~was_past_deadline),
            build_notification(TIMEOUT, timeout_seq, lit(False)),
        )
        success = when(
            isnotnull("paid") & (is_new | col("paid.is_new")),
            build_notification(SUCCESS, success_seq, timed_out),
        )
        return creations.select(
            create_seq, "order_id", inline(array_compact(array(timeout, success)))
        )
