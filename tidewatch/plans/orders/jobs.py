"""Streaming jobs for order events. Each reads Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from tidewatch.plans.orders.notices import OrderNotificationLog
from tidewatch.plans.orders.payments import (
    PAYMENT_TIMEOUT_SECONDS,
    SUCCESS,
    TIMEOUT,
    order_outcomes,
    compute_timeout_rates,
)
from tidewatch.plans.orders.status import OrderStatusTable
from tidewatch.session import cached
from tidewatch.sinks.tables import Table
from tidewatch.sources.feeds import ORDER_EVENTS
from tidewatch.streaming.clock import with_streaming_event_clock
from tidewatch.streaming.job import StreamJob, StreamSettings, Until

OUTCOME_SCHEMA = "create_seq bigint, order_id bigint, outcome string, created_at timestamp, deadline timestamp"


@dataclass(frozen=True)
class OutcomeTables:
    """Separate output tables for orders paid on time and orders that timed out."""

    paid: Table
    timed_out: Table

    def write(self, outcomes: DataFrame, load_id: str) -> None:
        with cached(outcomes):
            self.paid.write(outcomes.where(col("outcome") == SUCCESS), load_id)
            self.timed_out.write(outcomes.where(col("outcome") == TIMEOUT), load_id)

    def read(self) -> DataFrame:
        return self.paid.read().union(self.timed_out.read())


def route_orders(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> OutcomeTables:
    """Write orders paid within fifteen minutes to ``<output>/paid`` and the rest to ``<output>/timed_out``.

    An order times out when the watermark passes its deadline, even if it receives no further events.
    """
    job = StreamJob(spark, settings)
    outcomes = order_outcomes(
        job.watermarked(job.read_feed(ORDER_EVENTS, source))
    ).select(
        "create_seq",
        "order_id",
        "outcome",
        timestamp_seconds("create_time").alias("created_at"),
        timestamp_seconds(col("create_time") + PAYMENT_TIMEOUT_SECONDS).alias(
            "deadline"
        ),
    )
    tables = OutcomeTables(
        *(
            Table(spark, f"{output}/{name}", OUTCOME_SCHEMA)
            for name in ("paid", "timed_out")
        )
    )
    job.for_each_result("outcomes", outcomes, tables.write)
    job.run()
    return tables


def announce_orders(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> Table:
    """Log each order's outcome in the micro-batch that determines it, correcting it for late-arriving payments.

    There is no watermark delay and late events are never dropped. The job fails if files do not arrive in
    ``seq`` order.
    """
    job = StreamJob(spark, settings)
    notifications = OrderNotificationLog(job, output)
    job.for_each_input(
        "notices", job.read_feed(ORDER_EVENTS, source), notifications.announce
    )
    job.run()
    if settings.until is Until.END_OF_INPUT:
        notifications.close("end-of-input")
    return notifications.log


def track_order_status(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> OrderStatusTable:
    """Upsert each order's current payment status into a table. Late events are never dropped."""
    job = StreamJob(spark, settings)
    statuses = OrderStatusTable(spark, output)
    job.for_each_input("statuses", job.read_feed(ORDER_EVENTS, source), statuses.apply)
    job.run()
    return statuses


def watch_timeout_rate(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> Table:
    """Compute the order timeout rate over one-hour sliding windows to detect payment outages."""
    job = StreamJob(spark, settings)
    outcomes = order_outcomes(job.watermarked(job.read_feed(ORDER_EVENTS, source)))
    staging_table = job.inner_table(
        "outcomes", "ts timestamp, outcome string, wait_seconds bigint"
    )
    outcomes_by_create_time = outcomes.select(
        timestamp_seconds("create_time").alias("ts"), "outcome", "wait_seconds"
    )
    job.for_each_result("outcomes", outcomes_by_create_time, staging_table.write)
    # An outcome is known at most PAYMENT_TIMEOUT_SECONDS after order creation, which bounds its lateness.
    rates = job.append(
        "rates",
        compute_timeout_rates(
            job.watermarked(job.follow(staging_table), lateness=PAYMENT_TIMEOUT_SECONDS)
        ),
        output,
    )
    job.run()
    return rates


def decide_orders_as_they_arrive(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> Table:
    """Label orders as paid or timed out with a zero watermark delay.

    Events older than the maximum event time seen so far are dropped, so a late-arriving payment turns a success
    into a timeout. The job fails if files do not arrive in ``seq`` order.
    """
    job = StreamJob(spark, settings)
    events = with_streaming_event_clock(
        job, job.read_feed(ORDER_EVENTS, source).drop("event_time")
    )
    on_time_events = job.watermarked(
        events.where(col("ts") == col("clock")), lateness=0
    )
    outcomes = job.append(
        "outcomes",
        order_outcomes(on_time_events).select("create_seq", "order_id", "outcome"),
        output,
    )
    job.run()
    return outcomes
