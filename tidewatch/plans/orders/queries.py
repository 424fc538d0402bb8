"""Order queries that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.orders import jobs, payments
from tidewatch.sources.feeds import ORDER_EVENTS
from tidewatch.streaming.replay import Recording, replay_job


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each create event as paid on time or timed out."""
    return payments.order_outcomes(ORDER_EVENTS.read(spark, data_dir))


def orders_timed_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return create events that timed out, distinguishing those paid too late from those never paid."""
    return payments.find_timed_out_orders(ORDER_EVENTS.read(spark, data_dir))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that do not complete an order."""
    return payments.unmatched_payments(ORDER_EVENTS.read(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at the start of each minute."""
    return payments.open_order_backlog(ORDER_EVENTS.read(spark, data_dir))


def approx_pay_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly payment latency percentiles."""
    return payments.estimate_payment_latency_quantiles(
        ORDER_EVENTS.read(spark, data_dir)
    )


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order stream through the routing job and return the union of its paid and timed-out outputs."""
    return replay_job(spark, jobs.route_orders, Recording.of(ORDER_EVENTS, data_dir))


def order_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order stream through the notification job and return its log of outcomes and corrections."""
    return replay_job(spark, jobs.announce_orders, Recording.of(ORDER_EVENTS, data_dir))


def stream_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment status, upserted from the order stream."""
    return replay_job(
        spark, jobs.track_order_status, Recording.of(ORDER_EVENTS, data_dir)
    )


def stream_order_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order timeout rate over one-hour sliding windows."""
    return replay_job(
        spark, jobs.watch_timeout_rate, Recording.of(ORDER_EVENTS, data_dir)
    )


def stream_order_outcomes_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order outcomes, dropping events older than the maximum event time seen so far."""
    return replay_job(
        spark, jobs.decide_orders_as_they_arrive, Recording.of(ORDER_EVENTS, data_dir)
    )
