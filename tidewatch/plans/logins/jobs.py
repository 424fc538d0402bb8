"""Streaming jobs for login attempts. Each reads Parquet files and appends alerts to a table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from tidewatch.plans.logins.detectors import (
    FAIL,
    detect_failure_bursts,
    detect_failure_pairs,
)
from tidewatch.sinks.tables import Table
from tidewatch.sources.feeds import LOGINS
from tidewatch.streaming.clock import with_streaming_event_clock
from tidewatch.streaming.job import StreamJob, StreamSettings


def alert_on_fail_bursts(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> Table:
    """Raise an alert when an account has multiple failed logins before a two-second deadline.

    The alert contains the first of those failures and is written once the deadline has passed.
    """
    job = StreamJob(spark, settings)
    first_failures = detect_failure_bursts(
        job.watermarked(job.read_feed(LOGINS, source))
    ).select(
        col("first_seq").alias("seq"),
        "user_id",
        col("first_ip").alias("ip"),
        lit(FAIL).alias("event_type"),
        col("first_time").alias("event_time"),
    )
    alerts = job.append("alerts", first_failures, output)
    job.run()
    return alerts


def alert_on_fail_pairs(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> Table:
    """Raise an alert with both IPs when an account has two consecutive failed logins within two seconds."""
    job = StreamJob(spark, settings)
    pairs = detect_failure_pairs(job.watermarked(job.read_feed(LOGINS, source)))
    ip_pairs = pairs.select(
        "user_id", "first_ip", "second_ip", lit(FAIL).alias("event_type")
    )
    alerts = job.append("alerts", ip_pairs, output)
    job.run()
    return alerts


def alert_on_bursts_as_they_arrive(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> Table:
    """Detect bursts of failed logins with a zero watermark delay.

    Deadlines expire based on the maximum event time seen so far. A late failure is not dropped: it is grouped
    with its account's pending failures on arrival. The job fails if files do not arrive in ``seq`` order.
    """
    job = StreamJob(spark, settings)
    logins = with_streaming_event_clock(
        job, job.read_feed(LOGINS, source).drop("event_time")
    )
    restamped_logins = logins.withColumns({"happened": col("ts"), "ts": col("clock")})
    first_failures = detect_failure_bursts(
        job.watermarked(restamped_logins, lateness=0), happened="happened"
    ).select(
        col("first_seq").alias("seq"),
        "user_id",
        col("first_ip").alias("ip"),
        col("first_time").alias("event_time"),
        "failures",
    )
    alerts = job.append("alerts", first_failures, output)
    job.run()
    return alerts
