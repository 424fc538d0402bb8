"""Ingestion and data quality queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidewatch.plans.feeds import jobs, quality
from tidewatch.session import materialize
from tidewatch.sources.feeds import (
    ACCESS_LOG_LINES,
    BEHAVIOR_LINES,
    CLICKSTREAM,
    LOGINS,
    ORDER_EVENTS,
)
from tidewatch.sources.lines import SHOP_LINE
from tidewatch.streaming.clock import deduplicate_with_counts
from tidewatch.streaming.replay import Recording, replay_job


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarantine table of every unparseable raw line, with its source position and rejection reason."""
    lines = quality.get_rejected_lines(
        BEHAVIOR_LINES.read(spark, data_dir), ACCESS_LOG_LINES.read(spark, data_dir)
    )
    return materialize(lines, "quarantine")


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each feed arrives, to help choose the allowed lateness of its jobs."""
    feeds = {
        feed.name: feed.read(spark, data_dir).select("seq", "ts")
        for feed in (CLICKSTREAM, LOGINS, ORDER_EVENTS)
    }
    return quality.compute_lateness_profile(
        feeds | {CLICKSTREAM.name: deduplicate_with_counts(feeds[CLICKSTREAM.name])}
    )


def event_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the login and order events into their typed tables and return the union."""
    logins = replay_job(spark, jobs.load_logins, LOGINS.path(data_dir))
    orders = replay_job(spark, jobs.load_order_events, ORDER_EVENTS.path(data_dir))
    logins = logins.withColumns({"feed": lit(LOGINS.name), "entity_id": col("user_id")})
    orders = orders.withColumns(
        {"feed": lit(ORDER_EVENTS.name), "entity_id": col("order_id")}
    )
    all_events = logins.unionByName(orders, allowMissingColumns=True)
    return all_events.select("feed", "seq", "entity_id", "ip", "event_type", "ts")


def stream_clickstream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the shop's message stream and return the typed, deduplicated events."""
    return replay_job(
        spark,
        jobs.land_shop_messages,
        Recording.of(BEHAVIOR_LINES, data_dir, SHOP_LINE),
    )


def stream_access_log_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of log lines and return the ledger of per-file statistics."""
    return replay_job(
        spark, jobs.load_logs_with_ledger, ACCESS_LOG_LINES.path(data_dir)
    )
