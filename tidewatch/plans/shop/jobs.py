"""The shop's streaming jobs, from raw message ingestion to hot-item reports."""

from __future__ import annotations

from typing import TextIO

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators.ranking import top_n_per_window
from tidewatch.plans.shop.events import filter_valid_views
from tidewatch.plans.shop.rankings import (
    SLIDING_HOUR,
    TOP_ITEMS,
    build_hot_item_reports,
)
from tidewatch.sinks.console import make_table_and_console_sink
from tidewatch.sinks.tables import Table
from tidewatch.sources.feeds import BEHAVIOR_LINES, CLICKSTREAM
from tidewatch.sources.lines import SHOP_LINE
from tidewatch.sources.topics import open_topic
from tidewatch.streaming.clock import with_streaming_event_clock
from tidewatch.streaming.intake import ingest_valid_events
from tidewatch.streaming.job import StreamJob, StreamSettings
from tidewatch.streaming.slices import Rows

# Default topic for shop messages and consumer group for the ranking job.
TOPIC = "hotitems"
CONSUMER_GROUP = "consumer-group"


def report_hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    settings: StreamSettings,
    *,
    text: bool = False,
) -> Table:
    """Parse shop messages and report the past hour's three most viewed items every five minutes.

    ``source`` contains Parquet files with ``seq`` and ``line`` columns, or plain text files if ``text`` is set.
    Reports are written to ``<output>/reports`` as their windows close, and invalid lines to ``<output>/quarantine``.
    """
    job = StreamJob(spark, settings)
    lines = job.read_lines(source) if text else job.read_feed(BEHAVIOR_LINES, source)
    reports = job.append(
        "reports", _build_report_stream(job, lines, output), f"{output}/reports"
    )
    job.run()
    return reports


def publish_lines(
    spark: SparkSession,
    source: str,
    output: str,
    settings: StreamSettings,
    *,
    topic: str = TOPIC,
) -> None:
    """Publish every line of the text files in ``source``, unchanged, as a keyless message on ``topic``.

    ``output`` is ``kafka://host:port`` or a directory of topics. Later runs skip files already published.
    """
    job = StreamJob(spark, settings)
    job.for_each_input(
        "messages",
        job.read_lines(source).select("line"),
        open_topic(output, topic).publish,
    )
    job.run()


def print_live_hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    settings: StreamSettings,
    *,
    topic: str = TOPIC,
    group: str = CONSUMER_GROUP,
    console: TextIO | None = None,
) -> Table:
    """Consume the topic from the latest offset and print each hot-item report when its window closes.

    ``source`` is ``kafka://host:port`` or a directory of topics. On restart, the job resumes where it stopped.
    Reports are also written to ``<output>/reports``, and invalid lines to ``<output>/quarantine``.
    """
    job = StreamJob(spark, settings)
    report_stream = _build_report_stream(
        job, open_topic(source, topic).subscribe(job, group), output
    )
    reports = Table(spark, f"{output}/reports", report_stream.schema)
    job.for_each_result(
        "reports", report_stream, make_table_and_console_sink(reports, console)
    )
    job.run()
    return reports


def rank_items_as_they_arrive(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> Table:
    """Rank hot items from typed shop events with a zero watermark delay.

    A window closes as soon as any event at or after its end arrives. A late view still counts in any
    of its windows that remain open. The job fails if files do not arrive in ``seq`` order.
    """
    job = StreamJob(spark, settings)
    clicks = job.read_feed(CLICKSTREAM, source).select(
        "seq", "item_id", "behavior", "ts"
    )
    views = filter_valid_views(
        job.watermarked(
            with_streaming_event_clock(job, clicks, merge_copies=True), lateness=0
        ),
        "item_id",
    )
    top_items = top_n_per_window(
        views, "item_id", SLIDING_HOUR, TOP_ITEMS, weight="copies", clock="clock"
    )
    ranking = job.append("ranking", top_items, output)
    job.run()
    return ranking


def _build_report_stream(job: StreamJob, lines: DataFrame, output: str) -> Rows:
    return build_hot_item_reports(
        ingest_valid_events(
            job, lines, SHOP_LINE, f"{output}/quarantine", "item_id", "behavior", "ts"
        )
    )
