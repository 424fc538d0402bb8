"""Streaming job for web server access logs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidewatch.plans.web.traffic import build_hot_url_reports
from tidewatch.sinks.console import make_table_and_console_sink
from tidewatch.sinks.tables import Table
from tidewatch.sources.lines import REQUEST_LINE
from tidewatch.streaming.intake import ingest_valid_events
from tidewatch.streaming.job import StreamJob, StreamSettings


def report_hot_urls(
    spark: SparkSession,
    source: str,
    output: str,
    settings: StreamSettings,
    *,
    echo: bool = False,
) -> Table:
    """Stream log files and report the top five URLs per ten-minute window, sliding every five seconds.

    Reports are written to ``<output>/reports`` as their windows close, and invalid lines to ``<output>/quarantine``.
    If ``echo`` is set, reports are also printed to the console.
    """
    job = StreamJob(spark, settings)
    requests = ingest_valid_events(
        job, job.read_lines(source), REQUEST_LINE, f"{output}/quarantine", "url", "ts"
    )
    reports = build_hot_url_reports(requests)
    report_table = Table(spark, f"{output}/reports", reports.schema)
    job.for_each_result(
        "reports",
        reports,
        make_table_and_console_sink(report_table) if echo else report_table.write,
    )
    job.run()
    return report_table
