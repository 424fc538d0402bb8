"""Jobs that ingest the feeds into typed tables, partitioned by event day or hour.

The checkpoint tracks which files have been loaded, so reruns are idempotent and pick up only new files.
Invalid records are written unchanged to ``<output>/quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, pmod, when, xxhash64

from tidewatch.functions.nulls import all_not_null
from tidewatch.sinks.tables import KeyedTable, Parts, Table
from tidewatch.sources.feeds import (
    ACCESS_LOG_LINES,
    BEHAVIOR_LINES,
    LOGINS,
    ORDER_EVENTS,
    Feed,
    with_ts,
)
from tidewatch.sources.files import assign_line_numbers, with_file_metadata
from tidewatch.sources.lines import REQUEST_LINE, SHOP_LINE, LineLayout
from tidewatch.streaming.job import StreamJob, StreamSettings

LEDGER_SCHEMA = """
    file_name string, total_lines bigint, valid_lines bigint, first_bad_line bigint, min_ts timestamp, max_ts timestamp
"""
LEDGER_BUCKETS = 16


class InvalidLineError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


def load_shop_files(
    spark: SparkSession,
    source: str,
    output: str,
    settings: StreamSettings,
    *,
    strict: bool = False,
) -> Table:
    """Load the shop's comma-separated text files into ``<output>/events``.

    With ``strict``, an invalid line fails the job before any of its micro-batch is written.
    """
    return _load_text(
        StreamJob(spark, settings), SHOP_LINE, source, output, "events", strict
    )


def load_log_files(
    spark: SparkSession,
    source: str,
    output: str,
    settings: StreamSettings,
    *,
    strict: bool = False,
) -> Table:
    """Load web server log files into ``<output>/requests``.

    With ``strict``, an invalid line fails the job before any of its micro-batch is written.
    """
    return _load_text(
        StreamJob(spark, settings), REQUEST_LINE, source, output, "requests", strict
    )


def load_logins(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> Table:
    """Validate the schema of login attempt Parquet files and load them into ``<output>/events``."""
    return _load_events(StreamJob(spark, settings), LOGINS, "user_id", source, output)


def load_order_events(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> Table:
    """Validate the schema of order event Parquet files and load them into ``<output>/events``."""
    return _load_events(
        StreamJob(spark, settings), ORDER_EVENTS, "order_id", source, output
    )


def land_shop_messages(
    spark: SparkSession, source: str, output: str, settings: StreamSettings
) -> Table:
    """Ingest the shop's message stream into ``<output>/events``, deduplicating redelivered events.

    A duplicate can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Instead,
    each micro-batch is anti-joined against the target table, reading only the hourly partitions it touches.
    """
    job = StreamJob(spark, settings)
    lines = job.read_feed(BEHAVIOR_LINES, source)
    events = Table(
        spark,
        f"{output}/events",
        SHOP_LINE.accepted(lines, "seq").schema,
        Parts.hours("ts"),
    )
    quarantine = Table(spark, f"{output}/quarantine", SHOP_LINE.rejected(lines).schema)
    dedup_cols = [name for name in events.schema.names if name != "seq"]

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with SHOP_LINE.sorted_out(batch, "seq") as (valid, invalid):
            deduplicated = valid.groupBy(*dedup_cols).agg(F.min("seq").alias("seq"))
            events.write(
                deduplicated.join(
                    events.read(events.parts.of(valid)), dedup_cols, "left_anti"
                ),
                load_id,
                regroup=True,
            )
            quarantine.write(invalid, load_id)

    job.for_each_input("events", lines, write_batch)
    job.run()
    return events


def load_logs_with_ledger(
    spark: SparkSession,
    source: str,
    output: str,
    settings: StreamSettings,
    *,
    text: bool = False,
) -> Table:
    """Load log lines into ``<output>/requests`` and upsert per-file statistics into ``<output>/ledger``.

    ``source`` contains Parquet files of ``file_name``, ``line_no`` and ``line``, and a log file's lines may be
    spread over any number of them. With ``text`` it contains the raw log files, and the ledger is keyed by
    file path. The ledger is computed from the written rows, so the two are always consistent.
    """
    job = StreamJob(spark, settings)
    empty_lines = spark.createDataFrame([], ACCESS_LOG_LINES.schema)
    position_cols = ("file_name", "line_no")
    requests = Table(
        spark,
        f"{output}/requests",
        REQUEST_LINE.accepted(empty_lines, *position_cols).schema,
        Parts.days("ts"),
    )
    quarantine = Table(
        spark, f"{output}/quarantine", REQUEST_LINE.rejected(empty_lines).schema
    )
    buckets = Parts("bucket", pmod(xxhash64("file_name"), lit(LEDGER_BUCKETS)))
    ledger = KeyedTable(
        spark, f"{output}/ledger", LEDGER_SCHEMA, ["file_name"], buckets
    )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        lines = assign_line_numbers(batch) if text else batch
        requests.write(REQUEST_LINE.accepted(lines, *position_cols), load_id)
        quarantine.write(REQUEST_LINE.rejected(lines), load_id)
        written = requests.read_load(load_id).unionByName(
            quarantine.read_load(load_id), allowMissingColumns=True
        )
        batch_stats = written.groupBy("file_name").agg(
            count("*").alias("total_lines"),
            count("ts").alias("valid_lines"),
            F.min(when(isnull("ts"), col("line_no"))).alias("first_bad_line"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
        merge_aggs = {
            "total_lines": F.sum,
            "valid_lines": F.sum,
            "first_bad_line": F.min,
            "min_ts": F.min,
            "max_ts": F.max,
        }
        stats_by_file = batch_stats.unionByName(ledger.lookup(batch_stats)).groupBy(
            "file_name"
        )
        ledger.write(
            stats_by_file.agg(
                *(aggregate(name).alias(name) for name, aggregate in merge_aggs.items())
            ),
            load_id,
        )

    input_stream = (
        with_file_metadata(job.read_text(source))
        if text
        else job.read_feed(ACCESS_LOG_LINES, source)
    )
    job.for_each_input("requests", input_stream, write_batch)
    job.run()
    return ledger


def _load_text(
    job: StreamJob,
    layout: LineLayout,
    source: str,
    output: str,
    table_name: str,
    strict: bool,
) -> Table:
    lines = job.read_lines(source)
    target_table = Table(
        job.spark,
        f"{output}/{table_name}",
        layout.accepted(lines).schema,
        Parts.days("ts"),
    )
    quarantine = Table(job.spark, f"{output}/quarantine", layout.rejected(lines).schema)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        invalid = layout.rejected(batch)
        if strict and (invalid_row := invalid.first()):
            raise InvalidLineError(
                f"{invalid_row.reason} in {invalid_row.file_name}: {invalid_row.line!r}"
            )
        target_table.write(layout.accepted(batch), load_id)
        quarantine.write(invalid, load_id)

    job.for_each_input(table_name, lines, write_batch)
    job.run()
    return target_table


def _load_events(
    job: StreamJob, feed: Feed, key: str, source: str, output: str
) -> Table:
    """Load a feed's Parquet files. A schema mismatch fails the job before any of the micro-batch is written."""
    empty_events = with_ts(job.spark.createDataFrame([], feed.schema)).drop(
        "event_time"
    )
    events = Table(job.spark, f"{output}/events", empty_events.schema, Parts.days("ts"))
    quarantine = Table(job.spark, f"{output}/quarantine", feed.schema)

    def write_batch(files: DataFrame, load_id: str) -> None:
        if not (paths := [file.path for file in files.collect()]):
            return
        batch = feed.read_checked(job.spark, paths)
        events.write(batch.where(all_not_null(key, "ts")), load_id)
        quarantine.write(batch.where(~all_not_null(key, "ts")), load_id)

    job.for_each_input("events", job.watch_files(source), write_batch)
    job.run()
    return events
