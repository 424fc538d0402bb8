"""Orchestration of streaming queries as a job that can be stopped, resumed and finalized."""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidewatch.functions.times import MAX_EPOCH_SECONDS
from tidewatch.locations import Location
from tidewatch.session import cached, get_shuffle_partitions, temporary_settings
from tidewatch.sinks.console import print_rows
from tidewatch.sinks.tables import Parts, Table
from tidewatch.sources.feeds import Feed, with_ts
from tidewatch.sources.files import read_file_stream
from tidewatch.streaming.slices import BufferedStream, Rows

logger = logging.getLogger(__name__)

# Timestamp of the end-of-input marker row: later than any event time plus any allowed lateness.
END_OF_TIME = 4 * MAX_EPOCH_SECONDS

# Applied unless set in the session. RocksDB keeps state off-heap and on disk, and merging session
# windows before the shuffle avoids sending all rows of a hot key to one task.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Schema of Spark's binaryFile source.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Struct column that carries side-output rows in a result stream.
SIDE_COL = "_side"

# A sink receives one micro-batch and a load ID that stays the same if the batch is replayed.
Sink = Callable[[DataFrame, str], None]


class Until(Enum):
    """Determines when a job terminates."""

    STOPPED = "stopped"
    """Keep processing new input until stopped."""
    CAUGHT_UP = "caught-up"
    """Process the available input and return. Open windows and deadlines carry over to the next run."""
    END_OF_INPUT = "end-of-input"
    """Treat the input as complete: process it, then close all windows and deadlines. This is irreversible."""


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    ``checkpoint``: the directory from which the job resumes. Must be shared by all executors.
    ``lateness``: the watermark delay in seconds. Events within this of the newest one are never dropped as late.
    ``release_every``: the event-time interval, in seconds, whose results are emitted together. By default a
    window is emitted as soon as it closes; a longer interval means fewer lookback reads. Fixed for a checkpoint.
    ``bytes_per_batch``: the maximum input size per micro-batch, in whole files or messages. Unlimited by default.
    ``trigger_seconds``: the trigger interval for a job that runs until stopped.
    ``show_rows``: the number of rows of each micro-batch to also print to the console.
    ``remember_days``: the maximum file age, which bounds the file names a long-running job tracks in memory. Files
    modified more than this many days before the newest file are skipped. Unlimited by default.
    """

    checkpoint: str
    lateness: int = 0
    until: Until = Until.STOPPED
    release_every: int | None = None
    bytes_per_batch: int | None = None
    trigger_seconds: int = 5
    show_rows: int = 0
    remember_days: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.lateness <= MAX_EPOCH_SECONDS:
            raise ValueError(
                f"The lateness must be between 0 and {MAX_EPOCH_SECONDS} seconds."
            )
        if self.release_every is not None and self.release_every < 1:
            raise ValueError("The release step must be at least one second.")
        if self.remember_days is not None and self.remember_days < 1:
            raise ValueError("Files must be remembered for at least one day.")


@dataclass(frozen=True)
class _OutputQuery:
    """A streaming query definition. ``deliver`` is called with each micro-batch and its batch ID."""

    name: str
    stream: DataFrame
    deliver: Callable[[DataFrame, int], None]


class StreamJob:
    """One or more streaming queries under one checkpoint. Declare inputs and outputs, then call :meth:`run`."""

    def __init__(self, spark: SparkSession, settings: StreamSettings) -> None:
        self.spark = spark
        self.settings = settings
        self._home = Location(spark, settings.checkpoint)
        self._id = self.remembered("id", uuid.uuid4().hex[:12])
        if (
            self.remembered("release_every", settings.release_every)
            != settings.release_every
        ):
            raise ValueError("The release step cannot change once a checkpoint exists.")
        if (
            settings.until is not Until.END_OF_INPUT
            and (self._home / "ended.json").exists()
        ):
            raise ValueError(
                "This job's input was declared complete. Use a new checkpoint for further input."
            )
        self._watermarks = 0
        self._side: tuple[DataFrame, Sink] | None = None
        self._stages: list[list[_OutputQuery]] = [[]]

    def remembered(
        self, name: str, initial_value: str | int | None
    ) -> str | int | None:
        """Return the checkpointed value for ``name``, storing ``initial_value`` on first use."""
        return (self._home / f"{name}.json").remember(initial_value)

    def read_files(
        self, path: str, file_format: str, schema: StructType | str
    ) -> DataFrame:
        settings = self.settings
        return read_file_stream(
            self.spark,
            path,
            file_format,
            schema,
            settings.bytes_per_batch,
            settings.remember_days,
        )

    def read_feed(self, feed: Feed, path: str) -> DataFrame:
        """Stream Parquet files with the feed's declared schema."""
        return with_ts(self.read_files(path, "parquet", feed.schema))

    def watch_files(self, path: str) -> DataFrame:
        """Stream the ``path`` of each new file, without opening it."""
        return self.read_files(path, "binaryFile", FILE_SCHEMA).select("path")

    def read_text(self, path: str) -> DataFrame:
        return self.read_files(path, "text", "value string")

    def read_lines(self, path: str) -> DataFrame:
        """Stream text files as ``file_name`` and ``line``."""
        return self.read_text(path).select(
            "_metadata.file_name", col("value").alias("line")
        )

    def watermarked(self, events: DataFrame, lateness: int | None = None) -> DataFrame:
        """Add a watermark on ``ts`` and drop rows where ``ts`` is null.

        Every row counts towards the watermark, even if it is filtered out downstream. ``lateness`` overrides
        the job's setting for a stream whose maximum delay is known.
        """
        self._watermarks += 1
        marker_dir = self._end_markers(len(self._stages) - 1)
        marker_dir.make_folder()
        marker_df = read_file_stream(
            self.spark, marker_dir.path, "json", "ts timestamp"
        )
        return (
            events.unionByName(marker_df, allowMissingColumns=True)
            .withWatermark(
                "ts",
                f"{self.settings.lateness if lateness is None else lateness} seconds",
            )
            # observe() blocks predicate pushdown, so no filter is pushed below the watermark.
            .observe(
                f"input_{self._watermarks}",
                count_if(isnull("ts")).alias("rows_without_time"),
            )
            .where(unix_seconds("ts") < END_OF_TIME)
        )

    def for_each_input(self, name: str, stream: DataFrame, sink: Sink) -> None:
        """Write every micro-batch of a stateless stream to ``sink``, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._hand_over(batch_df, sink, self._load(name, batch_id))

        self._stages[-1].append(_OutputQuery(name, stream, process_batch))

    def beside_next_result(self, stream: DataFrame, sink: Sink) -> None:
        """Write a stateless stream to ``sink`` as a side output of the next result query, so they share a source."""
        self._side = stream, sink

    def for_each_result(self, name: str, results: Rows, sink: Sink) -> None:
        """Write the results of every micro-batch that emits output to ``sink``, which must be idempotent."""
        is_buffered = isinstance(results, BufferedStream)
        stream = results.held if is_buffered else results
        buffer_table = (
            self.inner_table(f"{name}-released", stream.schema) if is_buffered else None
        )
        (side_df, side_sink), self._side = self._side or (None, None), None
        stream = stream.withColumn(SIDE_COL, lit(None))
        is_side_output = isnotnull(SIDE_COL)
        if side_sink:
            stream = stream.unionByName(
                side_df.select(struct("*").alias(SIDE_COL)), allowMissingColumns=True
            )
        # Spark disables adaptive query execution for stateful queries, but sinks run batch jobs that rely on it.
        aqe_conf = {
            "spark.sql.adaptive.enabled": self.spark.conf.get(
                "spark.sql.adaptive.enabled"
            )
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_id = self._load(name, batch_id)
            prev_watermark = self._watermark(name, batch_id - 1)
            watermark = self._watermark(name, batch_id)
            output_df = (
                batch_df.where(is_side_output | results.is_released(prev_watermark))
                if is_buffered
                else batch_df
            )
            with temporary_settings(batch_df.sparkSession, aqe_conf), cached(output_df):
                # Counting evaluates the whole batch once, which commits its state even if there is nothing to write.
                side_count, emitted_count = output_df.agg(
                    count_if(is_side_output), count_if(~is_side_output)
                ).first()
                emitted_df = output_df.where(~is_side_output).drop(SIDE_COL)
                if side_count:
                    side_sink(
                        output_df.where(is_side_output).select(f"{SIDE_COL}.*"), load_id
                    )
                if emitted_count and is_buffered:
                    buffer_table.write(
                        emitted_df, load_id, note={"watermark": watermark}
                    )
                elif emitted_count:
                    self._hand_over(emitted_df, sink, load_id)
            if (
                is_buffered
                and (
                    final_df := self._finish(
                        results, buffer_table, prev_watermark, watermark
                    )
                )
                is not None
            ):
                self._hand_over(final_df, sink, load_id)

        # This coalesce merges no partitions. It hides the batch's partitioning and ordering, which would defeat caching.
        self._stages[-1].append(
            _OutputQuery(name, stream.coalesce(2**31 - 1), process_batch)
        )

    def append(self, name: str, results: Rows, path: str) -> Table:
        """Append each result exactly once to the table at ``path``."""
        table = Table(self.spark, path, results.schema)
        self.for_each_result(name, results, table.write)
        return table

    def inner_table(
        self, name: str, schema: StructType | str, parts: Parts | None = None
    ) -> Table:
        """Return an intermediate table in the checkpoint, for passing rows from one query of this job to the next."""
        return Table(self.spark, (self._home / "tables" / name).path, schema, parts)

    def follow(self, table: Table) -> DataFrame:
        """Start a new stage that streams ``table``. Upstream queries block until each load has been consumed."""
        self._stages.append([])
        return read_file_stream(
            self.spark, table.location.path, "parquet", table.schema
        )

    def run(self) -> None:
        """Run the job in the configured mode. If one query fails, the others stop and its error is raised."""
        run_mode = self.settings.until
        with self._running() as stages:
            queries = [query for stage in stages for query in stage]
            if run_mode is Until.STOPPED:
                while not any(query.awaitTermination(1) for query in queries):
                    pass
            elif run_mode is Until.CAUGHT_UP:
                while not all([query.awaitTermination(1) for query in stages[0]]):
                    pass
                _drain(queries[len(stages[0]) :])
            else:
                self._close(stages)

    def _close(self, stages: Sequence[Sequence[StreamingQuery]]) -> None:
        """Drain each stage in order, then write an end-of-input marker to advance its watermark past all events."""
        for stage_index, queries in enumerate(stages):
            _drain(queries)
            self.remembered("ended", True)
            # Each attempt needs a new marker, because a resumed query emits nothing until it receives input.
            (self._end_markers(stage_index) / f"{uuid.uuid4().hex}.json").write_text(
                json.dumps({"ts": END_OF_TIME})
            )
            _drain(queries)

    def _end_markers(self, stage_index: int) -> Location:
        return self._home / "end_of_input" / str(stage_index)

    def _load(self, name: str, batch_id: int) -> str:
        return f"{name}-{self._id}-{batch_id}"

    def _hand_over(self, df: DataFrame, sink: Sink, load_id: str) -> None:
        sink(df, load_id)
        print_rows(df, load_id, self.settings.show_rows)

    def _watermark(self, name: str, batch_id: int) -> int:
        """Read a batch's watermark in epoch seconds from the write-ahead offset log, so it is stable on replay."""
        if batch_id < 0:
            return 0
        _version, metadata, *_ = (
            (self._home / f"queries/{name}/offsets/{batch_id}").read_text().splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"] // 1000

    def _finish(
        self,
        results: BufferedStream,
        buffer_table: Table,
        prev_watermark: int,
        watermark: int,
    ) -> DataFrame | None:
        """Compute the results for the time slice between two watermarks, or return None if it cannot have any."""
        step = self.settings.release_every or results.default_step
        start = prev_watermark - prev_watermark % step
        end = watermark - watermark % step
        if start == end:
            return None
        versions = range(1, buffer_table.latest_version() + 1)
        num_expired = bisect_right(
            versions,
            start - results.look_back,
            key=lambda version: buffer_table.note(version)["watermark"],
        )
        return (
            results.finish(
                buffer_table.read_versions(versions[num_expired:]), start, end
            )
            if versions[num_expired:]
            else None
        )

    @contextmanager
    def _running(self) -> Iterator[list[list[StreamingQuery]]]:
        """Start all queries in reverse stage order, so that each stage can wait on its downstream stage."""
        stages: list[list[StreamingQuery]] = []
        try:
            with temporary_settings(self.spark, self._unset_defaults()):
                for outputs in reversed(self._stages):
                    downstream_queries, trigger = (
                        stages[0] if stages else []
                    ), self._trigger(outputs is self._stages[0])
                    stages.insert(0, [])
                    for output in outputs:
                        stages[0].append(
                            self._writer(output, downstream_queries)
                            .trigger(**trigger)
                            .start()
                        )
            yield stages
        finally:
            for query in (query for stage in stages for query in stage):
                query.stop()
                _warn_of_late_rows(query)

    def _trigger(self, is_source_stage: bool) -> dict[str, str | bool]:
        run_mode = self.settings.until
        if run_mode is Until.STOPPED:
            return {
                "processingTime": f"{self.settings.trigger_seconds if is_source_stage else 1} seconds"
            }
        return (
            {"availableNow": True}
            if run_mode is Until.CAUGHT_UP and is_source_stage
            else {"processingTime": "0 seconds"}
        )

    def _writer(
        self, output: _OutputQuery, downstream_queries: Sequence[StreamingQuery]
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            output.deliver(batch_df, batch_id)
            _drain(downstream_queries)

        return (
            output.stream.writeStream.queryName(f"{output.name}-{self._id}")
            .option("checkpointLocation", (self._home / "queries" / output.name).path)
            .foreachBatch(process_batch)
        )

    def _unset_defaults(self) -> dict[str, str]:
        defaults = STREAM_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        return {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }


def _drain(queries: Sequence[StreamingQuery]) -> None:
    """Block until all available input is processed. Raise if a query was stopped, as it may not have finished."""
    for query in queries:
        query.processAllAvailable()
        if not query.isActive:
            raise RuntimeError(
                f"{query.name} was stopped before the end of its input. Run the job again."
            )


def _warn_of_late_rows(query: StreamingQuery) -> None:
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if any(operator.numRowsDroppedByWatermark for operator in operators):
        logger.warning(
            "%s: some events came later than the allowed lateness and missed some results.",
            query.name,
        )
