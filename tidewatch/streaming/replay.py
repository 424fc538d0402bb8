"""Replay stored files through a streaming job, to backfill it or to backtest a rule.

Stored files can be in any order and of any size. A replay first stages them in arrival order, then runs the
unmodified job over several size-bounded micro-batches, with the smallest watermark delay that drops no rows.
State is therefore evicted incrementally, for small and large tables alike.
"""

from __future__ import annotations

import math
import re
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_micros, xxhash64

from tidewatch.functions.times import MAX_EPOCH_SECONDS, MICROS_PER_SECOND
from tidewatch.locations import Location
from tidewatch.session import get_shuffle_partitions, new_scratch_dir
from tidewatch.sinks.tables import Table
from tidewatch.sources.feeds import Feed, with_ts
from tidewatch.sources.files import read_file_stream
from tidewatch.sources.lines import LineLayout
from tidewatch.streaming.job import StreamJob, StreamSettings, Until
from tidewatch.streaming.slices import Rows

# Session config for the maximum input bytes per micro-batch. The default scales with the number of partitions.
BATCH_BYTES_KEY = "spark.tidewatch.replayBatchBytes"
BATCH_BYTES_PER_PARTITION = 64 * 2**20

# Session config for the minimum number of micro-batches that a replay source is split into.
MIN_BATCHES_KEY = "spark.tidewatch.replayMinBatches"
DEFAULT_MIN_BATCHES = 2

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class Staged:
    """A directory of files staged in arrival order, grouped into ``batches``, with the settings to stream them."""

    path: str
    batches: list[list[str]]
    bytes_per_batch: int
    lateness: int


@dataclass(frozen=True)
class Recording:
    """Input to replay: Parquet files if ``feed`` is set, otherwise text files. Raw lines require a ``layout``."""

    path: str
    feed: Feed | None = None
    layout: LineLayout | None = None

    @classmethod
    def of(
        cls, feed: Feed, data_dir: str, layout: LineLayout | None = None
    ) -> Recording:
        return cls(feed.path(data_dir), feed, layout)

    def batch_count(self, spark: SparkSession) -> int:
        """Return the number of micro-batches needed to keep each within the configured size limit."""
        min_batches = int(spark.conf.get(MIN_BATCHES_KEY, str(DEFAULT_MIN_BATCHES)))
        return max(
            math.ceil(Location(spark, self.path).size() / _get_max_batch_bytes(spark)),
            min_batches,
        )

    def stage(self, spark: SparkSession, num_batches: int | None = None) -> Staged:
        """Stage the rows as files for ``num_batches`` batches, range-partitioned by ``seq`` if present, else by time.

        Raw lines are always partitioned by time, since one outlier date could require a watermark delay of years.
        """
        num_batches = num_batches or self.batch_count(spark)
        staging_dir = Location(spark, new_scratch_dir(spark, "recording"))
        self._write_in_order(
            spark, staging_dir.path, num_batches * get_shuffle_partitions(spark)
        )
        file_names = sorted(
            (name for name in staging_dir.names() if name.startswith("part-")),
            key=_part_number,
        )
        files = [staging_dir / name for name in file_names]
        for mtime, file in enumerate(files, int(time.time()) - len(files)):
            # Spark streams files in the order of their modification times.
            file.set_modified(mtime)
        files_per_batch = math.ceil(len(files) / num_batches)
        batches = [
            files[start : start + files_per_batch]
            for start in range(0, len(files), files_per_batch)
        ]
        max_batch_bytes = max(
            1, *(sum(file.size() for file in batch) for batch in batches)
        )
        batch_paths = [[file.path for file in batch] for batch in batches]
        return Staged(
            staging_dir.path,
            batch_paths,
            max_batch_bytes,
            self._disorder(spark, staging_dir.path),
        )

    def _write_in_order(self, spark: SparkSession, path: str, num_files: int) -> None:
        df = self._read(spark, self.path)
        columns = self.feed.schema.names if self.feed else ["line"]
        order_by_seq = "seq" in columns and not self.layout
        df, range_keys = (
            (df, ["seq"])
            if order_by_seq
            else (self._timed(df), ["ts", xxhash64(*columns)])
        )
        # Including the source file in the range key lets duplicate rows spread across several output files.
        partitioned_df = df.repartitionByRange(num_files, *range_keys, "_file").select(
            *columns
        )
        if self.feed:
            partitioned_df.write.parquet(path)
        else:
            # The text reader strips a byte order mark from the first line of a file, so sort such lines last.
            partitioned_df.sortWithinPartitions(
                col("line").startswith(BYTE_ORDER_MARK)
            ).write.text(path)

    def _disorder(self, spark: SparkSession, path: str) -> int:
        """Return the maximum lateness in seconds of any row relative to earlier files. Collects one row per file."""
        grouped_by_file = (
            self._timed(self._read(spark, path)).where(isnotnull("ts")).groupBy("_file")
        )
        ts_ranges = grouped_by_file.agg(
            unix_micros(F.min("ts")), unix_micros(F.max("ts"))
        ).collect()
        max_seen_ts = max_lag = 0
        for _, min_ts, max_ts in sorted(
            ts_ranges, key=lambda row: _part_number(row["_file"])
        ):
            max_lag = max(max_lag, max_seen_ts - min_ts)
            max_seen_ts = max(max_seen_ts, max_ts)
        return min(max_lag // MICROS_PER_SECOND + 1, MAX_EPOCH_SECONDS)

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        reader = spark.read.option("recursiveFileLookup", "true")
        df = (
            reader.schema(self.feed.schema).parquet(path)
            if self.feed
            else reader.schema("line string").text(path)
        )
        return df.withColumn("_file", col("_metadata.file_name"))

    def _timed(self, df: DataFrame) -> DataFrame:
        return self.layout.typed_or_rejected(df) if self.layout else with_ts(df)


def prepare_replay_run(
    spark: SparkSession, label: str, *inputs: Staged
) -> tuple[str, StreamSettings]:
    """Return a new output path and the settings for a single pass over the full input in size-bounded batches."""
    run_dir = new_scratch_dir(spark, label)
    lateness = max((staged.lateness for staged in inputs), default=0)
    max_batch_bytes = max(
        (staged.bytes_per_batch for staged in inputs),
        default=_get_max_batch_bytes(spark),
    )
    settings = StreamSettings(
        f"{run_dir}/checkpoint",
        lateness,
        Until.END_OF_INPUT,
        bytes_per_batch=max_batch_bytes,
    )
    return f"{run_dir}/output", settings


def replay_job(
    spark: SparkSession,
    job: Callable[[SparkSession, str, str, StreamSettings], Table],
    source: Recording | str,
) -> DataFrame:
    """Run ``job(spark, source, output, settings)`` over all of ``source`` and return its output.

    A plain path is streamed without staging. This suits load jobs, which do not depend on arrival order.
    """
    if isinstance(source, str):
        return job(spark, source, *prepare_replay_run(spark, job.__name__)).read()
    staged = source.stage(spark)
    return job(
        spark, staged.path, *prepare_replay_run(spark, job.__name__, staged)
    ).read()


def replay(
    spark: SparkSession, data_dir: str, transform_fn: Callable[..., Rows], *feeds: Feed
) -> DataFrame:
    """Stream stored feeds through ``transform_fn``, which takes one stream per feed, and return the final result."""
    sources = [Recording.of(feed, data_dir) for feed in feeds]
    # Equal batch counts keep the feeds in step, so none accumulates state while waiting for another.
    num_batches = max(source.batch_count(spark) for source in sources)
    inputs = [source.stage(spark, num_batches) for source in sources]
    output_path, settings = prepare_replay_run(spark, transform_fn.__name__, *inputs)
    job = StreamJob(spark, settings)
    streams = [
        job.watermarked(
            with_ts(
                read_file_stream(
                    spark, staged.path, "parquet", feed.schema, staged.bytes_per_batch
                )
            )
        )
        for feed, staged in zip(feeds, inputs)
    ]
    results_table = job.append("results", transform_fn(*streams), output_path)
    job.run()
    return results_table.read()


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(
            BATCH_BYTES_KEY,
            str(BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)),
        )
    )


def _part_number(file_name: str) -> int:
    return int(re.match(r"part-(\d+)", file_name)[1])
