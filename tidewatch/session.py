"""SparkSession configuration and shared storage for intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Config key for the target number of narrow rows per sort or aggregation task. Affects speed and memory, not results.
ROWS_PER_TASK_KEY = "spark.tidewatch.taskRows"
DEFAULT_ROWS_PER_TASK = 1_000_000


def build_session(
    app_name: str = "tidewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Query results do not depend on them."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones.

    Repartition to this count for steps that multiply rows, since Spark sizes partitions by input size only.
    Local mode defaults to one partition per core, as Spark's default of 200 is too many for one machine.
    """
    for conf_key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    ):
        if num_partitions := spark.conf.get(conf_key, None):
            return int(num_partitions)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_local(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def compute_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to process ``rows`` rows within the per-task limit, at least one per core."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tidewatch/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read them back, so they survive executor loss.

    This truncates the lineage and lets Spark choose downstream join strategies from the actual data size.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession, label)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Set the minimum scan and shuffle parallelism in a ``with`` block to :func:`compute_num_tasks` for ``rows``.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory narrow rows use in a hash table,
    and never uses more shuffle partitions than the session is configured for.
    """
    num_tasks = compute_num_tasks(spark, rows)
    num_partitions = max(num_tasks, get_shuffle_partitions(spark))
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with temporary_settings(spark, settings):
        yield
