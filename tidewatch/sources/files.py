"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from tidewatch.locations import Location
from tidewatch.operators.timeline import Timeline, running_sum

# By default Spark skips files over a week older than the newest it has seen. Late files must still be ingested.
UNLIMITED_FILE_AGE_DAYS = 36_500


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    bytes_per_batch: int | None = None,
    max_file_age_days: int | None = None,
) -> DataFrame:
    """Stream the files under ``path`` in arrival order. ``path`` may also be a single file.

    The source tracks all file names in memory, or only those within ``max_file_age_days`` of the newest file if set.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(
        recursiveFileLookup="true",
        maxFileAge=f"{max_file_age_days or UNLIMITED_FILE_AGE_DAYS}d",
    )
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    location = Location(spark, path)
    if location.is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, name = location.path.rpartition("/")
        return reader.load(f"{parent_dir}{separator}{{{name}}}")
    return reader.load(location.path)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each ``line`` of a text source with its file path and block offset, for :func:`assign_line_numbers`."""
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF("file_name", "block", "line")


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line``. The input must contain whole files and must not be shuffled."""
    indexed_df = lines.withColumn("in_block", monotonically_increasing_id())
    numbered_df = running_sum(
        indexed_df, Timeline(("file_name",), ("block", "in_block")), lit(1), "line_no"
    )
    return numbered_df.select("file_name", "line_no", "line")
