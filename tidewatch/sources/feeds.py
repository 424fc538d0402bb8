"""Schema definitions and Parquet readers for the shop's input feeds."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidewatch.functions.times import epoch_to_timestamp


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the input files or has a different type."""


@dataclass(frozen=True)
class Feed:
    """A named input with a fixed schema, stored as ``<data_dir>/<name>.parquet``."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table, adding ``ts`` if the feed stores event time as epoch seconds."""
        return with_ts(spark.read.schema(self.schema).parquet(self.path(data_dir)))

    def read_checked(self, spark: SparkSession, files: Sequence[str]) -> DataFrame:
        """Read Parquet files, validating that each has every declared column with the expected type.

        Schema merging runs on the executors and fails on conflicting types. A column missing from only some
        files is read as null, so the few files with an all-null column are then validated individually.
        """
        escaped_paths = {file: re.sub(r"([][{}*?\\])", r"\\\1", file) for file in files}
        self._check(
            spark.read.option("mergeSchema", "true")
            .parquet(*escaped_paths.values())
            .schema,
            self.name,
        )
        df = spark.read.schema(self.schema).parquet(*escaped_paths.values())
        min_non_null_count = least(*map(count, self.schema.names)).alias("fewest")
        populated_files = (
            df.groupBy("_metadata.file_path")
            .agg(min_non_null_count)
            .where("fewest > 0")
            .collect()
        )
        for file in sorted(
            escaped_paths.keys() - {unquote(row.file_path) for row in populated_files}
        ):
            self._check(spark.read.parquet(escaped_paths[file]).schema, file)
        return with_ts(df)

    def _check(self, actual_schema: StructType, source_name: str) -> None:
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        mismatches = [
            f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{source_name}: {'; '.join(mismatches)}")


def with_ts(df: DataFrame) -> DataFrame:
    """Derive ``ts``, the timestamp all operators use, if only ``event_time`` (epoch seconds) is present."""
    if "event_time" in df.columns and "ts" not in df.columns:
        return df.withColumn("ts", epoch_to_timestamp(col("event_time")))
    return df


def _make_feed(name: str, **columns: type[DataType]) -> Feed:
    return Feed(
        name,
        StructType(
            [StructField(column, data_type()) for column, data_type in columns.items()]
        ),
    )


BEHAVIOR_LINES = _make_feed("behavior_lines", seq=LongType, line=StringType)
CLICKSTREAM = _make_feed(
    "clickstream",
    seq=LongType,
    user_id=LongType,
    item_id=LongType,
    category_id=IntegerType,
    behavior=StringType,
    ts=TimestampType,
)
ACCESS_LOG_LINES = _make_feed(
    "access_log_lines", file_name=StringType, line_no=LongType, line=StringType
)
ACCESS_LOG = _make_feed(
    "access_log",
    ip=StringType,
    user_id=StringType,
    ts=TimestampType,
    method=StringType,
    url=StringType,
)
LOGINS = _make_feed(
    "logins",
    seq=LongType,
    user_id=LongType,
    ip=StringType,
    event_type=StringType,
    event_time=LongType,
)
ORDER_EVENTS = _make_feed(
    "order_events",
    seq=LongType,
    order_id=LongType,
    event_type=StringType,
    event_time=LongType,
)
ACCOUNT_REVIEWS = _make_feed("account_reviews", user_id=LongType, abused=IntegerType)
