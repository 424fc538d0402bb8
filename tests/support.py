"""Test helpers for building small inputs and comparing results regardless of row order."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.sources import feeds
from tidewatch.sources.feeds import Feed, with_ts

FEEDS = [value for value in vars(feeds).values() if isinstance(value, Feed)]


def create_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    """Create an Arrow table from rows. Timestamps are given as epoch seconds."""
    arrow_schema = to_arrow_schema(schema)
    columns = []
    for index, field in enumerate(arrow_schema):
        values = [row[index] for row in rows]
        if pa.types.is_timestamp(field.type):
            values = [
                None if value is None else int(value * 1_000_000) for value in values
            ]
        columns.append(pa.array(values, field.type))
    return pa.table(columns, schema=arrow_schema)


def create_df(
    spark: SparkSession, schema: Feed | str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from rows, using a feed's schema or a DDL string."""
    spark_schema = (
        schema.schema if isinstance(schema, Feed) else StructType.fromDDL(schema)
    )
    return with_ts(
        spark.createDataFrame(create_arrow_table(spark_schema, rows), spark_schema)
    )


def write_feeds(data_dir: Path, **rows_by_feed: Sequence[tuple]) -> str:
    """Write every feed as Parquet to ``data_dir`` and return its path. Omitted feeds are written empty."""
    data_dir.mkdir(exist_ok=True)
    for feed in FEEDS:
        pq.write_table(
            create_arrow_table(feed.schema, rows_by_feed.get(feed.name, [])),
            feed.path(str(data_dir)),
        )
    return str(data_dir)


def deliver(source_dir: Path, feed: Feed | None, rows: Sequence) -> None:
    """Atomically add a file to a source directory: Parquet rows for ``feed``, or text lines if it is None."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    file_name = f"part-{file_index:04d}"
    temp_path = source_dir / f".{file_name}"
    if feed is None:
        temp_path.write_text("".join(f"{line}\n" for line in rows), encoding="utf-8")
    else:
        pq.write_table(create_arrow_table(feed.schema, rows), temp_path)
    # Spark processes files in modification time order, so each file needs a distinct mtime.
    os.utime(temp_path, (file_index + 1, file_index + 1))
    temp_path.rename(source_dir / file_name)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Corrupt files inside a ``with`` block so that reading them fails, and restore them on exit."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with Spark's metrics for each stage run in the ``with`` block."""
    sc = spark.sparkContext
    stages = []
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    stages += [
        store.lastStageAttempt(stage.stageId)
        for stage in stage_infos
        if stage.numCompletedTasks
    ]
    assert stages


def split(rows: Sequence, num_chunks: int) -> list[Sequence]:
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch seconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = []
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            micros = column.cast(pa.int64()).to_pylist()
            columns.append(
                [None if value is None else value / 1_000_000 for value in micros]
            )
        elif pa.types.is_list(column.type):
            columns.append(
                [
                    None if values is None else tuple(values)
                    for values in column.to_pylist()
                ]
            )
        else:
            columns.append(column.to_pylist())
    return list(zip(*columns))


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for feed in FEEDS:
            connection.read_parquet(feed.path(str(data_dir))).create_view(feed.name)
        return pa.table(connection.sql(sql))


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows and their duplicate counts match in any order, rounding floats to nine decimal places."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    expected_rows = _to_multiset(
        collect_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else expected
    )
    actual_rows = _to_multiset(collect_tuples(actual))
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}; missing: {list(expected_rows - actual_rows)[:5]}"


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
