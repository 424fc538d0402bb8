"""Helpers for running this package's NumPy and Arrow code in Spark tasks on bounded-size chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.locations import Location
from tidewatch.session import new_scratch_dir

Batches = Iterator[pa.RecordBatch]

# Maximum rows and bytes per chunk. The byte limit excludes the chunk's first text.
CHUNK_ROWS = 1024
CHUNK_BYTES = 2 * 2**20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def clean_text_col(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors so they need not install it. No-op when run from a spark-submit archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_location = Location(spark, f"{new_scratch_dir(spark, 'library')}.zip")
    archive_location.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_location.path)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to executors, then apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into non-empty chunks of whole rows. The first column must contain the text."""
    for batch in batches:
        byte_ends = np.cumsum(pc.binary_length(batch.column(0)).to_numpy())
        start = 0
        while start < len(batch):
            stop = min(
                start + CHUNK_ROWS,
                int(
                    np.searchsorted(byte_ends, byte_ends[start] + CHUNK_BYTES, "right")
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str],
    text: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of texts, returning the ``keep`` columns followed by those in ``result_ddl``."""
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    source = df.select(
        clean_text_col(text),
        *(quoted_col(name) for name in keep if name.lower() not in result_schema.names),
    )
    output_schema = StructType([*source.schema.fields[1:], *result_schema])

    def process_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            texts, *passthrough = chunk.columns
            yield pa.record_batch(
                [*passthrough, *map(pa.array, func(texts), result_types)],
                output_schema.names,
            )

    return map_batches(
        source.toDF(*(f"column{index}" for index in range(len(source.columns)))),
        process_batches,
        output_schema,
    )
