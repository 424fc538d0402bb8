"""Ingestion step for jobs that read raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull

from tidewatch.session import get_shuffle_partitions
from tidewatch.sinks.tables import Table
from tidewatch.sources.lines import LineLayout
from tidewatch.streaming.job import StreamJob


def ingest_valid_events(
    job: StreamJob,
    lines: DataFrame,
    layout: LineLayout,
    quarantine_path: str,
    *columns: str,
) -> DataFrame:
    """Parse ``lines`` and return the given ``columns`` of the valid rows as a watermarked stream.

    Invalid lines are written to the table at ``quarantine_path`` as a side output of the job's next result query.
    This way a topic has a single consumer, and each line is read and parsed once.
    """
    parsed_df = layout.typed_or_rejected(lines).select(*columns, "rejected")
    # observe() blocks predicate pushdown and pruning of the observed columns, so all branches reuse one shuffle.
    counts = (count(name).alias(name) for name in parsed_df.columns)
    shared_df = parsed_df.repartition(get_shuffle_partitions(job.spark)).observe(
        "lines", *counts
    )
    rejected_df = shared_df.where(isnotnull("rejected")).select("rejected.*")
    job.beside_next_result(
        rejected_df, Table(job.spark, quarantine_path, rejected_df.schema).write
    )
    return job.watermarked(shared_df.drop("rejected"))
