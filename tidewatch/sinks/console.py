"""Console output for query results and reports."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TextIO

from pyspark.sql import DataFrame

from tidewatch.sinks.tables import Table


def print_rows(df: DataFrame, title: str, num_rows: int) -> None:
    """Print a title and the first ``num_rows`` rows as a table, or nothing if ``num_rows`` is 0."""
    if num_rows:
        print(title)
        df.show(num_rows, truncate=False)


def print_reports(reports: DataFrame, out: TextIO | None = None) -> None:
    """Print text reports, oldest window first. There is one report per window, regardless of event volume."""
    out = out or sys.stdout
    for row in reports.orderBy("window_end").select("report").toLocalIterator():
        out.write(row.report)
    out.flush()


def make_table_and_console_sink(
    table: Table, out: TextIO | None = None
) -> Callable[[DataFrame, str], None]:
    """Return a sink that appends text reports to ``table`` and then prints the written reports."""

    def sink(reports: DataFrame, load_id: str) -> None:
        table.write(reports, load_id)
        print_reports(table.read_load(load_id), out)

    return sink
