"""Top-N rankings per group or window, and text reports built from them.

Ranks are consecutive and start at 1. Ties are broken by ascending key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from tidewatch.functions.times import format_utc_timestamp
from tidewatch.operators.timeline import Timeline, running_sum
from tidewatch.operators.windows import (
    FIRST_WINDOW_COL,
    LAST_WINDOW_COL,
    SlidingWindows,
    compute_count_runs,
    each_window,
)
from tidewatch.streaming.slices import Rows

# Pruning needs a second pass over the runs, which pays off once each event falls in at least this many windows.
MIN_OVERLAP_FOR_PRUNING = 30


def top_n(
    df: DataFrame, group_cols: Sequence[str], key: str, score: str, n: int
) -> DataFrame:
    """Keep the ``n`` rows of each group with the highest ``score``, adding ``rnk``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(score), key)
    return df.withColumn("rnk", row_number().over(rank_window)).where(col("rnk") <= n)


def rank_all(
    df: DataFrame, group_cols: Sequence[str], key: str, score: str
) -> DataFrame:
    """Add ``rnk`` to every row, without sorting a whole group in one task."""
    timeline = Timeline(tuple(group_cols), ("_negated", key))
    ranked = running_sum(
        df.withColumn("_negated", -col(score)), timeline, lit(1), "rnk"
    )
    return ranked.select(*df.columns, col("rnk").cast("int"))


def top_n_per_window(
    events: DataFrame,
    key: str,
    windows: SlidingWindows,
    n: int,
    *,
    distinct: str | None = None,
    weight: str | None = None,
    clock: str | None = None,
) -> Rows:
    """Return the ``n`` keys with the most events in each window of a batch or streaming DataFrame.

    Returns ``window_end``, ``rnk``, the key and ``cnt``. If ``distinct`` is set, ``cnt`` counts the distinct
    values of that column instead of events. For ``weight`` and ``clock`` see :func:`compute_count_runs`.
    """
    score = "distinct_cnt" if distinct else "cnt"
    return (
        compute_count_runs(
            events, [key], windows, distinct=distinct, weight=weight, clock=clock
        )
        .transform(top_runs, key, score, windows, n)
        .select("window_end", "rnk", key, col(score).alias("cnt"))
    )


def top_runs(
    runs: DataFrame, key: str, score: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Return the ``n`` keys with the highest ``score`` in each window, given run-length encoded scores."""
    if windows.overlap >= MIN_OVERLAP_FOR_PRUNING:
        runs = _prune_candidates(runs, key, score, n, block_size=windows.overlap // 2)
    return top_n(each_window(runs, windows), ["window_end"], key, score, n)


def _prune_candidates(
    runs: DataFrame, key: str, score: str, n: int, block_size: int
) -> DataFrame:
    """Drop runs that cannot reach the top ``n``. This long tail makes up most of the data.

    Windows are grouped into blocks. If ``n`` keys score at or above a threshold in every window of a block,
    no run below that threshold can reach the top ``n`` in that block.
    """
    block, threshold = col("_block"), col("_bar")
    blocks = sequence(
        floor(col(FIRST_WINDOW_COL) / block_size),
        floor(col(LAST_WINDOW_COL) / block_size),
    )
    block_runs = runs.withColumn("_block", explode(blocks)).withColumns(
        {
            FIRST_WINDOW_COL: greatest(FIRST_WINDOW_COL, block * block_size),
            LAST_WINDOW_COL: least(LAST_WINDOW_COL, (block + 1) * block_size - 1),
        }
    )
    full_block_keys = (
        block_runs.groupBy("_block", key)
        .agg(
            F.min(score).alias("_bar"),
            F.sum(col(LAST_WINDOW_COL) - col(FIRST_WINDOW_COL) + 1).alias("_windows"),
        )
        .where(col("_windows") == block_size)
    )
    block_thresholds = (
        top_n(full_block_keys, ["_block"], key, "_bar", n)
        .where(col("rnk") == n)
        .select("_block", "_bar", col(key).alias("_bar_key"))
    )
    is_candidate = (
        threshold.isNull()
        | (col(score) > threshold)
        | ((col(score) == threshold) & (col(key) <= col("_bar_key")))
    )
    return (
        block_runs.join(block_thresholds, "_block", "left")
        .where(is_candidate)
        .select(*runs.columns)
    )


@dataclass(frozen=True)
class ReportLayout:
    """Report templates. ``header`` may reference ``{end}``, and ``entry`` any ranking column as ``{name}``."""

    header: str
    entry: str
    footer: str


def ranking_reports(ranking: DataFrame, layout: ReportLayout) -> DataFrame:
    """Render one text ``report`` per ``window_end`` of a top-N ranking, with timestamps in UTC."""
    entry = struct("rnk", _render_template(layout.entry).alias("text"))
    return (
        ranking.groupBy("window_end")
        .agg(array_join(sort_array(collect_list(entry))["text"], "").alias("entries"))
        .withColumn("end", format_utc_timestamp("window_end"))
        .select(
            "window_end",
            concat(
                _render_template(layout.header), "entries", lit(layout.footer)
            ).alias("report"),
        )
    )


def _render_template(template: str) -> Column:
    """Replace each ``{name}`` placeholder in the template with the value of that column."""
    parts = re.split(r"\{(\w+)\}", template)
    return concat(
        *(
            col(part).cast("string") if index % 2 else lit(part)
            for index, part in enumerate(parts)
        )
    )
