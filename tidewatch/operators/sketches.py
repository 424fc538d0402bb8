"""Approximate aggregations over sliding windows using fixed-size, mergeable sketches.

Each event updates the sketch of one pane, and each window merges its panes. Shuffle and state size
therefore grow with the time range covered, not with the number of events or distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    window_time,
    xxhash64,
)

from tidewatch.operators.windows import SlidingWindows
from tidewatch.streaming.slices import Rows, apply_to_finalized_rows

# HyperLogLog sketches have 2**13 registers: 8 KB at most, and a standard error of about 1.2%.
SKETCH_BITS = 13


def distinct_sketch(value_col: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    # Hash first to support any data type and to count empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(when(isnotnull(value_col), xxhash64(value_col)), SKETCH_BITS)


def estimate_distinct_counts(
    events: DataFrame, value_col: str, windows: SlidingWindows
) -> Rows:
    """Return the exact event ``cnt`` and a distinct count ``estimate`` per ``window_end``, in batch or streaming."""
    window_index = col("_window")
    subwindow_size = max(
        size
        for size in range(1, math.isqrt(windows.overlap) + 1)
        if windows.overlap % size == 0
    )

    def merge_panes(panes: DataFrame) -> DataFrame:
        # Merge panes into subwindows, then subwindows into full windows, which takes 10 + 12 merges for 120 panes.
        merged = panes.withColumn("_window", windows.first_holding("ts"))
        for input_size, output_size in [
            (1, subwindow_size),
            (subwindow_size, windows.overlap),
        ]:
            merged = (
                merged.withColumn(
                    "_window",
                    explode(
                        sequence(
                            window_index,
                            window_index + (output_size - input_size),
                            lit(input_size),
                        )
                    ),
                )
                .groupBy(window_index)
                .agg(F.sum("cnt").alias("cnt"), hll_union_agg("sketch").alias("sketch"))
            )
        window_end = windows.end_of(window_index)
        return merged.withColumns(
            {
                "window_end": window_end,
                "ts": timestamp_micros(unix_micros(window_end) - 1),
            }
        )

    panes = (
        events.groupBy(windows.pane("ts").alias("pane"))
        .agg(count("*").alias("cnt"), distinct_sketch(value_col).alias("sketch"))
        .select(window_time("pane").alias("ts"), "cnt", "sketch")
    )
    estimates = apply_to_finalized_rows(
        panes,
        merge_panes,
        "ts",
        windows.size - windows.slide,
        default_step=windows.slide,
    )
    return estimates.select(
        "window_end", "cnt", hll_sketch_estimate("sketch").alias("estimate")
    )


def find_heavy_hitters(
    events: DataFrame,
    key: str,
    windows: SlidingWindows,
    min_share: float,
    max_error: float,
) -> DataFrame:
    """Find keys that account for at least ``min_share`` of a window's events, using frequent-items sketches.

    Returns ``window_end``, the key, the window's exact ``total`` and the key's ``estimate``, which is accurate to
    ``max_error * total``. There are no false negatives, and no key below ``min_share - 2 * max_error`` is returned.
    """
    if not 0 < 3 * max_error <= min_share <= 1:
        raise ValueError("The error must be positive and at most a third of the share.")
    # A sketch that tracks m keys has an error below 3.5 * 0.75 / m of its total count.
    max_items_tracked = lit(math.ceil(3 / max_error))
    top_k = lit(math.ceil(1 / (min_share - 2 * max_error)))
    pane_sketch = call_function("approx_top_k_accumulate", col(key), max_items_tracked)
    window_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        events.groupBy(windows.pane("ts").alias("pane"))
        .agg(count("*").alias("total"), pane_sketch.alias("sketch"))
        .groupBy(windows.holding("pane"))
        .agg(F.sum("total").alias("total"), window_sketch.alias("sketch"))
        .select(col("window.end").alias("window_end"), "total", inline(top_items))
        .where(col("count") >= (min_share - max_error) * col("total"))
        .select(
            "window_end",
            col("item").alias(key),
            "total",
            col("count").alias("estimate"),
        )
    )
