"""Data quality checks for the feeds: malformed lines and late-arriving events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tidewatch.functions.times import HOUR, MINUTE, seconds_between
from tidewatch.sources.lines import REQUEST_LINE, SHOP_LINE
from tidewatch.streaming.clock import with_event_clock

CANDIDATE_DELAYS = (0, 2, MINUTE, 15 * MINUTE, HOUR)


def get_rejected_lines(shop_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """Return every unparseable line of the two raw feeds, with its source position and rejection reason."""
    shop_rejects = SHOP_LINE.rejected(shop_lines).select(
        lit("shop").alias("feed"),
        lit("").alias("file_name"),
        col("seq").alias("line_pos"),
        "reason",
        "line",
    )
    web_rejects = REQUEST_LINE.rejected(web_lines).select(
        lit("web").alias("feed"),
        "file_name",
        col("line_no").alias("line_pos"),
        "reason",
        "line",
    )
    return shop_rejects.unionByName(web_rejects)


def compute_lateness_profile(
    feeds: Mapping[str, DataFrame], delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the rows that would be late, for each named feed and candidate watermark delay.

    A row's lateness is how many seconds it lags behind the maximum event time seen when it arrived. A
    deduplicated feed may have a ``copies`` column with the number of identical rows that each row represents.
    """
    default_copies = lit(1).cast("bigint").alias("copies")
    tagged_feeds = (
        df.select(
            lit(name).alias("feed"),
            "seq",
            "ts",
            "copies" if "copies" in df.columns else default_copies,
        )
        for name, df in feeds.items()
    )
    lateness = seconds_between("ts", "clock")
    copies = col("copies")
    late_counts = [
        struct(
            lit(delay).alias("delay_seconds"),
            F.sum(copies * (lateness > delay).cast("int")).alias("late_rows"),
        )
        for delay in delays
    ]
    return (
        with_event_clock(reduce(DataFrame.union, tagged_feeds), "feed")
        .groupBy("feed")
        .agg(
            F.sum(copies).alias("total_rows"),
            F.max(lateness).alias("max_lateness"),
            array(*late_counts).alias("delays"),
        )
        .select("*", inline("delays"))
        .select("feed", "delay_seconds", "total_rows", "late_rows", "max_lateness")
    )
