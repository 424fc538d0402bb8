"""Traffic metrics by URL and IP address. Both are compared verbatim, without normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tidewatch.functions.nulls import all_not_null
from tidewatch.functions.times import HOUR, MINUTE
from tidewatch.functions.urls import extract_page_path
from tidewatch.operators.ranking import ReportLayout, top_n_per_window, ranking_reports
from tidewatch.operators.sessions import sessionise
from tidewatch.operators.sketches import estimate_distinct_counts
from tidewatch.operators.windows import (
    SlidingWindows,
    each_window,
    compute_count_runs_with_baseline,
    compute_trailing_counts,
)
from tidewatch.streaming.slices import Rows

SLIDING_TEN_MINUTES = SlidingWindows(size=10 * MINUTE, slide=5)
TOP_URLS = 5
VISIT_GAP = 30 * MINUTE

# Published report format. The Chinese labels mean "time" and "traffic".
HOT_URLS_LAYOUT = ReportLayout(
    header="====================================\n 时间: {end}.0\n",
    entry="No{rnk}: URL={url} 流量={cnt}\n",
    footer="====================================\n\n",
)


def hot_urls(
    requests: DataFrame,
    windows: SlidingWindows = SLIDING_TEN_MINUTES,
    n: int = TOP_URLS,
) -> Rows:
    """Return the ``n`` most requested URLs per window across all HTTP methods, for batch or streaming input."""
    return top_n_per_window(
        requests.where(all_not_null("url", "ts")), "url", windows, n
    )


def build_hot_url_reports(
    requests: DataFrame,
    windows: SlidingWindows = SLIDING_TEN_MINUTES,
    n: int = TOP_URLS,
) -> Rows:
    """Format the output of :func:`hot_urls` as one text report per window."""
    return hot_urls(requests, windows, n).transform(ranking_reports, HOT_URLS_LAYOUT)


def rank_hot_pages(
    requests: DataFrame,
    windows: SlidingWindows = SLIDING_TEN_MINUTES,
    n: int = TOP_URLS,
) -> Rows:
    """Rank pages like :func:`hot_urls`, but strip query strings and exclude static assets."""
    return top_n_per_window(
        requests.withColumn("page", extract_page_path("url")).where(
            all_not_null("page", "ts")
        ),
        "page",
        windows,
        n,
    )


def url_spikes(
    requests: DataFrame,
    width: int = 10 * MINUTE,
    baseline: int = HOUR,
    min_count: int = 10,
) -> Rows:
    """Find URLs with more requests in a ``width``-second tumbling window than in the preceding ``baseline`` seconds.

    Supports batch and streaming input. A URL needs at least ``min_count`` requests in the window to raise an alert.
    """
    tumbling_windows = SlidingWindows(size=width, slide=width)
    return (
        compute_count_runs_with_baseline(
            requests.where(all_not_null("url", "ts")),
            ["url"],
            tumbling_windows,
            baseline,
        )
        .where((col("cnt") >= min_count) & (col("cnt") > col("prior_cnt")))
        .transform(each_window, tumbling_windows)
        .select("url", "window_end", "cnt", "prior_cnt")
    )


def detect_request_floods(
    requests: DataFrame, window_seconds: int = MINUTE, max_requests: int = 30
) -> DataFrame:
    """Find IP addresses, such as scrapers, that exceed ``max_requests`` in any window of ``window_seconds``.

    The load at each request is its IP's request count over the trailing window, including the request's own second.
    """
    exceeds_limit = col("recent") > max_requests
    return (
        compute_trailing_counts(
            requests.where(all_not_null("ip", "ts")), ["ip"], window_seconds
        )
        .groupBy("ip")
        .agg(
            F.sum("cnt").alias("requests"),
            F.sum(when(exceeds_limit, col("cnt"))).alias("flood_requests"),
            F.max("recent").alias("peak_load"),
            F.min(when(exceeds_limit, col("ts"))).alias("first_flood_at"),
            F.max(when(exceeds_limit, col("ts"))).alias("last_flood_at"),
        )
        .where(col("peak_load") > max_requests)
    )


def visits(requests: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Sessionize batch or streaming requests into visits per IP address, with entry and exit URLs."""
    request = struct("ts", "url")
    aggregations = {
        "requests": count("*"),
        "entry_url": F.min(request)["url"],
        "exit_url": F.max(request)["url"],
    }
    return sessionise(
        requests.where(all_not_null("ip", "ts", "url")), ["ip"], gap, aggregations
    )


def window_visitors(
    requests: DataFrame, windows: SlidingWindows = SLIDING_TEN_MINUTES
) -> Rows:
    """Return the request count and approximate distinct IP count per window, for batch or streaming input."""
    estimates = estimate_distinct_counts(
        requests.where(all_not_null("ip", "ts")), "ip", windows
    )
    return estimates.select(
        "window_end",
        col("cnt").alias("requests"),
        col("estimate").alias("est_visitors"),
    )
