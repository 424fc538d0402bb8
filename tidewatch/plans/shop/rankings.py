"""Item rankings by view count. Duplicate rows are counted unless a ranking states otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, when, zeroifnull

from tidewatch.functions.nulls import all_not_null
from tidewatch.functions.times import HOUR, MINUTE, time_bucket_index
from tidewatch.operators.ranking import (
    ReportLayout,
    top_n_per_window,
    ranking_reports,
    top_n,
    top_runs,
)
from tidewatch.operators.sketches import find_heavy_hitters
from tidewatch.operators.windows import (
    SlidingWindows,
    compute_count_runs_with_baseline,
    count_by_window,
    aggregate_by_window,
)
from tidewatch.plans.shop.events import BUY, has_behavior, filter_valid_views
from tidewatch.streaming.slices import Rows

SLIDING_HOUR = SlidingWindows(size=HOUR, slide=5 * MINUTE)
TUMBLING_HOUR = SlidingWindows(size=HOUR, slide=HOUR)
TOP_ITEMS = 3

# The published report format. The Chinese labels mean "time", "item ID" and "views".
HOT_ITEMS_LAYOUT = ReportLayout(
    header="====================================\n时间: {end}.0\n",
    entry="No{rnk}: 商品ID={item_id} 游览量={cnt}\n",
    footer="===================================\n\n",
)


def hot_items(
    clicks: DataFrame, windows: SlidingWindows = SLIDING_HOUR, n: int = TOP_ITEMS
) -> Rows:
    """Return the ``n`` most viewed items per window (batch or streaming)."""
    return top_n_per_window(
        filter_valid_views(clicks, "item_id"), "item_id", windows, n
    )


def build_hot_item_reports(
    clicks: DataFrame, windows: SlidingWindows = SLIDING_HOUR, n: int = TOP_ITEMS
) -> Rows:
    """Format the output of :func:`hot_items` as one text report per window."""
    return hot_items(clicks, windows, n).transform(ranking_reports, HOT_ITEMS_LAYOUT)


def count_item_views_by_window(
    clicks: DataFrame, windows: SlidingWindows = SLIDING_HOUR
) -> Rows:
    """Count views per item and window, omitting windows in which the item has no views."""
    return count_by_window(
        filter_valid_views(clicks, "item_id"), ["item_id"], windows
    ).select("item_id", "window_end", "cnt")


def hot_items_by_viewers(
    clicks: DataFrame, windows: SlidingWindows = SLIDING_HOUR, n: int = TOP_ITEMS
) -> Rows:
    """Rank items by distinct logged-in viewers, so that reloads and crawlers cannot inflate an item's rank."""
    ranking = top_n_per_window(
        filter_valid_views(clicks, "item_id", "user_id"),
        "item_id",
        windows,
        n,
        distinct="user_id",
    )
    return ranking.select("window_end", "rnk", "item_id", col("cnt").alias("viewers"))


def rank_hot_items_per_category(
    clicks: DataFrame, windows: SlidingWindows = TUMBLING_HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per category and window, using each view's own ``category_id``."""
    group_keys = ["category_id", "item_id"]
    counts = aggregate_by_window(
        filter_valid_views(clicks, *group_keys),
        group_keys,
        windows,
        {"cnt": count("*")},
    )
    ranking = top_n(counts, ["window_end", "category_id"], "item_id", "cnt", n)
    return ranking.select("window_end", "category_id", "rnk", "item_id", "cnt")


def trending_items(
    clicks: DataFrame, windows: SlidingWindows = SLIDING_HOUR, n: int = TOP_ITEMS
) -> Rows:
    """Rank items by view growth over the prior window, so that consistently popular items do not dominate."""
    growth = col("cnt") - col("prior_cnt")
    return (
        compute_count_runs_with_baseline(
            filter_valid_views(clicks, "item_id"),
            ["item_id"],
            windows,
            baseline=windows.size,
        )
        .where(growth > 0)
        .select("*", growth.alias("growth"))
        .transform(top_runs, "item_id", "growth", windows, n)
        .select("window_end", "rnk", "item_id", "cnt", "prior_cnt")
    )


def find_heavy_hitter_items(
    clicks: DataFrame,
    windows: SlidingWindows = SLIDING_HOUR,
    min_share: float = 0.02,
    max_error: float = 0.004,
) -> DataFrame:
    """Find items with at least ``min_share`` of a window's views, without counting every item."""
    return find_heavy_hitters(
        filter_valid_views(clicks, "item_id"), "item_id", windows, min_share, max_error
    ).withColumnsRenamed({"total": "window_views", "estimate": "est_views"})


def compute_rank_streaks(
    ranking: DataFrame, windows: SlidingWindows = SLIDING_HOUR
) -> DataFrame:
    """Aggregate a ranking into streaks of consecutive windows in which an item was ranked."""
    # Gaps and islands: the window index minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        ranking.withColumn(
            "_reign", time_bucket_index("window_end", windows.slide) - row_number
        )
        .groupBy("item_id", "_reign")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.min("rnk").alias("best_rnk"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("_reign")
    )


def with_purchase_counts(
    ranking: DataFrame, clicks: DataFrame, windows: SlidingWindows = SLIDING_HOUR
) -> DataFrame:
    """Add each ranked item's purchase counts for its window (``buys``) and the following one (``next_hour_buys``)."""
    purchase_counts = (
        clicks.where(has_behavior(BUY) & all_not_null("item_id", "ts"))
        .groupBy("item_id", time_bucket_index("ts", windows.slide).alias("_pane"))
        .agg(count("*").alias("_buys"))
    )
    end_pane = time_bucket_index("window_end", windows.slide)
    in_window = col("_pane") < end_pane
    return (
        ranking.withColumn(
            "_pane",
            explode(
                sequence(end_pane - windows.overlap, end_pane + (windows.overlap - 1))
            ),
        )
        .join(purchase_counts, ["item_id", "_pane"], "left")
        .groupBy(*ranking.columns)
        .agg(
            zeroifnull(F.sum(when(in_window, col("_buys")))).alias("buys"),
            zeroifnull(F.sum(when(~in_window, col("_buys")))).alias("next_hour_buys"),
        )
    )
