"""Traffic and reach metrics per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    try_divide,
    when,
)

from tidewatch.functions.nulls import all_not_null
from tidewatch.functions.times import to_utc_date
from tidewatch.operators.sketches import distinct_sketch
from tidewatch.operators.windows import SlidingWindows, aggregate_by_window
from tidewatch.plans.shop.events import (
    BUY,
    CART,
    VIEW,
    has_behavior,
    filter_valid_views,
)
from tidewatch.plans.shop.rankings import SLIDING_HOUR


def category_window_metrics(
    clicks: DataFrame, windows: SlidingWindows = SLIDING_HOUR
) -> DataFrame:
    """Compute events, views, carts, buys and buys per view by category and window (batch or streaming)."""
    aggregations = {
        "events": count("*"),
        "views": count_if(has_behavior(VIEW)),
        "carts": count_if(has_behavior(CART)),
        "buys": count_if(has_behavior(BUY)),
    }
    metrics = aggregate_by_window(
        clicks.where(all_not_null("category_id", "ts")),
        ["category_id"],
        windows,
        aggregations,
    )
    return metrics.withColumn("buy_rate", try_divide("buys", "views"))


def build_daily_viewer_sketches(clicks: DataFrame) -> DataFrame:
    """Count logged-in ``views`` and build a bounded-size HLL sketch of ``viewers`` per category and UTC day."""
    return (
        filter_valid_views(clicks, "user_id", "category_id")
        .groupBy("category_id", to_utc_date("ts").alias("view_day"))
        .agg(count("*").alias("views"), distinct_sketch("user_id").alias("viewers"))
    )


def estimate_category_reach(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each category's distinct viewers over a rolling window of ``days`` days.

    Needs only the output of :func:`build_daily_viewer_sketches`. A day may have several sketches, one from
    each load that contained events for that day.
    """
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("category_id", date_add("view_day", "age").alias("view_day"))
        .agg(
            F.sum(when(col("age") == 0, col("views"))).alias("views"),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("est_reach"),
        )
        .where(isnotnull("views"))
    )
