"""Shopper behavior analytics: sessions, retention and purchase funnels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
)

from tidewatch.functions.nulls import all_not_null
from tidewatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    time_bucket_start,
    add_seconds,
    to_utc_date,
)
from tidewatch.operators.itemsets import (
    derive_association_rules,
    find_frequent_itemsets,
)
from tidewatch.operators.ranking import top_n
from tidewatch.operators.sequences import (
    match_followed_by,
    find_transitions,
    match_asof_backward,
)
from tidewatch.operators.sessions import sessionise
from tidewatch.operators.timeline import Timeline
from tidewatch.plans.shop.events import (
    BUY,
    CART,
    VIEW,
    has_behavior,
    filter_valid_views,
)
from tidewatch.session import materialize
from tidewatch.streaming.slices import Rows

SESSION_GAP = 30 * MINUTE
BY_USER = Timeline(("user_id",))
BY_USER_AND_ITEM = Timeline(("user_id", "item_id"))


def views_and_visitors(clicks: DataFrame) -> DataFrame:
    """Count views, distinct visitors and first-time visitors per UTC hour and per UTC day.

    Both grains are computed in one pass: a visitor counts toward a day only in their first active hour of that day.
    """
    hour = col("hour")
    prev_hour = col("earlier_hour")
    has_user_id = isnotnull("user_id")
    day = time_bucket_start(hour, DAY)
    hourly = (
        filter_valid_views(clicks)
        .groupBy("user_id", time_bucket_start("ts", HOUR).alias("hour"))
        .agg(count("*").alias("views"))
        .withColumn(
            "earlier_hour", lag(hour).over(Window.partitionBy("user_id").orderBy(hour))
        )
        .groupBy(hour)
        .agg(
            F.sum("views").alias("views"),
            count_if(has_user_id).alias("in_hour"),
            count_if(has_user_id & (prev_hour.isNull() | (prev_hour < day))).alias(
                "first_in_day"
            ),
            count_if(has_user_id & prev_hour.isNull()).alias("new_visitors"),
        )
    )

    def build_grain_struct(
        grain: str, period_start: Column, visitors_col: str
    ) -> Column:
        return struct(
            lit(grain).alias("grain"),
            period_start.alias("period_start"),
            col(visitors_col).alias("visitors"),
        )

    grains = array(
        build_grain_struct("hour", hour, "in_hour"),
        build_grain_struct("day", day, "first_in_day"),
    )
    return (
        hourly.select(inline(grains), "views", "new_visitors")
        .groupBy("grain", "period_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("views", "visitors", "new_visitors"))
        )
    )


def user_sessions(clicks: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one summary row per user session. A session ends after more than ``gap`` seconds of inactivity."""
    aggregations = {
        "events": count("*"),
        "distinct_items": count_distinct("item_id"),
        "views": count_if(has_behavior(VIEW)),
        "buys": count_if(has_behavior(BUY)),
    }
    return sessionise(
        clicks.where(all_not_null("user_id", "ts")), ["user_id"], gap, aggregations
    )


def user_retention(clicks: DataFrame) -> DataFrame:
    """Compute daily active users and retention for each cohort of users first seen on the same UTC day."""
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return (
        clicks.where(all_not_null("user_id", "ts"))
        .groupBy("user_id")
        .agg(collect_set(to_utc_date("ts")).alias("days"))
        .select(array_min("days").alias("cohort_day"), "days")
        .select("cohort_day", explode("days").alias("day"))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def next_viewed_items(
    clicks: DataFrame, n: int = 5, gap: int = SESSION_GAP
) -> DataFrame:
    """For each item, return the ``n`` other items most often viewed next in the same session."""
    transition_counts = (
        find_transitions(
            filter_valid_views(clicks, "user_id", "item_id"), BY_USER, "item_id", gap
        )
        .groupBy(col("src").alias("item_id"), col("dst").alias("next_item_id"))
        .agg(count("*").alias("moves"))
    )
    return top_n(transition_counts, ["item_id"], "next_item_id", "moves", n).select(
        "item_id", "rnk", "next_item_id", "moves"
    )


def purchase_funnel(clicks: DataFrame, within: int = HOUR) -> DataFrame:
    """Count users per item at each funnel stage (view, cart, buy), with under ``within`` seconds between stages."""
    events = materialize(
        _filter_valid_item_events(clicks)
        .where(col("behavior").isin(VIEW, CART, BUY))
        .distinct(),
        "steps",
    )

    def match_next_stage(prev_stage: DataFrame, behavior: str) -> DataFrame:
        combined = prev_stage.union(events.where(has_behavior(behavior)))
        matched = match_asof_backward(
            combined,
            BY_USER_AND_ITEM,
            has_behavior(behavior),
            {"cause": ~has_behavior(behavior)},
        )
        return matched.where(col("ts") < add_seconds("cause.ts", within)).select(
            *events.columns
        )

    viewed = events.where(has_behavior(VIEW))
    carted = materialize(match_next_stage(viewed, CART), "carted")
    bought = match_next_stage(carted, BUY)
    stages = {"viewers": VIEW, "carters": CART, "buyers": BUY}
    return (
        viewed.union(carted)
        .union(bought)
        .groupBy("item_id", "user_id")
        .agg(
            *(
                bool_or(has_behavior(behavior)).alias(name)
                for name, behavior in stages.items()
            )
        )
        .groupBy("item_id")
        .agg(*(count_if(name).alias(name) for name in stages))
    )


def mine_association_rules(
    clicks: DataFrame, min_buyers: int = 2, support_divisor: int = 10_000
) -> DataFrame:
    """Mine cross-selling rules that count how many buyers of ``given_items`` also bought ``item_id`` at any time.

    Emits one rule per item of each frequent itemset. An itemset is frequent if it was bought by at least
    ``min_buyers`` users and by at least ``1 / support_divisor`` of all buyers.
    """
    purchases = clicks.where(
        has_behavior(BUY) & all_not_null("user_id", "item_id")
    ).select("user_id", "item_id")
    basket_items = materialize(purchases.distinct().toDF("basket", "item"), "baskets")
    num_buyers = basket_items.select("basket").distinct().count()
    rules = derive_association_rules(
        find_frequent_itemsets(
            basket_items, max(min_buyers, math.ceil(num_buyers / support_divisor))
        ),
        num_buyers,
    )
    return rules.withColumnsRenamed(
        {"given": "given_items", "item": "item_id", "baskets": "buyers"}
    )


def abandoned_carts(clicks: DataFrame, within: int = 15 * MINUTE) -> Rows:
    """Find items added to a cart and not bought by that user in ``within`` seconds (batch or streaming)."""
    return (
        match_followed_by(
            _filter_valid_item_events(clicks),
            BY_USER_AND_ITEM,
            has_behavior(CART),
            has_behavior(BUY),
            within,
            merge_copies=True,
        )
        .where(isnull("match"))
        .select(
            col("seq").alias("cart_seq"),
            "user_id",
            "item_id",
            col("ts").alias("carted_at"),
            "deadline",
        )
    )


def _filter_valid_item_events(clicks: DataFrame) -> DataFrame:
    return clicks.where(all_not_null("user_id", "item_id", "ts")).select(
        "user_id", "item_id", "ts", "seq", "behavior"
    )
