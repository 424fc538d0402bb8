"""Models trained on the clickstream.

Predictions target ``day``, given in UTC days since the epoch, and use only earlier events for
training. That day's actual values are returned alongside the predictions for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log1p,
    posexplode,
    sequence,
    signum,
    timestamp_seconds,
    when,
    zeroifnull,
)

from tidewatch.functions.nulls import all_not_null
from tidewatch.functions.times import DAY, HOUR, time_bucket_index
from tidewatch.operators.learning import fit_kmeans, fit_logistic_regression
from tidewatch.plans.shop.events import (
    BUY,
    CART,
    FAVORITE,
    VIEW,
    has_behavior,
    filter_valid_views,
)
from tidewatch.session import materialize

ACTIONS = {"views": VIEW, "favs": FAVORITE, "carts": CART, "buys": BUY}
HOURS_PER_DAY = DAY // HOUR


def get_latest_epoch_day(clicks: DataFrame) -> int:
    """Return the UTC epoch day of the latest event."""
    return clicks.agg(time_bucket_index(F.max("ts"), DAY)).first()[0] or 0


def purchase_propensity(
    clicks: DataFrame, day: int, training_days: int = 3
) -> DataFrame:
    """Return each previously seen user's probability of buying on ``day``, with the actual ``bought`` label.

    Each of the preceding ``training_days`` yields one training example per user, with features from their
    earlier activity and a label for whether they bought that day.
    """
    valid_clicks = clicks.where(all_not_null("user_id", "ts"))
    daily_counts = valid_clicks.groupBy(
        "user_id", time_bucket_index("ts", DAY).alias("day")
    ).agg(*_build_action_count_exprs())
    age = col("target_day") - col("day")
    signals = {name: col(name) for name in ACTIONS} | {
        "active": lit(1),
        "buying": signum("buys"),
    }
    # Exponential decay by age in days: slow for long-term behavior, fast for recent activity.
    decay_weights = {"usual": F.pow(0.95, age), "latest": F.pow(0.25, age - 1)}
    features = {
        f"{horizon}_{name}": log1p(F.sum(when(age > 0, signal * weight)))
        for horizon, weight in decay_weights.items()
        for name, signal in signals.items()
    }
    features["days_known"] = log1p(F.max(age))
    examples = (
        daily_counts.withColumn(
            "target_day", explode(sequence(lit(day - training_days), lit(day)))
        )
        .groupBy("user_id", "target_day")
        .agg(
            bool_or(age > 0).alias("seen_before"),
            bool_or((age == 0) & (col("buys") > 0)).alias("bought"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .where("seen_before")
    )
    examples = materialize(examples, "examples")
    is_training = col("target_day") < day
    score = fit_logistic_regression(
        examples.where(is_training), [*map(col, features)], col("bought")
    )
    return examples.where(~is_training).select(
        "user_id", score.alias("score"), "bought"
    )


def category_views_forecast(
    clicks: DataFrame, day: int, memory: float = 0.85
) -> DataFrame:
    """Forecast each known category's hourly views on ``day`` and return them with the ``actual_views``.

    Per-category hourly counts are dominated by noise and past promotions, so the forecast is the category's share
    of all views times the shop-wide average traffic for that hour. ``memory`` is the daily exponential decay factor.
    """
    start_hour = day * HOURS_PER_DAY
    hour = col("hour")
    hourly = filter_valid_views(clicks, "category_id").groupBy(
        "category_id", time_bucket_index("ts", HOUR).alias("hour")
    )
    hourly = materialize(hourly.agg(count("*").alias("actual_views")), "hourly")
    history = hourly.where(hour < start_hour)
    weighted_views = F.sum(
        col("actual_views")
        * F.pow(memory, floor((start_hour - 1 - hour) / HOURS_PER_DAY))
    )

    by_hour_of_day = (
        history.groupBy(hour % HOURS_PER_DAY).agg(weighted_views, F.min(hour)).collect()
    )
    traffic = {
        hour_of_day: weighted for hour_of_day, weighted, _ in by_hour_of_day if weighted
    }
    earliest_hour = min(
        (first_hour for _, _, first_hour in by_hour_of_day), default=start_hour
    )

    def compute_hourly_share(hour_of_day: int) -> float:
        """Return the shop's weighted mean views for this hour across all days, divided by total weighted views."""
        if hour_of_day not in traffic:
            return 0.0
        history_days = (start_hour + hour_of_day - earliest_hour) // HOURS_PER_DAY
        return (
            traffic[hour_of_day]
            / sum(memory**age for age in range(history_days))
            / sum(traffic.values())
        )

    hourly_profile = lit(
        [compute_hourly_share(hour_of_day) for hour_of_day in range(HOURS_PER_DAY)]
    )
    return (
        history.groupBy("category_id")
        .agg(weighted_views.alias("weight"))
        .select("*", posexplode(hourly_profile).alias("hour_of_day", "share"))
        .withColumn("hour", col("hour_of_day").cast("bigint") + start_hour)
        .join(hourly, ["category_id", "hour"], "left")
        .select(
            "category_id",
            timestamp_seconds(hour * HOUR).alias("hour_start"),
            (col("weight") * col("share")).alias("forecast"),
            zeroifnull("actual_views").alias("actual_views"),
        )
    )


def segment_shoppers(clicks: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster users with k-means on their view, favorite, cart and buy counts. Segment 0 is the least active."""
    users = materialize(
        clicks.where(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(*_build_action_count_exprs()),
        "users",
    )
    # Many users have identical counts, so fit on the distinct points weighted by their number of users.
    points = materialize(
        users.groupBy(*ACTIONS).agg(count("*").alias("users")), "points"
    )
    return users.withColumn(
        "segment",
        fit_kmeans(points, [*map(log1p, ACTIONS)], col("users"), num_segments),
    )


def _build_action_count_exprs() -> list[Column]:
    return [
        count_if(has_behavior(behavior)).alias(name)
        for name, behavior in ACTIONS.items()
    ]
