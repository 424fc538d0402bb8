"""Shop analytics queries that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.shop import (
    categories,
    jobs,
    models,
    rankings,
    recommendations,
    shoppers,
    updates,
)
from tidewatch.session import materialize, new_scratch_dir
from tidewatch.sources.feeds import BEHAVIOR_LINES, CLICKSTREAM
from tidewatch.sources.lines import SHOP_LINE
from tidewatch.streaming.replay import Recording, replay, replay_job


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per one-hour sliding window."""
    return rankings.hot_items(CLICKSTREAM.read(spark, data_dir))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hot-item job's text reports from historical data, one per one-hour sliding window."""
    return rankings.build_hot_item_reports(CLICKSTREAM.read(spark, data_dir))


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize view counts per item and one-hour sliding window, for top-N rankings of any size."""
    return materialize(
        rankings.count_item_views_by_window(CLICKSTREAM.read(spark, data_dir)),
        "item_window_counts",
    )


def hot_items_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the most distinct viewers per one-hour sliding window."""
    return rankings.hot_items_by_viewers(CLICKSTREAM.read(spark, data_dir))


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per category and one-hour tumbling window."""
    return rankings.rank_hot_items_per_category(CLICKSTREAM.read(spark, data_dir))


def hot_item_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks in the top three, with their start, length and best rank."""
    return rankings.compute_rank_streaks(hot_items(spark, data_dir))


def hot_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hot-item entry with the item's purchase counts for that hour and the next."""
    return rankings.with_purchase_counts(
        hot_items(spark, data_dir), CLICKSTREAM.read(spark, data_dir)
    )


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the largest hour-over-hour view growth per one-hour sliding window."""
    return rankings.trending_items(CLICKSTREAM.read(spark, data_dir))


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with at least 2% of the views in a one-hour sliding window, with estimated counts."""
    return rankings.find_heavy_hitter_items(CLICKSTREAM.read(spark, data_dir))


def views_and_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, distinct visitors and first-time visitors per hour and per day."""
    return shoppers.views_and_visitors(CLICKSTREAM.read(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting at inactivity gaps of more than thirty minutes."""
    return shoppers.user_sessions(CLICKSTREAM.read(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each day's cohort of new users."""
    return shoppers.user_retention(CLICKSTREAM.read(spark, data_dir))


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, return the five items most often viewed next."""
    return shoppers.next_viewed_items(CLICKSTREAM.read(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per item at each funnel stage: view, add to cart and purchase."""
    return shoppers.purchase_funnel(CLICKSTREAM.read(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from purchases, with buyer count, confidence and lift."""
    return shoppers.mine_association_rules(CLICKSTREAM.read(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct viewers over seven days by merging materialized daily sketches."""
    return categories.estimate_category_reach(
        materialize(
            categories.build_daily_viewer_sketches(CLICKSTREAM.read(spark, data_dir)),
            "audiences",
        )
    )


def item_view_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new shop messages into the hourly view counts table and return the result."""
    counts = updates.HourlyViewCounts(spark, new_scratch_dir(spark, "view_counts"))
    counts.merge(CLICKSTREAM.read(spark, data_dir), CLICKSTREAM.name)
    counts.merge(_read_new_events(spark, data_dir), BEHAVIOR_LINES.name)
    return counts.read(BEHAVIOR_LINES.name)


def hot_items_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published ranking entries changed by the new shop messages."""
    ranking = updates.PublishedRanking(
        spark, new_scratch_dir(spark, "published_ranking")
    )
    ranking.apply(CLICKSTREAM.read(spark, data_dir), CLICKSTREAM.name)
    ranking.apply(_read_new_events(spark, data_dir), BEHAVIOR_LINES.name)
    return ranking.changes(BEHAVIOR_LINES.name)


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw shop messages through the hot-item streaming job and return its text reports."""
    return replay_job(
        spark, jobs.report_hot_items, Recording.of(BEHAVIOR_LINES, data_dir, SHOP_LINE)
    )


def stream_hot_items_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hot-item ranking, excluding late views from windows that have already closed."""
    return replay_job(
        spark, jobs.rank_items_as_they_arrive, Recording.of(CLICKSTREAM, data_dir)
    )


def stream_category_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event, view, cart and buy counts per category and one-hour sliding window."""
    return replay(spark, data_dir, categories.category_window_metrics, CLICKSTREAM)


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for items added to a cart and not bought within fifteen minutes."""
    return replay(spark, data_dir, shoppers.abandoned_carts, CLICKSTREAM)


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and return each user's purchase propensity and actual outcome for the last day."""
    clicks = CLICKSTREAM.read(spark, data_dir)
    return models.purchase_propensity(clicks, models.get_latest_epoch_day(clicks))


def category_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and return each category's forecast and actual hourly views for the last day."""
    clicks = CLICKSTREAM.read(spark, data_dir)
    return models.category_views_forecast(clicks, models.get_latest_epoch_day(clicks))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user, based on views before the last day."""
    clicks = CLICKSTREAM.read(spark, data_dir)
    return recommendations.recommend_items(clicks, models.get_latest_epoch_day(clicks))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their view, favorite, cart and buy counts."""
    return models.segment_shoppers(CLICKSTREAM.read(spark, data_dir))


def _read_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return SHOP_LINE.accepted(BEHAVIOR_LINES.read(spark, data_dir))
