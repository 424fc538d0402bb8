"""Web traffic queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.web import navigation, traffic
from tidewatch.sources.feeds import ACCESS_LOG
from tidewatch.streaming.replay import replay


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per ten-minute sliding window."""
    return traffic.hot_urls(ACCESS_LOG.read(spark, data_dir))


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hot-URL job's text report for each ten-minute sliding window of historical data."""
    return traffic.build_hot_url_reports(ACCESS_LOG.read(spark, data_dir))


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pages per ten-minute sliding window, ignoring static assets and query strings."""
    return traffic.rank_hot_pages(ACCESS_LOG.read(spark, data_dir))


def ip_request_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that sent more than 30 requests in any 60-second window."""
    return traffic.detect_request_floods(ACCESS_LOG.read(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct transitions between each pair of pages."""
    return navigation.count_page_transitions(ACCESS_LOG.read(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank score from the observed transitions."""
    return navigation.compute_page_importance(ACCESS_LOG.read(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page, using observed transitions."""
    return navigation.compute_page_click_depth(ACCESS_LOG.read(spark, data_dir))


def stream_url_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for URLs with more requests in a ten-minute window than in the preceding hour."""
    return replay(spark, data_dir, traffic.url_spikes, ACCESS_LOG)


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream visits per IP address, with their entry and exit URLs."""
    return replay(spark, data_dir, traffic.visits, ACCESS_LOG)


def stream_approx_window_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the approximate distinct IP count per ten-minute sliding window."""
    return replay(spark, data_dir, traffic.window_visitors, ACCESS_LOG)
