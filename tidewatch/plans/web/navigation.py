"""Page navigation analysis: transitions, PageRank and click depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tidewatch.functions.nulls import all_not_null
from tidewatch.functions.urls import extract_page_path
from tidewatch.operators.graphs import compute_hop_counts, compute_pagerank
from tidewatch.operators.joins import join_lookup
from tidewatch.operators.sequences import find_transitions
from tidewatch.operators.timeline import Timeline
from tidewatch.plans.web.traffic import VISIT_GAP
from tidewatch.session import materialize

HOME_PAGE = "/"

# The log has no sequence number, so ties within the same second are broken by page path.
BY_IP = Timeline(("ip",), order=("ts", "page"))


def extract_navigation_edges(requests: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Return one row per transition by an ``ip`` from page ``src`` to a different page ``dst`` within a visit."""
    page_views = requests.select(
        "ip", "ts", extract_page_path("url").alias("page")
    ).where(all_not_null("ip", "ts", "page"))
    return find_transitions(page_views, BY_IP, "page", gap)


def count_page_transitions(requests: DataFrame) -> DataFrame:
    """Return the transition count, distinct IP count and share of outgoing transitions for each page pair."""
    transitions = (
        extract_navigation_edges(requests)
        .groupBy(col("src").alias("from_page"), col("dst").alias("to_page"))
        .agg(count("*").alias("moves"), count_distinct("ip").alias("visitors"))
    )
    transitions = materialize(transitions, "transitions")
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("leaving")
    )
    share = col("moves") / col("leaving")
    return join_lookup(transitions, outgoing_totals, ["from_page"]).select(
        *transitions.columns, share.alias("share")
    )


def compute_page_importance(requests: DataFrame) -> DataFrame:
    """Compute PageRank over the navigation graph, weighted by transition count. Scores sum to 1."""
    edges = (
        extract_navigation_edges(requests)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    return compute_pagerank(edges).withColumnRenamed("node", "page")


def compute_page_click_depth(
    requests: DataFrame, home_page: str = HOME_PAGE
) -> DataFrame:
    """Compute each page's shortest-path distance from ``home_page`` in the navigation graph; null if unreachable."""
    return compute_hop_counts(
        extract_navigation_edges(requests).select("src", "dst").distinct(), home_page
    ).withColumnRenamed("node", "page")
