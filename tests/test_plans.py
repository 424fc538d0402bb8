"""Tests that the batch queries produce physical plans that scale across a cluster."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import lit, udf

from tidewatch.cli import QUERIES
from tidewatch.sources.feeds import Feed, with_ts

TABLE_QUERIES = [
    "hot_items",
    "hot_urls",
    "hot_items_by_viewers",
    "trending_items",
    "login_fail_bursts",
    "login_fail_pairs",
    "order_outcomes",
    "unmatched_payments",
    "open_order_backlog",
    "user_sessions",
    "views_and_visitors",
    "next_viewed_items",
    "event_lateness_profile",
    "login_alert_summary",
    "alerted_ip_traffic",
]


@pytest.fixture
def plan_of(spark, awkward_data, capsys):
    def explain(name):
        QUERIES[name](spark, awkward_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    plan_of, tiny_pieces, name
):
    assert not re.findall(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(name),
    )


def test_ranking_prunes_columns_and_pushes_down_filter_and_limit(plan_of):
    plan = plan_of("hot_items")
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("name", ["login_fail_pairs", "order_outcomes"])
def test_pattern_matching_shuffles_once_without_hot_keys(plan_of, name):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == 1


@pytest.fixture
def passes_over(spark, monkeypatch):
    """Return a function that runs a query and reports the maximum per-row read count for each feed."""
    read_counts = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    def record_read(feed_name, row_index):
        read_counts.add(Counter([(feed_name, row_index)]))
        return True

    def read_with_tracking(feed, spark, data_dir):
        tracking_filter = udf(record_read, "boolean").asNondeterministic()(
            lit(feed.name), "_metadata.row_index"
        )
        return with_ts(spark.read.parquet(feed.path(data_dir)).where(tracking_filter))

    def count_scans(name, data_dir):
        monkeypatch.setattr(Feed, "read", read_with_tracking)
        assert QUERIES[name](spark, data_dir).toArrow().num_rows
        return {
            feed_name: count
            for (feed_name, _), count in reversed(read_counts.value.most_common())
        }

    return count_scans


@pytest.mark.parametrize(
    "name", ["purchase_funnel", "event_lateness_profile", "login_alert_summary"]
)
def test_sources_are_scanned_at_most_twice_when_hot_keys_are_split(
    passes_over, awkward_data, tiny_pieces, name
):
    assert set(passes_over(name, awkward_data).values()) in ({1}, {2}, {1, 2})
