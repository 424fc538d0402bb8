"""Boundary tests for the business rules, with hand-computed expected results. All accounts and IPs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, pandas_udf

from tests.support import assert_rows_equal, create_df
from tidewatch.operators.ranking import top_n_per_window
from tidewatch.operators.sequences import match_consecutive
from tidewatch.operators.timeline import Timeline
from tidewatch.operators.windows import SlidingWindows, aggregate_by_window
from tidewatch.plans.logins.detectors import detect_failure_bursts, detect_failure_pairs
from tidewatch.plans.orders.payments import order_outcomes
from tidewatch.plans.shop.rankings import (
    build_hot_item_reports,
    hot_items,
    count_item_views_by_window,
)
from tidewatch.plans.web.traffic import build_hot_url_reports
from tidewatch.sources.feeds import ACCESS_LOG, CLICKSTREAM, LOGINS, ORDER_EVENTS

# Each history belongs to one key and lists `type@second` in arrival order.
BURST_TIMES = {
    "fail@0 fail@2": [0],
    "fail@0 fail@3": [],
    "fail@0 fail@2 fail@3 fail@4": [0, 3],
    "fail@0 fail@2 fail@3 fail@5": [0],
    "fail@0 success@1 fail@2": [0],
    "fail@0 fail@1 fail@2 fail@3 fail@4 fail@5": [0],
}
PAIR_COUNTS = {
    "fail@0 fail@1": 1,
    "fail@0 fail@2": 0,
    "fail@0 fail@0": 1,
    "fail@0 success@0 fail@1": 0,
    "fail@0 fail@1 fail@2": 2,
}
OUTCOMES = {
    "create@0 pay@899": ["success"],
    "create@0 pay@900": ["timeout"],
    "create@0 modify@5 pay@10": ["success"],
    "create@0 pay@1 pay@2": ["success"],
    "create@0 create@1 pay@2": ["success", "success"],
    "create@0": ["timeout"],
    "pay@0": [],
    "pay@0 create@0": ["timeout"],
    "create@0 pay@0": ["success"],
}


def parse_histories(histories):
    """Parse histories into (seq, key, event type, epoch seconds) rows, using each history's index as its key."""
    events = [
        (key, *event.split("@"))
        for key, history in enumerate(histories)
        for event in history.split()
    ]
    return [
        (seq, key, event_type, int(ts))
        for seq, (key, event_type, ts) in enumerate(events)
    ]


def create_logins_df(spark, histories):
    return create_df(
        spark,
        LOGINS,
        [
            (seq, key, None, event_type, ts)
            for seq, key, event_type, ts in parse_histories(histories)
        ],
    )


def create_views_df(spark, items_and_times):
    return create_df(
        spark,
        CLICKSTREAM,
        [(seq, 1, item, 1, "pv", ts) for seq, (item, ts) in enumerate(items_and_times)],
    )


def test_burst_deadline_is_inclusive_and_never_cancelled(spark):
    expected = [
        (key, start_time)
        for key, start_times in enumerate(BURST_TIMES.values())
        for start_time in start_times
    ]
    assert_rows_equal(
        detect_failure_bursts(create_logins_df(spark, BURST_TIMES)).select(
            "user_id", "first_time"
        ),
        expected,
    )


def test_pair_time_limit_is_exclusive_and_pairs_can_overlap(spark):
    expected = [
        (key,) for key, count in enumerate(PAIR_COUNTS.values()) for _ in range(count)
    ]
    assert_rows_equal(
        detect_failure_pairs(create_logins_df(spark, PAIR_COUNTS)).select("user_id"),
        expected,
    )


def test_each_create_event_matches_its_first_subsequent_payment(spark):
    expected = [
        (key, outcome)
        for key, outcomes in enumerate(OUTCOMES.values())
        for outcome in outcomes
    ]
    assert_rows_equal(
        order_outcomes(
            create_df(spark, ORDER_EVENTS, parse_histories(OUTCOMES))
        ).select("order_id", "outcome"),
        expected,
    )


def test_burst_of_three_failures_raises_one_alert(spark):
    logins = [
        (0, 1, "192.168.0.1", "fail", 1558430842),
        (1, 1, "192.168.0.2", "fail", 1558430843),
        (2, 1, "192.168.0.3", "fail", 1558430844),
        (3, 2, "192.168.10.10", "success", 1558430845),
    ]
    assert_rows_equal(
        detect_failure_bursts(create_df(spark, LOGINS, logins)),
        [(1, 1558430844, 3, 0, "192.168.0.1", 1558430842)],
    )


def test_success_in_the_same_second_breaks_a_pair(spark):
    logins = [
        (0, 4, "192.168.0.4", "fail", 1558430820),
        (1, 4, "192.168.0.5", "success", 1558430821),
        (2, 4, "192.168.0.6", "fail", 1558430821),
        (3, 1, "192.168.0.2", "fail", 1558430843),
        (4, 1, "192.168.0.3", "fail", 1558430844),
        (5, 1, "192.168.0.3", "fail", 1558430845),
        (6, 2, "192.168.10.10", "success", 1558430845),
    ]
    pairs = detect_failure_pairs(create_df(spark, LOGINS, logins)).select(
        "user_id", "first_ip", "second_ip"
    )
    assert_rows_equal(
        pairs, [(1, "192.168.0.2", "192.168.0.3"), (1, "192.168.0.3", "192.168.0.3")]
    )


def test_out_of_order_payment_is_evaluated_by_event_time(spark):
    events = [
        (0, 1, "create", 1558430842),
        (1, 2, "create", 1558430843),
        (2, 1, "pay", 1558436842),
        (3, 2, "pay", 1558430844),
    ]
    outcomes = order_outcomes(create_df(spark, ORDER_EVENTS, events)).select(
        "order_id", "outcome"
    )
    assert_rows_equal(outcomes, [(1, "timeout"), (2, "success")])


def test_window_end_is_exclusive(spark):
    expected = [(1, end, 1) for end in range(3600, 6901, 300)] + [
        (2, end, 1) for end in range(3900, 7201, 300)
    ]
    assert_rows_equal(
        count_item_views_by_window(create_views_df(spark, [(1, 3599), (2, 3600)])),
        expected,
    )


def test_ties_are_broken_by_ascending_item_id(spark):
    ranking = hot_items(
        create_views_df(spark, [(item, 0) for item in (7, 3, 9, 5)]),
        SlidingWindows(60, 60),
    )
    assert_rows_equal(ranking, [(60, 1, 3, 1), (60, 2, 5, 1), (60, 3, 7, 1)])


def test_item_report_text(spark):
    reports = build_hot_item_reports(
        create_views_df(spark, [(8, 1558430842), (7, 1558430843), (8, 1558430844)]),
        SlidingWindows(300, 300),
    )
    lines = [
        "=" * 36,
        "时间: 2019-05-21 09:30:00.0",
        "No1: 商品ID=8 游览量=2",
        "No2: 商品ID=7 游览量=1",
        "=" * 35,
        "",
        "",
    ]
    assert_rows_equal(reports, [(1558431000, "\n".join(lines))])


def test_url_report_text(spark):
    reports = build_hot_url_reports(
        create_df(spark, ACCESS_LOG, [(None, None, 1558430842, "HEAD", "/a?q=%s")]),
        SlidingWindows(5, 5),
    )
    lines = [
        "=" * 36,
        " 时间: 2019-05-21 09:27:25.0",
        "No1: URL=/a?q=%s 流量=1",
        "=" * 36,
        "",
        "",
    ]
    assert_rows_equal(reports, [(1558430845, "\n".join(lines))])


def test_operators_accept_custom_keys_and_aggregations(spark):
    sales = create_df(
        spark,
        "shop string, price int, ts timestamp",
        [("a", 5, 0.5), ("A", 7, 9.9), ("b", 1, 10)],
    )
    normalized_sales = sales.withColumn("shop", lower("shop"))
    revenue = aggregate_by_window(
        normalized_sales, ["shop"], SlidingWindows(10, 10), {"revenue": F.sum("price")}
    )
    assert_rows_equal(revenue, [("a", 0, 10, 12), ("b", 10, 20, 1)])
    assert_rows_equal(
        top_n_per_window(normalized_sales, "shop", SlidingWindows(20, 10), 1),
        [(10, 1, "a", 2), (20, 1, "a", 2), (30, 1, "b", 1)],
    )


def test_pattern_step_accepts_a_pandas_udf(spark):
    is_failure = pandas_udf(
        lambda event_types: event_types.str.strip().str.lower() == "fail", "boolean"
    )("event_type")
    logins = create_df(
        spark,
        LOGINS,
        [
            (seq, 1, None, event_type, 0)
            for seq, event_type in enumerate(["FAIL", " fail", "locked"])
        ],
    )
    matches = match_consecutive(
        logins, Timeline(("user_id",)), {"a": is_failure, "b": is_failure}, within=2
    )
    assert_rows_equal(matches.select("b.seq"), [(1,)])


def test_pattern_matching_uses_subsecond_precision(spark):
    events = create_df(
        spark,
        "key int, seq int, ts timestamp",
        [(1, 1, 0.5), (1, 2, 2.25), (2, 3, 0.5), (2, 4, 2.5)],
    )
    matches = match_consecutive(
        events, Timeline(("key",)), {"a": lit(True), "b": lit(True)}, within=2
    )
    assert_rows_equal(matches.select("key"), [(1,)])


@pytest.mark.parametrize(("size", "slide"), [(10, 0), (10, 3), (5, 10)])
def test_window_size_must_be_a_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(size, slide)
