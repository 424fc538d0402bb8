"""Tests that estimates stay within their error bounds on edge-case data and data that exceeds sketch capacity."""

from __future__ import annotations

import random

import pytest

from tests.support import collect_tuples, run_sql, write_feeds
from tidewatch.functions.times import DAY
from tidewatch.plans.orders.queries import approx_pay_wait_quantiles
from tidewatch.plans.orders.sql import PAYMENT_LATENCIES_BY_HOUR
from tidewatch.plans.shop.queries import approx_category_reach, approx_hot_items
from tidewatch.plans.shop.sql import EXACT_CATEGORY_REACH, EXACT_HEAVY_HITTER_ITEMS
from tidewatch.plans.web.queries import stream_approx_window_visitors
from tidewatch.plans.web.sql import EXACT_WINDOW_VISITORS


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def data_dir(request, tmp_path_factory, awkward_data):
    if request.param == "awkward":
        return awkward_data
    rng = random.Random(2)
    weights = {1: 0.33, 2: 0.021, 3: 0.02, 4: 0.015, 5: 0.009, None: 0.605}
    items = [
        item or rng.randrange(10, 10**6)
        for item in rng.choices(list(weights), list(weights.values()), k=150_000)
    ]
    clicks = [
        (
            seq,
            rng.randrange(40_000),
            item,
            rng.randrange(3),
            "pv",
            rng.choice([0, 1, 6, 7]) * DAY + rng.randrange(900),
        )
        for seq, item in enumerate(items)
    ]
    requests = [
        (f"host{rng.randrange(30_000)}", "-", rng.randrange(300), "GET", "/")
        for _ in range(50_000)
    ]
    latencies = [int(rng.expovariate(1 / 3000)) for _ in range(40_000)]
    orders = [
        (2 * order_id, order_id, "create", 0) for order_id in range(len(latencies))
    ]
    orders += [
        (2 * order_id + 1, order_id, "pay", latency)
        for order_id, latency in enumerate(latencies)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("crowded"),
        clickstream=clicks,
        access_log=requests,
        order_events=orders,
    )


def assert_close_counts(estimated, exact):
    """Assert that keys match and the counts in the last column are close.

    At least 95% of counts must be within 5%, and all within 20%. Absolute errors of up to 2 are ignored.
    """
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in collect_tuples(result)}
        for result in (estimated, exact)
    )
    assert exact_counts and estimates.keys() == exact_counts.keys()
    relative_errors = [
        abs(estimates[key] - count) / count
        for key, count in exact_counts.items()
        if abs(estimates[key] - count) > 2
    ]
    assert all(error <= 0.2 for error in relative_errors)
    assert sum(error > 0.05 for error in relative_errors) <= 0.05 * len(exact_counts)


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in collect_tuples(run_sql(data_dir, EXACT_HEAVY_HITTER_ITEMS))
    }
    estimates = {
        row[:3]: row[3] for row in collect_tuples(approx_hot_items(spark, data_dir))
    }
    assert (
        {key for key, views in exact.items() if views >= 0.02 * key[2]}
        <= estimates.keys()
        <= exact.keys()
    )
    assert estimates and all(
        abs(estimate - exact[key]) <= 0.005 * key[2]
        for key, estimate in estimates.items()
    )


def test_category_reach_within_error_bounds(spark, data_dir):
    assert_close_counts(
        approx_category_reach(spark, data_dir), run_sql(data_dir, EXACT_CATEGORY_REACH)
    )


def test_window_visitors_within_error_bounds(spark, data_dir):
    assert_close_counts(
        stream_approx_window_visitors(spark, data_dir),
        run_sql(data_dir, EXACT_WINDOW_VISITORS),
    )


def test_payment_latency_quantiles_within_error_bounds(spark, data_dir):
    latencies_by_hour = dict(
        collect_tuples(run_sql(data_dir, PAYMENT_LATENCIES_BY_HOUR))
    )
    rows = collect_tuples(approx_pay_wait_quantiles(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(latencies_by_hour)
    for hour, paid_count, *quantiles in rows:
        latencies = latencies_by_hour[hour]
        assert paid_count == len(latencies)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            assert value in latencies
            assert (
                sum(latency < value for latency in latencies)
                <= (probability + 0.005) * paid_count
            )
            assert (
                sum(latency <= value for latency in latencies)
                >= (probability - 0.005) * paid_count
            )
