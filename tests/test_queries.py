"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference query."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal, run_sql
from tidewatch.cli import QUERIES
from tidewatch.plans.feeds import queries as feeds
from tidewatch.plans.feeds import sql as feeds_sql
from tidewatch.plans.logins import queries as logins
from tidewatch.plans.logins import sql as logins_sql
from tidewatch.plans.orders import queries as orders
from tidewatch.plans.orders import sql as orders_sql
from tidewatch.plans.shop import queries as shop
from tidewatch.plans.shop import sql as shop_sql
from tidewatch.plans.web import queries as web
from tidewatch.plans.web import sql as web_sql

REFERENCE_SQL = {
    feeds.event_lateness_profile: feeds_sql.LATENESS_PROFILE,
    feeds.event_tables_load: feeds_sql.LOADED_EVENT_TABLES,
    feeds.rejected_lines: feeds_sql.REJECTED_LINES,
    feeds.stream_access_log_file_ledger: feeds_sql.LOG_FILE_LEDGER,
    feeds.stream_clickstream_ingest: feeds_sql.DISTINCT_SHOP_EVENTS,
    logins.alerted_ip_traffic: logins_sql.ALERTED_IP_TRAFFIC,
    logins.login_alert_summary: logins_sql.DAILY_ALERT_SUMMARY,
    logins.login_fail_bursts: logins_sql.FAIL_BURSTS,
    logins.login_fail_bursts_job: logins_sql.BURST_ALERTS,
    logins.login_fail_pairs: logins_sql.FAIL_PAIRS,
    logins.login_fail_pairs_job: logins_sql.PAIR_ALERTS,
    logins.login_fail_streaks: logins_sql.FAIL_STREAKS,
    logins.login_rule_backtest: logins_sql.BURST_RULE_SCORES,
    logins.password_spray_ips: logins_sql.PASSWORD_SPRAYS,
    logins.stream_buys_after_login_alert: logins_sql.BUYS_AFTER_ALERTS,
    logins.stream_ip_fail_bursts: logins_sql.IP_FAIL_BURSTS,
    logins.stream_success_after_failures: logins_sql.SUCCESS_AFTER_FAILURES,
    orders.open_order_backlog: orders_sql.OPEN_ORDER_BACKLOG,
    orders.order_notices_job: orders_sql.ORDER_NOTIFICATIONS,
    orders.order_outcomes: orders_sql.ORDER_OUTCOMES,
    orders.order_timeout_job: orders_sql.ROUTED_ORDERS,
    orders.orders_timed_out: orders_sql.TIMED_OUT_ORDERS,
    orders.stream_order_outcomes_late_rows: orders_sql.OUTCOMES_ON_ARRIVAL,
    orders.stream_order_status_upsert: orders_sql.ORDER_STATUSES,
    orders.stream_order_timeout_rate: orders_sql.TIMEOUT_RATES,
    orders.unmatched_payments: orders_sql.UNMATCHED_PAYMENTS,
    shop.hot_item_conversion: shop_sql.HOT_ITEM_CONVERSION,
    shop.hot_item_reigns: shop_sql.HOT_ITEM_RANK_STREAKS,
    shop.hot_items: shop_sql.HOT_ITEMS,
    shop.hot_items_by_viewers: shop_sql.HOT_ITEMS_BY_VIEWERS,
    shop.hot_items_job: shop_sql.HOT_ITEM_REPORTS_FROM_MESSAGES,
    shop.hot_items_per_category: shop_sql.HOT_ITEMS_PER_CATEGORY,
    shop.hot_items_report: shop_sql.HOT_ITEM_REPORTS,
    shop.hot_items_restatement: shop_sql.RESTATED_HOT_ITEMS,
    shop.item_view_counts_upsert: shop_sql.MERGED_HOURLY_VIEW_COUNTS,
    shop.item_window_counts: shop_sql.ITEM_WINDOW_COUNTS,
    shop.items_bought_together: shop_sql.CROSS_SELLING_RULES,
    shop.next_viewed_items: shop_sql.NEXT_VIEWED_ITEMS,
    shop.purchase_funnel: shop_sql.PURCHASE_FUNNEL,
    shop.stream_abandoned_carts: shop_sql.ABANDONED_CARTS,
    shop.stream_category_window_metrics: shop_sql.CATEGORY_WINDOW_METRICS,
    shop.stream_hot_items_late_rows: shop_sql.HOT_ITEMS_ON_ARRIVAL,
    shop.trending_items: shop_sql.TRENDING_ITEMS,
    shop.user_retention: shop_sql.USER_RETENTION,
    shop.user_sessions: shop_sql.USER_SESSIONS,
    shop.views_and_visitors: shop_sql.VIEWS_AND_VISITORS,
    web.hot_pages: web_sql.HOT_PAGES,
    web.hot_urls: web_sql.HOT_URLS,
    web.hot_urls_report: web_sql.HOT_URL_REPORTS,
    web.ip_request_floods: web_sql.REQUEST_FLOODS,
    web.page_click_depth: web_sql.PAGE_CLICK_DEPTH,
    web.page_transitions: web_sql.PAGE_TRANSITIONS,
    web.stream_url_spikes: web_sql.URL_SPIKES,
    web.stream_visits: web_sql.VISITS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_stored_tables(spark, stored_data, query):
    data_dir = str(stored_data / "sf0.01")
    assert_rows_equal(query(spark, data_dir), run_sql(data_dir, REFERENCE_SQL[query]))


@parametrize_queries
def test_matches_sql_on_edge_cases(spark, awkward_data, tiny_pieces, query):
    expected = run_sql(awkward_data, REFERENCE_SQL[query])
    assert expected.num_rows
    assert_rows_equal(query(spark, awkward_data), expected)


def test_every_rule_is_scored_even_without_logins(spark, empty_data):
    expected = [
        (within, min_failures, 0, 0, 0, 0, 0, None, None)
        for within in (2, 10, 60, 600)
        for min_failures in (2, 3, 5, 10)
    ]
    assert_rows_equal(logins.login_rule_backtest(spark, empty_data), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != "login_rule_backtest"]
)
def test_returns_no_rows_for_empty_feeds(spark, empty_data, name):
    assert_rows_equal(QUERIES[name](spark, empty_data), [])
