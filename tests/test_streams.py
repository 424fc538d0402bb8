"""Streaming jobs emit results on time and match the batch results across input splits, stops and restarts."""

from __future__ import annotations

import threading
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests import brute_force
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    assert_rows_equal,
    deliver,
    run_sql,
    split,
    unreadable,
    write_feeds,
)
from tidewatch.functions.times import HOUR
from tidewatch.plans.logins import detectors, incidents
from tidewatch.plans.logins import jobs as login_jobs
from tidewatch.plans.logins import sql as login_sql
from tidewatch.plans.orders import jobs as order_jobs
from tidewatch.plans.orders import sql as order_sql
from tidewatch.plans.shop import jobs as shop_jobs
from tidewatch.plans.shop import categories, rankings, shoppers
from tidewatch.plans.shop import sql as shop_sql
from tidewatch.plans.web import jobs as web_jobs
from tidewatch.plans.web import sql as web_sql
from tidewatch.plans.web import traffic
from tidewatch.session import temporary_settings
from tidewatch.sinks.tables import Table
from tidewatch.sources.feeds import ACCESS_LOG, CLICKSTREAM, LOGINS, ORDER_EVENTS
from tidewatch.streaming.job import STREAM_DEFAULTS, StreamJob, StreamSettings, Until

FEEDS = generate_edge_case_feeds(seed=2)

# Upper bound on how late a row in the edge-case feeds arrives.
LATENESS = 3 * HOUR


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that reuses the same source, output and checkpoint paths on every call."""

    def run_job(job, until=Until.CAUGHT_UP, **settings):
        settings = StreamSettings(str(tmp_path / "checkpoint"), until=until, **settings)
        return job(spark, str(tmp_path / "source"), str(tmp_path / "output"), settings)

    return run_job


def make_job(transform, feed):
    def job(spark, source, output, settings):
        stream_job = StreamJob(spark, settings)
        events = stream_job.watermarked(stream_job.read_feed(feed, source))
        results = stream_job.append("results", transform(events), output)
        stream_job.run()
        return results

    job.__name__ = transform.__name__
    return job


category_metrics_job = make_job(categories.category_window_metrics, CLICKSTREAM)


@pytest.mark.parametrize(
    ("job", "feed", "sql", "lateness"),
    [
        pytest.param(job, *rest, id=job.__name__)
        for job, *rest in [
            (login_jobs.alert_on_fail_bursts, LOGINS, login_sql.BURST_ALERTS, LATENESS),
            (login_jobs.alert_on_fail_pairs, LOGINS, login_sql.PAIR_ALERTS, LATENESS),
            (
                order_jobs.route_orders,
                ORDER_EVENTS,
                order_sql.ROUTED_ORDERS,
                6 * LATENESS,
            ),
            (
                order_jobs.watch_timeout_rate,
                ORDER_EVENTS,
                order_sql.TIMEOUT_RATES,
                6 * LATENESS,
            ),
            (order_jobs.track_order_status, ORDER_EVENTS, order_sql.ORDER_STATUSES, 0),
            (
                order_jobs.announce_orders,
                ORDER_EVENTS,
                order_sql.ORDER_NOTIFICATIONS,
                0,
            ),
            (
                order_jobs.decide_orders_as_they_arrive,
                ORDER_EVENTS,
                order_sql.OUTCOMES_ON_ARRIVAL,
                0,
            ),
            (
                shop_jobs.rank_items_as_they_arrive,
                CLICKSTREAM,
                shop_sql.HOT_ITEMS_ON_ARRIVAL,
                0,
            ),
            (
                make_job(detectors.address_fail_bursts, LOGINS),
                LOGINS,
                login_sql.IP_FAIL_BURSTS,
                LATENESS,
            ),
            (
                make_job(detectors.success_after_failures, LOGINS),
                LOGINS,
                login_sql.SUCCESS_AFTER_FAILURES,
                LATENESS,
            ),
            (
                make_job(rankings.hot_items_by_viewers, CLICKSTREAM),
                CLICKSTREAM,
                shop_sql.HOT_ITEMS_BY_VIEWERS,
                LATENESS,
            ),
            (
                make_job(rankings.trending_items, CLICKSTREAM),
                CLICKSTREAM,
                shop_sql.TRENDING_ITEMS,
                LATENESS,
            ),
            (
                make_job(shoppers.abandoned_carts, CLICKSTREAM),
                CLICKSTREAM,
                shop_sql.ABANDONED_CARTS,
                LATENESS,
            ),
            (
                category_metrics_job,
                CLICKSTREAM,
                shop_sql.CATEGORY_WINDOW_METRICS,
                LATENESS,
            ),
            (
                make_job(traffic.visits, ACCESS_LOG),
                ACCESS_LOG,
                web_sql.VISITS,
                LATENESS,
            ),
            (
                make_job(traffic.url_spikes, ACCESS_LOG),
                ACCESS_LOG,
                web_sql.URL_SPIKES,
                LATENESS,
            ),
        ]
    ],
)
def test_job_restarted_for_every_file_matches_batch_sql(
    run, tmp_path, job, feed, sql, lateness
):
    rows = FEEDS[feed.name]
    for chunk, until in zip(
        split(rows, 3), [Until.CAUGHT_UP, Until.CAUGHT_UP, Until.END_OF_INPUT]
    ):
        deliver(tmp_path / "source", feed, chunk)
        results = run(job, until, lateness=lateness)
    assert_rows_equal(
        results.read(),
        run_sql(write_feeds(tmp_path / "whole", **{feed.name: rows}), sql),
    )


@pytest.mark.parametrize("release_every", [None, 35, 2 * HOUR])
def test_rate_limited_ranking_matches_batch_sql_for_any_release_interval(
    run, tmp_path, release_every
):
    for chunk in split(FEEDS["access_log"], 3):
        deliver(tmp_path / "source", ACCESS_LOG, chunk)
    settings = {
        "lateness": LATENESS,
        "bytes_per_batch": 1,
        "release_every": release_every,
    }
    ranking = run(
        make_job(traffic.hot_urls, ACCESS_LOG), Until.END_OF_INPUT, **settings
    )
    assert ranking.latest_version() > 2
    assert_rows_equal(
        ranking.read(),
        run_sql(write_feeds(tmp_path / "whole", **FEEDS), web_sql.HOT_URLS),
    )


@pytest.mark.parametrize("release_every", [None, 47])
def test_rate_limited_visitor_estimates_match_exact_counts(
    run, tmp_path, release_every
):
    for chunk in split(FEEDS["access_log"], 3):
        deliver(tmp_path / "source", ACCESS_LOG, chunk)
    settings = {
        "lateness": LATENESS,
        "bytes_per_batch": 1,
        "release_every": release_every,
    }
    estimates = run(
        make_job(traffic.window_visitors, ACCESS_LOG), Until.END_OF_INPUT, **settings
    )
    exact_counts = run_sql(
        write_feeds(tmp_path / "whole", **FEEDS), web_sql.EXACT_WINDOW_VISITORS
    )
    # The sketch is exact for this few distinct IP addresses.
    assert_rows_equal(
        estimates.read().withColumnRenamed("est_visitors", "visitors"), exact_counts
    )


@pytest.mark.parametrize(("files", "release_every"), [(1, HOUR), (3, None)])
def test_arrival_order_bursts_match_brute_force(run, tmp_path, files, release_every):
    for chunk in split(FEEDS["logins"], files):
        deliver(tmp_path / "source", LOGINS, chunk)
        run(login_jobs.alert_on_bursts_as_they_arrive, release_every=release_every)
    alerts = run(
        login_jobs.alert_on_bursts_as_they_arrive,
        Until.END_OF_INPUT,
        release_every=release_every,
    )
    assert_rows_equal(
        alerts.read(), brute_force.detect_bursts_in_arrival_order(FEEDS["logins"])
    )


@pytest.mark.parametrize(
    "order",
    [(LOGINS, CLICKSTREAM), (CLICKSTREAM, LOGINS)],
    ids=["logins-ahead", "shop-ahead"],
)
def test_two_stream_job_matches_batch_sql_when_one_stream_lags(spark, tmp_path, order):
    def flag_purchases(until):
        job = StreamJob(
            spark, StreamSettings(str(tmp_path / "checkpoint"), LATENESS, until)
        )
        streams = (
            job.watermarked(job.read_feed(feed, str(tmp_path / feed.name)))
            for feed in (LOGINS, CLICKSTREAM)
        )
        flagged = job.append(
            "flagged", incidents.buys_after_alerts(*streams), str(tmp_path / "output")
        )
        job.run()
        return flagged.read()

    leading_feed, lagging_feed = order
    first_half, second_half = split(FEEDS[lagging_feed.name], 2)
    deliver(tmp_path / leading_feed.name, leading_feed, FEEDS[leading_feed.name])
    deliver(tmp_path / lagging_feed.name, lagging_feed, first_half)
    assert flag_purchases(Until.CAUGHT_UP).count()
    deliver(tmp_path / lagging_feed.name, lagging_feed, second_half)
    expected = run_sql(
        write_feeds(tmp_path / "whole", **FEEDS), login_sql.BUYS_AFTER_ALERTS
    )
    assert_rows_equal(flag_purchases(Until.END_OF_INPUT), expected)


def test_burst_spans_restart_and_alerts_when_watermark_passes_deadline(run, tmp_path):
    for seq, (user_id, event_type, event_time, expected) in enumerate(
        [
            (1, "fail", 100, []),
            (2, "success", 102, []),
            (1, "fail", 102, []),
            (2, "success", 103, [(1, 100)]),
        ]
    ):
        deliver(
            tmp_path / "source", LOGINS, [(seq, user_id, None, event_type, event_time)]
        )
        assert_rows_equal(
            run(login_jobs.alert_on_fail_bursts).read().select("user_id", "event_time"),
            expected,
        )


def test_paid_order_is_emitted_early_and_idle_order_times_out(run, tmp_path):
    deliver(
        tmp_path / "source",
        ORDER_EVENTS,
        [(order_id, order_id, "create", 0) for order_id in (1, 2, 3)],
    )
    assert_rows_equal(run(order_jobs.route_orders).read(), [])
    deliver(
        tmp_path / "source", ORDER_EVENTS, [(4, 3, "pay", 10), (5, 9, "modify", 130)]
    )
    assert_rows_equal(run(order_jobs.route_orders).read(), [(3, 3, "success", 0, 900)])
    deliver(
        tmp_path / "source",
        ORDER_EVENTS,
        [(6, 2, "pay", 899), (7, 3, "pay", 899), (8, 9, "modify", 1020)],
    )
    outputs = run(order_jobs.route_orders)
    assert_rows_equal(
        outputs.paid.read(), [(2, 2, "success", 0, 900), (3, 3, "success", 0, 900)]
    )
    assert_rows_equal(outputs.timed_out.read(), [(1, 1, "timeout", 0, 900)])


def test_order_with_payment_beyond_allowed_lateness_gets_one_outcome(run, tmp_path):
    deliver(
        tmp_path / "source", ORDER_EVENTS, [(1, 1, "create", 0), (2, 9, "modify", 500)]
    )
    run(order_jobs.route_orders)
    deliver(tmp_path / "source", ORDER_EVENTS, [(3, 1, "pay", 10)])
    assert_rows_equal(
        run(order_jobs.route_orders, Until.END_OF_INPUT).read(),
        [(1, 1, "timeout", 0, 900)],
    )


def test_notifications_are_emitted_with_triggering_event_and_match_brute_force(
    run, tmp_path
):
    expected = brute_force.compute_order_status_changes(FEEDS["order_events"])
    assert any(is_correction for *_, is_correction in expected)
    for chunk in split(FEEDS["order_events"], 5):
        deliver(tmp_path / "source", ORDER_EVENTS, chunk)
        expected_so_far = [
            row for row in expected if row[3] is not None and row[3] <= chunk[-1][0]
        ]
        assert_rows_equal(run(order_jobs.announce_orders).read(), expected_so_far)
    for _ in range(2):
        assert_rows_equal(
            run(order_jobs.announce_orders, Until.END_OF_INPUT).read(), expected
        )


def test_events_arriving_days_late_still_resolve_orders(run, tmp_path):
    events = [
        (1, "create", 3590),
        (2, "pay", 7205),
        (3, "modify", 100 * HOUR),
        (1, "pay", 3610),
        (2, "create", 7190),
    ]
    for seq, event in enumerate(events):
        deliver(tmp_path / "source", ORDER_EVENTS, [(seq, *event)])
    actual = run(order_jobs.announce_orders, bytes_per_batch=1).read()
    assert_rows_equal(
        actual,
        [
            (0, 1, "timeout", 1, False),
            (0, 1, "success", 3, True),
            (4, 2, "success", 4, False),
        ],
    )


@pytest.mark.parametrize(
    "job", [order_jobs.decide_orders_as_they_arrive, order_jobs.announce_orders]
)
def test_out_of_order_files_raise_instead_of_dropping_rows(run, tmp_path, job):
    deliver(
        tmp_path / "source", ORDER_EVENTS, [(3, 2, "create", 5000), (4, 2, "pay", 5010)]
    )
    deliver(tmp_path / "source", ORDER_EVENTS, [(1, 1, "create", 0), (2, 1, "pay", 10)])
    with pytest.raises(StreamingQueryException, match="seq 1 came after seq 4"):
        run(job, Until.END_OF_INPUT, bytes_per_batch=1)


def test_state_store_holds_one_row_per_url_and_pane(spark, run, tmp_path):
    requests = [
        ("10.0.0.1", "-", HOUR + second, "GET", url)
        for second in range(50)
        for url in ("/a", "/b", "/b")
    ]
    deliver(tmp_path / "source", ACCESS_LOG, requests)
    assert_rows_equal(
        run(make_job(traffic.hot_urls, ACCESS_LOG), lateness=60).read(), []
    )
    with temporary_settings(spark, STREAM_DEFAULTS):
        assert (
            spark.read.format("statestore")
            .load(f"{tmp_path}/checkpoint/queries/results")
            .count()
            == 2 * 10
        )


def test_released_rows_are_not_reread_after_their_windows_close(run, tmp_path):
    job = make_job(traffic.hot_urls, ACCESS_LOG)
    deliver(
        tmp_path / "source",
        ACCESS_LOG,
        [("10.0.0.1", "-", second, "GET", "/") for second in (0, HOUR)],
    )
    run(job)
    first_release_files = list((tmp_path / "checkpoint/tables").rglob("*.parquet"))
    deliver(tmp_path / "source", ACCESS_LOG, [("10.0.0.1", "-", 2 * HOUR, "GET", "/")])
    run(job)
    with unreadable(first_release_files):
        assert run(job, Until.END_OF_INPUT).read().count() == 3 * 120


def test_order_status_updates_on_event_time_progress_and_late_events(run, tmp_path):
    steps = [
        ([(1, "pay", 500), (1, "pay", 5000)], "no_create"),
        ([(1, "create", 0)], "success"),
        ([(1, "create", 5001)], "open"),
        ([(2, "modify", 5901), (None, "pay", 5002)], "timeout"),
        ([(1, "pay", 5900)], "success"),
    ]
    for step, (events, status) in enumerate(steps):
        deliver(
            tmp_path / "source",
            ORDER_EVENTS,
            [(10 * step + n, *event) for n, event in enumerate(events)],
        )
        assert_rows_equal(
            run(order_jobs.track_order_status)
            .read()
            .where("order_id = 1")
            .select("status"),
            [(status,)],
        )


def test_late_view_is_counted_only_in_open_windows(spark, tmp_path):
    settings = StreamSettings(str(tmp_path / "checkpoint"), until=Until.CAUGHT_UP)

    def ingest_and_count(lines, settings):
        deliver(tmp_path / "source", None, lines)
        reports = shop_jobs.report_hot_items(
            spark, f"{tmp_path}/source", f"{tmp_path}/out", settings, text=True
        )
        return reports.read().selectExpr(
            "window_end", "int(regexp_extract(report, '游览量=([0-9]+)'))"
        )

    assert_rows_equal(
        ingest_and_count(["1,7,1,pv,10", "not a message", "1,7,1,buy,600"], settings),
        [(300, 1), (600, 1)],
    )
    final_counts = ingest_and_count(
        ["2,7,1,pv,20"], replace(settings, until=Until.END_OF_INPUT)
    )
    assert_rows_equal(
        final_counts, [(300, 1), (600, 1), *((end, 2) for end in range(900, 3601, 300))]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).select("line"),
        [("not a message",)],
    )


def test_url_reports_are_emitted_as_windows_close(run, tmp_path):
    lines = [f"10.0.0.1 - - 1/1/1970:0:0:{second} +0000 GET /" for second in (1, 12)]
    deliver(tmp_path / "source", None, lines)
    assert_rows_equal(
        run(web_jobs.report_hot_urls).read().select("window_end"), [(5,), (10,)]
    )
    reports = run(web_jobs.report_hot_urls, Until.END_OF_INPUT).read()
    assert_rows_equal(
        reports.select("window_end"), [(end,) for end in range(5, 611, 5)]
    )


def test_output_is_exactly_once_after_crash_between_two_sinks(
    run, tmp_path, monkeypatch
):
    original_write = Table.write

    def fail_timed_out_write(table, df, load, **options):
        if table.location.path.endswith("timed_out"):
            raise OSError("simulated outage")
        original_write(table, df, load, **options)

    deliver(tmp_path / "source", ORDER_EVENTS, FEEDS["order_events"])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(Table, "write", fail_timed_out_write)
        run(order_jobs.route_orders, Until.END_OF_INPUT)
    expected = run_sql(
        write_feeds(tmp_path / "whole", **FEEDS), order_sql.ROUTED_ORDERS
    )
    for _ in range(2):
        assert_rows_equal(
            run(order_jobs.route_orders, Until.END_OF_INPUT).read(), expected
        )


def test_restart_closes_windows_after_stop_before_final_micro_batch(
    spark, run, tmp_path
):
    deliver(
        tmp_path / "source", LOGINS, [(1, 1, "a", "fail", 10), (2, 1, "b", "fail", 11)]
    )
    # Skip the final no-data micro-batch to simulate a stop after all input is read but before the windows close.
    with temporary_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        assert_rows_equal(
            run(login_jobs.alert_on_fail_pairs, Until.END_OF_INPUT).read(), []
        )
    assert_rows_equal(
        run(login_jobs.alert_on_fail_pairs, Until.END_OF_INPUT).read(),
        [(1, "a", "b", "fail")],
    )


def test_early_stop_does_not_mark_input_complete(spark, run, tmp_path, monkeypatch):
    for user_id in range(4):
        deliver(
            tmp_path / "source",
            LOGINS,
            [(2 * user_id + n, user_id, None, "fail", 100 * user_id) for n in range(2)],
        )
    original_start = DataStreamWriter.start

    def start_and_stop(writer):
        monkeypatch.undo()
        query = original_start(writer)
        query.stop()
        return query

    monkeypatch.setattr(DataStreamWriter, "start", start_and_stop)
    with pytest.raises(RuntimeError, match="stopped before"):
        run(login_jobs.alert_on_fail_pairs, Until.END_OF_INPUT, bytes_per_batch=1)
    alerts = run(login_jobs.alert_on_fail_pairs, Until.END_OF_INPUT, bytes_per_batch=1)
    assert_rows_equal(
        alerts.read().select("user_id"), [(user_id,) for user_id in range(4)]
    )


def test_released_rows_are_recomputed_after_cache_eviction(
    spark, run, tmp_path, monkeypatch
):
    original_write = Table.write

    def clear_cache_and_write(table, df, load, **options):
        spark.catalog.clearCache()
        original_write(table, df, load, **options)

    monkeypatch.setattr(Table, "write", clear_cache_and_write)
    for chunk in split(FEEDS["logins"], 2):
        deliver(tmp_path / "source", LOGINS, chunk)
    alerts = run(
        login_jobs.alert_on_fail_pairs,
        Until.END_OF_INPUT,
        lateness=LATENESS,
        bytes_per_batch=1,
    )
    assert_rows_equal(
        alerts.read(),
        run_sql(write_feeds(tmp_path / "whole", **FEEDS), login_sql.PAIR_ALERTS),
    )


def test_checkpoint_rejects_settings_that_would_lose_results(spark, run, tmp_path):
    deliver(tmp_path / "source", LOGINS, [])
    original_conf = spark.conf.getAll
    run(login_jobs.alert_on_fail_pairs, Until.END_OF_INPUT)
    assert spark.conf.getAll == original_conf
    with pytest.raises(ValueError, match="declared complete"):
        run(login_jobs.alert_on_fail_pairs, Until.CAUGHT_UP)
    with pytest.raises(ValueError, match="release step"):
        run(login_jobs.alert_on_fail_pairs, Until.END_OF_INPUT, release_every=60)


def test_running_job_picks_up_new_files_until_stopped(spark, run, tmp_path):
    deliver(tmp_path / "source", LOGINS, [(1, 1, "a", "fail", 10)])
    job_thread = threading.Thread(
        target=lambda: run(
            login_jobs.alert_on_fail_pairs, Until.STOPPED, trigger_seconds=1
        )
    )
    job_thread.start()
    alerts = Table(spark, str(tmp_path / "output"), "first_ip string, second_ip string")
    deliver(
        tmp_path / "source",
        LOGINS,
        [(2, 1, "b", "fail", 11), (3, 2, "c", "success", 12)],
    )
    deadline = time.monotonic() + 120
    while not alerts.latest_version() and time.monotonic() < deadline:
        time.sleep(0.2)
    assert job_thread.is_alive()
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()
    job_thread.join(60)
    assert not job_thread.is_alive()
    assert_rows_equal(alerts.read(), [("a", "b")])
