"""Tests that recorded feeds replay in ordered micro-batches, with only the watermark delay their rows require."""

from __future__ import annotations

import json
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests import brute_force
from tests.awkward import generate_edge_case_feeds
from tests.support import FEEDS, assert_rows_equal, deliver, run_sql, split
from tests.test_queries import REFERENCE_SQL
from tidewatch.cli import QUERIES
from tidewatch.functions.times import MAX_EPOCH_SECONDS
from tidewatch.plans.web.sql import EXACT_WINDOW_VISITORS
from tidewatch.session import temporary_settings
from tidewatch.sources.feeds import LOGINS
from tidewatch.sources.lines import SHOP_LINE
from tidewatch.streaming.replay import BATCH_BYTES_KEY, MIN_BATCHES_KEY, Recording

STATEFUL_REPLAYS = [
    "hot_items_job",
    "login_fail_bursts_job",
    "login_fail_pairs_job",
    "order_timeout_job",
    "stream_abandoned_carts",
    "stream_approx_window_visitors",
    "stream_buys_after_login_alert",
    "stream_category_window_metrics",
    "stream_hot_items_late_rows",
    "stream_ip_fail_bursts",
    "stream_login_bursts_late_rows",
    "stream_order_outcomes_late_rows",
    "stream_order_timeout_rate",
    "stream_success_after_failures",
    "stream_url_spikes",
    "stream_visits",
]


@pytest.fixture(scope="module")
def shuffled_data(tmp_path_factory):
    """Randomly split each edge-case feed into three files and return the data directory."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    feeds = generate_edge_case_feeds()
    for feed in FEEDS:
        for file_rows in split(
            random.Random(0).sample(feeds[feed.name], len(feeds[feed.name])), 3
        ):
            deliver(Path(feed.path(data_dir)), feed, file_rows)
    return str(data_dir)


def read_watermarks(result_df) -> list[int]:
    """Return the watermark, in epoch seconds, of the micro-batch that wrote each replay output file."""
    watermarks = []
    for file in result_df.inputFiles():
        run_dir, _, relative_path = urlparse(file).path.partition("/output/")
        query_name, _, batch_id = (
            Path(relative_path).parent.name.removeprefix("load=").split("-")
        )
        offset_metadata = (
            Path(run_dir, "checkpoint/queries", query_name, "offsets", batch_id)
            .read_text()
            .splitlines()[1]
        )
        watermarks.append(json.loads(offset_metadata)["batchWatermarkMs"] // 1000)
    return watermarks


@pytest.mark.parametrize("name", STATEFUL_REPLAYS)
def test_shuffled_replay_drops_no_rows_and_emits_before_end_of_input(
    spark, shuffled_data, awkward_data, name
):
    with temporary_settings(spark, {MIN_BATCHES_KEY: "3"}):
        result_df = QUERIES[name](spark, shuffled_data)
    assert min(read_watermarks(result_df)) < MAX_EPOCH_SECONDS // 2
    if name == "stream_login_bursts_late_rows":
        assert_rows_equal(
            result_df,
            brute_force.detect_bursts_in_arrival_order(
                generate_edge_case_feeds()["logins"]
            ),
        )
    elif name == "stream_approx_window_visitors":
        assert_rows_equal(
            result_df.withColumnRenamed("est_visitors", "visitors"),
            run_sql(awkward_data, EXACT_WINDOW_VISITORS),
        )
    else:
        assert_rows_equal(
            result_df, run_sql(awkward_data, REFERENCE_SQL[QUERIES[name]])
        )


def test_lateness_uses_arrival_order_not_file_order(spark, tmp_path):
    rows = [
        (seq, 1, None, "fail", 1000 + 10 * seq - 60 * (seq % 2)) for seq in range(400)
    ]
    for file_rows in (rows[1::2], rows[::2]):
        deliver(tmp_path, LOGINS, file_rows)
    staged = Recording(str(tmp_path), LOGINS).stage(spark)
    assert len(staged.batches) == 2 and 30 < staged.lateness <= 51


def test_lines_without_seq_are_sorted_by_event_time_into_bounded_batches(
    spark, tmp_path
):
    deliver(
        tmp_path,
        None,
        [f"1,2,3,pv,{ts}" for ts in range(9999, 8999, -1)] + ["not a message"],
    )
    with temporary_settings(spark, {BATCH_BYTES_KEY: "3000"}):
        staged = Recording(str(tmp_path), layout=SHOP_LINE).stage(spark)
    assert (len(staged.batches), staged.lateness) == (
        5,
        1,
    ) and staged.bytes_per_batch <= 3000
    assert spark.read.text(staged.path).count() == 1001
