"""Tests that the models are accurate on held-out data and free of data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, max_by, unix_seconds

from tests.brute_force import compute_roc_auc
from tests.support import (
    assert_rows_equal,
    finished_stages,
    create_df,
    collect_tuples,
    run_sql,
)
from tidewatch.functions.times import DAY, HOUR
from tidewatch.operators.timeline import SEGMENT_ROWS_CONF_KEY
from tidewatch.plans.logins.models import score_account_abuse, score_ip_anomalies
from tidewatch.plans.logins.queries import account_abuse_model, ip_anomaly_scores
from tidewatch.plans.shop import models, queries
from tidewatch.plans.shop.recommendations import recommend_items
from tidewatch.session import ROWS_PER_TASK_KEY, temporary_settings
from tidewatch.sources.feeds import ACCESS_LOG, ACCOUNT_REVIEWS, CLICKSTREAM, LOGINS

parametrize_cutoffs = pytest.mark.parametrize("days_back", [0, 2])


@pytest.fixture(scope="module")
def large(stored_data):
    return str(stored_data / "sf0.1")


@pytest.fixture(scope="module")
def small(stored_data):
    return str(stored_data / "sf0.01")


def test_abuse_model_ranks_held_out_accounts(spark, large):
    labels = dict(
        collect_tuples(run_sql(large, "FROM account_reviews WHERE abused IS NOT NULL"))
    )
    rows = collect_tuples(account_abuse_model(spark, large))
    assert all(0 <= score <= 1 for _, _, score in rows)
    auc = compute_roc_auc(
        (score, labels[user])
        for user, held_out, score in rows
        if held_out and user in labels
    )
    print(f"area under ROC: {auc:.3f}")
    assert auc >= 0.85


def test_abuse_model_ignores_held_out_labels(spark, small):
    logins = LOGINS.read(spark, small)
    reviews = ACCOUNT_REVIEWS.read(spark, small)
    flipped_reviews = reviews.withColumn(
        "abused", expr("if(user_id % 5 = 0, 1 - abused, abused)")
    )
    assert_rows_equal(
        score_account_abuse(logins, flipped_reviews),
        score_account_abuse(logins, reviews),
    )


def test_abuse_model_scores_accounts_from_logins_or_reviews(spark, awkward_data):
    rows = collect_tuples(account_abuse_model(spark, awkward_data))
    accounts = [-3, 0, 7, 10, 11, 12, *range(100, 114), 999, 2**63 - 1]
    assert sorted(row[:2] for row in rows) == [(user, user == 10) for user in accounts]
    assert all(0 <= score <= 1 for _, _, score in rows)


def test_propensity_ranks_next_day_buyers(spark, large):
    auc = compute_roc_auc(
        row[1:]
        for row in collect_tuples(queries.purchase_propensity_model(spark, large))
    )
    print(f"area under ROC: {auc:.3f}")
    assert auc >= 0.7


def test_propensity_scores_exactly_the_users_active_before_cutoff(spark):
    clicks = [
        (1, None, 0),
        (2, "buy", 99 * DAY),
        (1, "buy", 100 * DAY),
        (3, "buy", 100 * DAY),
    ]
    clicks += [(None, "pv", 5), (4, "pv", None)]
    rows = [
        (seq, user, None, None, behavior, ts)
        for seq, (user, behavior, ts) in enumerate(clicks)
    ]
    predictions = models.purchase_propensity(
        create_df(spark, CLICKSTREAM, rows), day=100
    )
    assert_rows_equal(
        predictions.select("user_id", col("score").between(0, 1), "bought"),
        [(1, True, True), (2, True, False)],
    )


@parametrize_cutoffs
def test_forecast_outperforms_mean_baseline(spark, large, days_back):
    clicks = CLICKSTREAM.read(spark, large)
    cutoff = (models.get_latest_epoch_day(clicks) - days_back) * DAY
    history_sql = f"SELECT category_id, epoch(ts) FROM clickstream WHERE behavior = 'pv' AND epoch(ts) < {cutoff}"
    categories, timestamps = zip(
        *collect_tuples(run_sql(large, history_sql).drop_null())
    )
    view_counts = Counter(categories)
    num_hours = cutoff // HOUR - min(timestamps) // HOUR
    rows = collect_tuples(models.category_views_forecast(clicks, cutoff // DAY))
    assert Counter(row[0] for row in rows) == dict.fromkeys(view_counts, 24)
    error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    baseline_error = sum(
        abs(view_counts[category] / num_hours - actual)
        for category, _, _, actual in rows
    )
    print(f"error against the flat forecast's: {error / baseline_error:.3f}")
    assert error <= 0.8 * baseline_error


def test_forecast_reproduces_daily_seasonality(spark):
    timestamps = [day * DAY + hour * HOUR for day in range(4) for hour in (9, 20, 20)][
        1:
    ]
    rows = [(seq, None, None, 1, "pv", ts) for seq, ts in enumerate(timestamps)] + [
        (99, 1, 1, None, "pv", 0)
    ]
    views_by_hour = Counter([9, 20, 20])
    expected = [
        (1, 3 * DAY + hour * HOUR, views_by_hour[hour], views_by_hour[hour])
        for hour in range(24)
    ]
    assert_rows_equal(
        models.category_views_forecast(create_df(spark, CLICKSTREAM, rows), day=3),
        expected,
    )


@parametrize_cutoffs
def test_recommendations_outperform_popularity_baseline(spark, large, days_back):
    clicks = CLICKSTREAM.read(spark, large)
    cutoff = (models.get_latest_epoch_day(clicks) - days_back) * DAY
    views_sql = f"SELECT user_id, item_id, epoch(ts) < {cutoff} FROM clickstream"
    views_sql += f" WHERE behavior = 'pv' AND epoch(ts) < {cutoff + DAY}"
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for user, item, is_train in collect_tuples(run_sql(large, views_sql).drop_null()):
        (train_items if is_train else test_items)[user].add(item)
    viewer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))

    rows = collect_tuples(recommend_items(clicks, cutoff // DAY))
    assert sorted(row[:2] for row in rows) == [
        (user, rank) for user in sorted(train_items) for rank in range(1, 11)
    ]
    assert len(
        {
            (user, item)
            for user, _, item in rows
            if item in viewer_counts and item not in train_items[user]
        }
    ) == len(rows)
    hits = sum(item in test_items[user] for user, _, item in rows)
    baseline = (
        (user, islice((item for item in popular_items if item not in seen), 10))
        for user, seen in train_items.items()
    )
    baseline_hits = sum(
        len(test_items[user].intersection(items)) for user, items in baseline
    )
    print(f"hits: {hits} against {baseline_hits}")
    assert hits > baseline_hits


def test_recommends_all_unseen_items_when_fewer_than_ten_remain(spark):
    views = (
        [(1, item) for item in range(2500)]
        + [(2, item) for item in range(2497)]
        + [(3, 0), (None, 9999), (4, None)]
    )
    clicks = create_df(
        spark,
        CLICKSTREAM,
        [(seq, user, item, 1, "pv", seq) for seq, (user, item) in enumerate(views)],
    )
    rows = collect_tuples(recommend_items(clicks, day=1))
    assert Counter(user for user, _, _ in rows) == {2: 3, 3: 10}
    assert {item for user, _, item in rows if user == 2} == {2497, 2498, 2499}


def test_recommendation_task_size_is_bounded_with_few_partitions_and_user_skew(spark):
    rng = random.Random(5)
    views = [(user, rng.randrange(1500)) for user in range(1, 200) for _ in range(15)]
    views += [(0, item) for item in range(1400)]
    clicks = create_df(
        spark,
        CLICKSTREAM,
        [(seq, user, item, 1, "pv", seq) for seq, (user, item) in enumerate(views)],
    )
    rows_per_task = 1_000
    settings = {ROWS_PER_TASK_KEY: str(rows_per_task), SEGMENT_ROWS_CONF_KEY: "50"}
    with temporary_settings(spark, settings), finished_stages(spark) as stages:
        rows = collect_tuples(recommend_items(clicks, day=1))

    status_store = spark.sparkContext._jsc.sc().statusStore()
    for stage in stages:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        for index in range(tasks.size()):
            assert (
                tasks.apply(index)
                .taskMetrics()
                .get()
                .shuffleReadMetrics()
                .recordsRead()
                <= 3 * rows_per_task
            )
    assert len(rows) == 2_000
    assert_rows_equal(recommend_items(clicks, day=1), rows)


@pytest.mark.parametrize(
    "predict",
    [models.purchase_propensity, models.category_views_forecast, recommend_items],
)
def test_target_day_does_not_leak_into_predictions(spark, small, predict):
    clicks = CLICKSTREAM.read(spark, small)
    day = models.get_latest_epoch_day(clicks)
    train_clicks = clicks.where(unix_seconds("ts") < day * DAY)
    assert_rows_equal(
        *(
            predict(df, day).drop("bought", "actual_views")
            for df in (clicks, train_clicks)
        )
    )


def test_segments_have_low_within_cluster_variance(spark, small):
    rows = np.array(collect_tuples(queries.shopper_segments(spark, small)))
    features = np.log1p(rows[:, 1:5])
    segments = rows[:, 5]
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_handles_fewer_users_than_clusters(spark):
    actions = [(1, None), (2, "PV"), (3, "pv"), (3, "buy"), (None, "pv")]
    clicks = create_df(
        spark,
        CLICKSTREAM,
        [
            (seq, user, None, None, behavior, None)
            for seq, (user, behavior) in enumerate(actions)
        ],
    )
    assert_rows_equal(
        models.segment_shoppers(clicks),
        [(1, 0, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0), (3, 1, 0, 0, 1, 1)],
    )


def test_anomaly_scores_rank_ips_labeled_harmful_first(spark, large):
    reviews = spark.read.parquet(f"{large}/ip_reviews.parquet").dropna()
    labels = reviews.groupBy("ip").agg(
        (max_by("verdict", "review_id") != "harmless").alias("harmful")
    )
    auc = compute_roc_auc(
        collect_tuples(
            ip_anomaly_scores(spark, large)
            .join(labels, "ip")
            .select("score", "harmful")
        )
    )
    print(f"area under ROC: {auc:.3f}")
    assert auc >= 0.8


def test_scraper_and_password_sprayer_get_highest_anomaly_scores(spark):
    # Synthetic traffic: normal IPs with varying activity levels, plus two malicious IPs.
    requests = [
        (f"home{n}", "-", 100 * k, "GET", f"/{k % 4}")
        for n in range(300)
        for k in range(2 + n % 9)
    ]
    requests += [("scraper", "-", k // 10, "GET", f"/item/{k}") for k in range(400)] + [
        (None, None, None, None, None)
    ]
    attempts = [
        (n, f"home{n}", "fail" if n % 7 == 0 else "success") for n in range(300)
    ]
    attempts += [(n, "sprayer", "fail") for n in range(60)]
    logins = create_df(
        spark, LOGINS, [(seq, *attempt, None) for seq, attempt in enumerate(attempts)]
    )
    scores = (
        score_ip_anomalies(create_df(spark, ACCESS_LOG, requests), logins)
        .orderBy(desc("score"))
        .collect()
    )
    assert len(scores) == 302
    reasons = {row.ip: row.reason for row in scores[:2]}
    assert reasons["scraper"] in {"peak_per_minute", "urls"}
    assert reasons["sprayer"] in {"failed_logins", "failed_accounts"}
    assert scores[1].score > 3 * scores[2].score
