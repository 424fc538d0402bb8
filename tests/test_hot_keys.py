"""Tests that splitting hot keys into segments reduces skew without changing results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    last,
    lit,
    row_number,
    sha1,
    size,
    timestamp_seconds,
    when,
)

from tests.support import assert_rows_equal, create_df
from tidewatch.operators.itemsets import find_frequent_itemsets
from tidewatch.operators.joins import join_lookup
from tidewatch.operators.ranking import rank_all
from tidewatch.operators.sequences import match_asof_backward
from tidewatch.operators.timeline import (
    IS_OWN_ROW_COL,
    SEGMENT_COL,
    SEGMENT_ROWS_CONF_KEY,
    Timeline,
    running_max,
    with_lookback_rows,
)
from tidewatch.session import temporary_settings

TIMELINE = Timeline(("key",))
parametrize_directions = pytest.mark.parametrize(
    "timeline", [TIMELINE, TIMELINE.reversed()], ids=["forward", "backward"]
)


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(99)]),
            rng.randrange(30),
            seq,
            rng.randrange(50),
        )
        for seq in range(600)
    ]
    return create_df(spark, "key bigint, ts timestamp, seq bigint, value int", rows)


@parametrize_directions
@pytest.mark.parametrize("depth", [1, 4])
def test_lag_crosses_segment_boundaries(events, tiny_pieces, timeline, depth):
    segmented_df = with_lookback_rows(events, timeline, lit(True), depth)
    assert segmented_df.agg(F.max(SEGMENT_COL)).first()[0] > 50
    lagged_df = segmented_df.withColumn(
        "before", lag("seq", depth).over(timeline.window(SEGMENT_COL))
    ).where(IS_OWN_ROW_COL)
    assert_rows_equal(
        lagged_df.select("seq", "before"),
        events.select("seq", lag("seq", depth).over(timeline.window())),
    )


@parametrize_directions
def test_asof_match_crosses_segments_with_no_matching_rows(
    events, tiny_pieces, timeline
):
    targets = {"rare": col("value") == 0, "common": col("value") < 25}
    preceding_window = timeline.window().rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = (
        last(when(condition, col("seq")), True).over(preceding_window)
        for condition in targets.values()
    )
    matched_df = match_asof_backward(events, timeline, lit(True), targets)
    actual_df = matched_df.select(
        "seq", *(col(f"{name}.seq").alias(name) for name in targets)
    )
    assert_rows_equal(actual_df, events.select("seq", *expected_cols))


def test_running_max_matches_unpartitioned_window(events, tiny_pieces):
    expected_df = events.withColumn(
        "newest", F.max("value").over(Window.orderBy("seq"))
    )
    assert_rows_equal(
        running_max(events, Timeline((), ("seq",)), col("value"), "newest"), expected_df
    )


def test_rank_all_matches_row_number(events, tiny_pieces):
    expected_df = events.withColumn(
        "rnk",
        row_number().over(Window.partitionBy("key").orderBy(desc("value"), "seq")),
    )
    assert_rows_equal(rank_all(events, ["key"], "seq", "value"), expected_df)


def test_splits_hot_key_with_identical_timestamps(spark):
    key = when(col("id") < 100_000, -1).otherwise(col("id"))
    skewed_df = (
        spark.range(300_000)
        .select(key, timestamp_seconds(key + 1), "id")
        .toDF("key", "ts", "seq")
    )
    with temporary_settings(spark, {SEGMENT_ROWS_CONF_KEY: "1000"}):
        segment_sizes_df = (
            with_lookback_rows(skewed_df, TIMELINE, lit(True))
            .groupBy("key", SEGMENT_COL)
            .count()
        )
    max_segment_rows, total_rows = segment_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_segment_rows < 10_000
    assert 300_000 < total_rows < 300_200


def test_lookup_join_uses_aqe_skew_optimisation(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = spark.range(90_000, numPartitions=8).select(
        key.alias("key"), sha1(col("id").cast("string"))
    )
    with temporary_settings(spark, settings):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_handles_basket_with_thousands_of_frequent_items(spark):
    basket_items = [(-1, item) for item in range(3000)] + [
        (item // 3, item) for item in range(3000)
    ]
    itemsets_df = find_frequent_itemsets(
        create_df(spark, "basket int, item int", basket_items), min_baskets=2
    )
    assert_rows_equal(
        itemsets_df.groupBy(size("items"), "baskets").count(),
        [(1, 2, 3000), (2, 2, 3000), (3, 2, 1000)],
    )
