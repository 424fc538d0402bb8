"""Correlate login alerts with each other, with purchases and with web traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_seconds,
)

from tidewatch.functions.nulls import all_not_null
from tidewatch.functions.times import (
    HOUR,
    MINUTE,
    time_bucket_start,
    seconds_between,
    to_utc_date,
)
from tidewatch.operators.graphs import connected_components
from tidewatch.operators.joins import join_lookup, proximity_semi_join
from tidewatch.operators.ranking import rank_all
from tidewatch.operators.windows import compute_trailing_counts
from tidewatch.plans.logins.detectors import (
    FAILURE_WINDOW_SECONDS,
    filter_valid_attempts,
    detect_failure_bursts,
    detect_failure_pairs,
    is_failure,
)
from tidewatch.plans.shop.events import BUY, has_behavior
from tidewatch.session import materialize
from tidewatch.streaming.slices import Rows, apply_by_time_slice


def summarize_daily_alerts(logins: DataFrame) -> DataFrame:
    """Count bursts, pairs and failures per alerted account and UTC day, ranked by alert count within each day."""

    def tag_events(df: DataFrame, kind: str, ts: Column) -> DataFrame:
        return df.select(
            to_utc_date(ts).alias("alert_day"), "user_id", lit(kind).alias("kind")
        )

    logins = materialize(filter_valid_attempts(logins), "attempts")
    first_failure_ts = timestamp_seconds("first_time")
    daily_counts = (
        tag_events(detect_failure_bursts(logins), "bursts", first_failure_ts)
        .union(tag_events(detect_failure_pairs(logins), "pairs", first_failure_ts))
        .union(tag_events(logins.where(is_failure()), "failures", col("ts")))
        .groupBy("alert_day", "user_id")
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("bursts", "pairs", "failures")
            )
        )
        .withColumn("alerts", col("bursts") + col("pairs"))
        .where(col("alerts") > 0)
    )
    return rank_all(
        materialize(daily_counts, "alerted"), ["alert_day"], "user_id", "alerts"
    ).drop("alerts")


def buys_after_alerts(logins: DataFrame, clicks: DataFrame, within: int = HOUR) -> Rows:
    """Return purchases made at most ``within`` seconds after a pair of failed logins on the same account.

    The inputs must be both batch or both streaming. In streaming mode, a purchase is emitted once both
    streams have advanced past its event time.
    """
    is_buy = col("is_buy")

    def match_buys_to_alerts(events: DataFrame) -> DataFrame:
        buys = events.where(is_buy).withColumns(
            {"bought_at": col("ts"), "ts": time_bucket_start("ts", 1)}
        )
        alerts = detect_failure_pairs(events.where(~is_buy)).select(
            "user_id", timestamp_seconds("second_time"), lit(False)
        )
        buys_and_alerts = buys.select("user_id", "ts", is_buy).union(alerts)
        alert_counts = compute_trailing_counts(
            buys_and_alerts, ["user_id"], within + 1, counted=~is_buy
        ).where(col("recent") > 0)
        return join_lookup(buys, alert_counts, ["user_id", "ts"]).select(
            col("seq").alias("buy_seq"),
            "user_id",
            "item_id",
            "bought_at",
            col("recent").alias("alerts"),
            seconds_between("latest", "ts").alias("seconds_since_alert"),
        )

    purchases = clicks.where(has_behavior(BUY) & all_not_null("user_id", "ts")).select(
        "user_id", "ts", "seq", "item_id"
    )
    combined_events = (
        filter_valid_attempts(logins)
        .withColumn("is_buy", lit(False))
        .unionByName(
            purchases.withColumn("is_buy", lit(True)), allowMissingColumns=True
        )
    )
    return apply_by_time_slice(
        combined_events,
        match_buys_to_alerts,
        "bought_at",
        within + FAILURE_WINDOW_SECONDS,
        merge_copies=True,
    )


def summarize_alerted_ip_traffic(
    logins: DataFrame, requests: DataFrame, tolerance_seconds: int = 10 * MINUTE
) -> DataFrame:
    """For each IP that started a failure burst, summarize its requests within ``tolerance_seconds`` of its alerts."""
    alerts = detect_failure_bursts(logins).select(
        col("first_ip").alias("ip"), timestamp_seconds("first_time").alias("ts")
    )
    alerts = materialize(alerts.where(all_not_null("ip")), "alerts")
    traffic = (
        proximity_semi_join(
            requests.select("ip", "ts", "url"), alerts, ["ip"], tolerance_seconds
        )
        .groupBy("ip")
        .agg(count("*").alias("requests"), count_distinct("url").alias("urls"))
    )
    return (
        alerts.groupBy("ip")
        .agg(count("*").alias("alerts"))
        .join(traffic, "ip", "left")
        .fillna(0)
    )


def find_attack_rings(logins: DataFrame, min_failures: int = 2) -> DataFrame:
    """Group accounts into connected components, linked by shared IPs with repeated login failures on them."""
    user_ip_pairs = (
        logins.where(is_failure() & all_not_null("user_id") & (col("ip") != ""))
        .groupBy("user_id", "ip")
        .agg(count("*").alias("failures"))
        .where(col("failures") >= min_failures)
    )
    user_ip_pairs = materialize(user_ip_pairs.drop("failures"), "links")

    # Represent each IP by its minimum user_id so that the graph contains only account nodes.
    ip_nodes = user_ip_pairs.groupBy("ip").agg(F.min("user_id").alias("node"))
    edges = join_lookup(user_ip_pairs, ip_nodes, ["ip"]).select(
        col("user_id").alias("src"), col("node").alias("dst")
    )
    components = connected_components(edges)
    component_sizes = (
        components.join(
            ip_nodes.groupBy("node").agg(count("*").alias("ips")), "node", "left"
        )
        .groupBy("component")
        .agg(count("*").alias("ring_users"), F.sum("ips").alias("ring_ips"))
    )
    return join_lookup(components, component_sizes, ["component"]).select(
        col("node").alias("user_id"),
        col("component").alias("ring_id"),
        "ring_users",
        "ring_ips",
    )
