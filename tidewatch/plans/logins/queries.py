"""Login queries that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.logins import backtest, detectors, incidents, jobs, models
from tidewatch.sources.feeds import ACCESS_LOG, ACCOUNT_REVIEWS, CLICKSTREAM, LOGINS
from tidewatch.streaming.replay import Recording, replay, replay_job


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each burst of failed logins before a two-second deadline, with its failure count."""
    return detectors.detect_failure_bursts(LOGINS.read(spark, data_dir))


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of consecutive failed logins on the same account within two seconds."""
    return detectors.detect_failure_pairs(LOGINS.read(spark, data_dir))


def login_fail_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of rapid consecutive failures, with the event type that ended it."""
    return detectors.detect_failure_streaks(LOGINS.read(spark, data_dir))


def password_spray_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs with failed logins on ten or more accounts within ten minutes."""
    return detectors.detect_password_sprays(LOGINS.read(spark, data_dir))


def login_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's alerted accounts by their combined number of burst and pair alerts."""
    return incidents.summarize_daily_alerts(LOGINS.read(spark, data_dir))


def login_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest sixteen burst rule variants against reviewed accounts, reporting alert counts, precision and recall."""
    return backtest.backtest_burst_rules(
        LOGINS.read(spark, data_dir), ACCOUNT_REVIEWS.read(spark, data_dir)
    )


def alerted_ip_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each alerted IP's requests within ten minutes of its alerts."""
    return incidents.summarize_alerted_ip_traffic(
        LOGINS.read(spark, data_dir), ACCESS_LOG.read(spark, data_dir)
    )


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into attack rings by shared IPs with repeated login failures on them."""
    return incidents.find_attack_rings(LOGINS.read(spark, data_dir))


def login_fail_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login stream through the failure burst job and return its alerts."""
    return replay_job(spark, jobs.alert_on_fail_bursts, Recording.of(LOGINS, data_dir))


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login stream through the failure pair job and return its alerts."""
    return replay_job(spark, jobs.alert_on_fail_pairs, Recording.of(LOGINS, data_dir))


def stream_login_bursts_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream burst alerts, grouping each late failure with the failures pending when it arrives."""
    return replay_job(
        spark, jobs.alert_on_bursts_as_they_arrive, Recording.of(LOGINS, data_dir)
    )


def stream_ip_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for five or more failures from one IP before a one-minute deadline."""
    return replay(spark, data_dir, detectors.address_fail_bursts, LOGINS)


def stream_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for three consecutive failures followed by a success, all within a minute."""
    return replay(spark, data_dir, detectors.success_after_failures, LOGINS)


def stream_buys_after_login_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchases made within an hour after a failed-login alert on the same account."""
    return replay(spark, data_dir, incidents.buys_after_alerts, LOGINS, CLICKSTREAM)


def account_abuse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each account is to be under attack, using the security team's reviews as labels."""
    return models.score_account_abuse(
        LOGINS.read(spark, data_dir), ACCOUNT_REVIEWS.read(spark, data_dir)
    )


def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each IP from its requests and logins."""
    return models.score_ip_anomalies(
        ACCESS_LOG.read(spark, data_dir), LOGINS.read(spark, data_dir)
    )
