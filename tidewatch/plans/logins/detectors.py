"""Detection rules for login attempts. Event types match exactly, and redelivered attempts are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)

from tidewatch.functions.nulls import all_not_null
from tidewatch.functions.times import MINUTE, add_seconds
from tidewatch.operators.bursts import detect_bursts
from tidewatch.operators.sequences import match_consecutive, match_asof_forward
from tidewatch.operators.timeline import Timeline
from tidewatch.operators.windows import SlidingWindows, compute_count_runs, each_window
from tidewatch.session import materialize
from tidewatch.streaming.slices import Rows

FAIL = "fail"
SUCCESS = "success"

# Too short for a human to retype a password.
FAILURE_WINDOW_SECONDS = 2

BY_ACCOUNT = Timeline(("user_id",))
BY_IP = Timeline(("ip",))
SPRAY_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=MINUTE)


def is_failure() -> Column:
    return col("event_type") == FAIL


def filter_valid_attempts(logins: DataFrame) -> DataFrame:
    """Return the login attempts with a non-null ``user_id`` and ``ts``."""
    return logins.where(all_not_null("user_id", "ts")).select(
        "user_id", "ts", "seq", "ip", "event_type"
    )


def detect_failure_bursts(
    logins: DataFrame,
    within: int = FAILURE_WINDOW_SECONDS,
    min_count: int = 2,
    happened: str = "ts",
) -> Rows:
    """Detect repeated failures per account before a deadline (batch or streaming). A success does not end a burst."""
    columns = dict.fromkeys(["user_id", "seq", "ip", "ts", happened])
    failures = logins.where(is_failure() & all_not_null("user_id", "ts")).select(
        *columns
    )
    return detect_bursts(
        failures, BY_ACCOUNT, within, min_count, happened=happened
    ).select(
        "user_id",
        unix_seconds("deadline").alias("deadline"),
        col("cnt").alias("failures"),
        col("first.seq").alias("first_seq"),
        col("first.ip").alias("first_ip"),
        unix_seconds(f"first.{happened}").alias("first_time"),
    )


def address_fail_bursts(
    logins: DataFrame, within: int = MINUTE, min_count: int = 5
) -> Rows:
    """Detect repeated failures per IP address before a deadline, across all accounts (batch or streaming)."""
    failures = logins.where(is_failure() & all_not_null("ip", "ts")).select(
        "ip", "ts", "seq", "user_id"
    )
    return detect_bursts(
        failures,
        BY_IP,
        within,
        min_count,
        measures={"accounts": count_distinct("user_id")},
    ).select(
        "ip",
        unix_seconds("deadline").alias("deadline"),
        col("cnt").alias("failures"),
        "accounts",
        col("first.seq").alias("first_seq"),
        unix_seconds("first.ts").alias("first_time"),
    )


def detect_failure_pairs(
    logins: DataFrame, within: int = FAILURE_WINDOW_SECONDS
) -> Rows:
    """Detect two consecutive failures on an account, less than ``within`` seconds apart (batch or streaming)."""
    return match_consecutive(
        filter_valid_attempts(logins),
        BY_ACCOUNT,
        {"first": is_failure(), "second": is_failure()},
        within,
    ).select(
        "user_id",
        col("first.seq").alias("first_seq"),
        col("second.seq").alias("second_seq"),
        col("first.ip").alias("first_ip"),
        col("second.ip").alias("second_ip"),
        unix_seconds("first.ts").alias("first_time"),
        unix_seconds("second.ts").alias("second_time"),
    )


def success_after_failures(
    logins: DataFrame, failures: int = 3, within: int = MINUTE
) -> Rows:
    """Detect likely brute-forced passwords: consecutive failures followed by a success (batch or streaming)."""
    pattern = {f"fail_{i}": is_failure() for i in range(failures)} | {
        "success": col("event_type") == SUCCESS
    }
    return match_consecutive(
        filter_valid_attempts(logins), BY_ACCOUNT, pattern, within
    ).select(
        col("success.seq").alias("success_seq"),
        "user_id",
        col("success.ip").alias("success_ip"),
        unix_seconds("success.ts").alias("success_time"),
        col("fail_0.seq").alias("first_fail_seq"),
        col("fail_0.ip").alias("first_fail_ip"),
    )


def detect_failure_streaks(
    logins: DataFrame, within: int = FAILURE_WINDOW_SECONDS
) -> DataFrame:
    """Merge overlapping :func:`detect_failure_pairs` into one incident per streak, with the event that ended it."""
    streak_continues = (col("next.event_type") == FAIL) & (
        col("next.ts") < add_seconds("ts", within)
    )
    failures = match_asof_forward(
        filter_valid_attempts(logins), BY_ACCOUNT, is_failure(), {"next": lit(True)}
    ).select(
        "user_id",
        "ts",
        "seq",
        "ip",
        col("next.event_type").alias("next_event_type"),
        coalesce(~streak_continues, lit(True)).alias("is_last"),
    )
    is_last = col("is_last")
    return (
        match_asof_forward(
            materialize(failures, "failures"), BY_ACCOUNT, lit(True), {"last": is_last}
        )
        .groupBy("user_id", when(is_last, col("seq")).otherwise(col("last.seq")))
        .agg(
            min_by("seq", struct(*BY_ACCOUNT.order)).alias("first_seq"),
            unix_seconds(F.min("ts")).alias("first_time"),
            unix_seconds(F.max("ts")).alias("last_time"),
            count("*").alias("failures"),
            count_distinct("ip").alias("addresses"),
            F.max(when(is_last, col("next_event_type"))).alias("next_event_type"),
        )
        .where(col("failures") > 1)
        .select(
            "first_seq",
            "user_id",
            "first_time",
            "last_time",
            "failures",
            "addresses",
            "next_event_type",
        )
    )


def detect_password_sprays(
    logins: DataFrame, windows: SlidingWindows = SPRAY_WINDOWS, min_accounts: int = 10
) -> Rows:
    """Detect IP addresses with failures on many distinct accounts in one window, which per-account rules miss."""
    failures = logins.where(is_failure() & all_not_null("user_id", "ip", "ts"))
    return (
        compute_count_runs(failures, ["ip"], windows, distinct="user_id")
        .where(col("distinct_cnt") >= min_accounts)
        .transform(each_window, windows)
        .select(
            "ip",
            "window_end",
            col("distinct_cnt").alias("accounts"),
            col("cnt").alias("failures"),
        )
    )
