"""Backtesting of alert rules against the security team's review labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    zeroifnull,
)

from tidewatch.operators.bursts import detect_bursts
from tidewatch.plans.logins.detectors import (
    BY_ACCOUNT,
    filter_valid_attempts,
    is_failure,
)
from tidewatch.session import materialize

CANDIDATE_DEADLINES = (2, 10, 60, 600)
CANDIDATE_THRESHOLDS = (2, 3, 5, 10)


def backtest_burst_rules(
    logins: DataFrame,
    reviews: DataFrame,
    deadlines: Sequence[int] = CANDIDATE_DEADLINES,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute burst alert counts, precision and recall for each combination of deadline and failure threshold.

    An alerted account is a true positive (``caught``) if labeled abused and a false positive (``false_alarms``)
    if labeled not abused. An abused account without an alert is a false negative (``missed``), even if it had
    no login attempts. Every rule gets a row.
    """
    failure_counts = (
        filter_valid_attempts(logins).where(is_failure()).groupBy("user_id", "ts")
    )
    failure_counts = materialize(
        failure_counts.agg(F.min("seq").alias("seq"), count("*").alias("failures")),
        "failures",
    )

    def compute_burst_sizes(within: int) -> DataFrame:
        bursts = detect_bursts(
            failure_counts,
            BY_ACCOUNT,
            within,
            min_count=1,
            measures={"failures": F.sum("failures")},
        )
        return bursts.select(lit(within).alias("within_seconds"), "user_id", "failures")

    rule_cols = ["within_seconds", "min_failures"]
    abused = col("abused")
    exploded_thresholds = explode(lit(list(thresholds)))
    alerted_accounts = (
        reduce(DataFrame.union, map(compute_burst_sizes, deadlines))
        .withColumn("min_failures", exploded_thresholds)
        .where(col("failures") >= col("min_failures"))
        .groupBy(*rule_cols, "user_id")
        .agg(count("*").alias("alerts"))
        .join(reviews, "user_id", "left")
    )
    rules = logins.sparkSession.range(1).select(
        explode(lit(list(deadlines))).alias("within_seconds")
    )
    true_positives = count_if(abused == 1)
    total_abused = lit(reviews.where(abused == 1).count())
    return (
        alerted_accounts.unionByName(
            rules.withColumn("min_failures", exploded_thresholds),
            allowMissingColumns=True,
        )
        .groupBy(*rule_cols)
        .agg(
            zeroifnull(F.sum("alerts")).alias("alerts"),
            count("user_id").alias("accounts"),
            true_positives.alias("caught"),
            count_if(abused == 0).alias("false_alarms"),
            (total_abused - true_positives).alias("missed"),
            try_divide(true_positives, count_if(abused.isin(0, 1))).alias(
                "alert_precision"
            ),
            try_divide(true_positives, total_abused).alias("alert_recall"),
        )
    )
