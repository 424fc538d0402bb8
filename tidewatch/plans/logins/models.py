"""Machine learning models that complement the rule-based login detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, log1p, when

from tidewatch.functions.nulls import all_not_null
from tidewatch.functions.times import MINUTE, time_bucket_index
from tidewatch.functions.urls import extract_page_path
from tidewatch.operators.learning import fit_gaussian_profile, fit_logistic_regression
from tidewatch.plans.logins.detectors import SUCCESS, is_failure
from tidewatch.session import materialize

# Reviewed accounts whose user_id is a multiple of this value are held out for model evaluation.
HOLDOUT_MODULUS = 5


def score_account_abuse(logins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fit a logistic regression on reviewed accounts and return an abuse ``score`` for every account.

    Features use only the account's own login attempts. ``held_out`` marks reviews excluded from training.
    """
    features = _build_account_features(logins)
    feature_cols = [name for name in features.columns if name != "user_id"]
    labels = reviews.withColumn("held_out", col("user_id") % HOLDOUT_MODULUS == 0)
    joined = features.join(labels, "user_id", "full")
    accounts = materialize(
        joined.fillna(0, feature_cols).fillna(False, "held_out"), "accounts"
    )
    training_set = accounts.where(~col("held_out") & col("abused").isin(0, 1))
    score = fit_logistic_regression(
        training_set, [*map(log1p, feature_cols)], col("abused") == 1
    )
    return accounts.select("user_id", "held_out", score.alias("score"))


def score_ip_anomalies(requests: DataFrame, logins: DataFrame) -> DataFrame:
    """Score each IP by the distance of its request and login features from a fitted Gaussian profile.

    Returns ``ip``, ``score``, ``reason`` (the most anomalous feature) and all feature columns.
    """
    features = materialize(_build_ip_features(requests, logins), "addresses")
    feature_cols = [name for name in features.columns if name != "ip"]
    profile = fit_gaussian_profile(
        features, {name: log1p(name) for name in feature_cols}
    )
    score = profile.distance()
    reason = profile.most_unusual_feature()
    return features.select(
        "ip", score.alias("score"), reason.alias("reason"), *feature_cols
    )


def _build_account_features(logins: DataFrame) -> DataFrame:
    """Aggregate login features per account. The ``strangers`` columns cover IPs with no successful login to it."""
    failures = col("failures")
    is_unknown_ip = col("successes") == 0
    event_type = col("event_type")
    outcome_conditions = {
        "failures": is_failure(),
        "successes": event_type == SUCCESS,
        "locks": event_type == "locked",
    }
    totals = [F.sum(name).alias(name) for name in outcome_conditions]
    return (
        logins.where(all_not_null("user_id"))
        .groupBy("user_id", "ip", time_bucket_index("ts", 10 * MINUTE))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            )
        )
        .groupBy("user_id", "ip")
        .agg(
            *totals,
            F.max(failures).alias("peak_failures"),
            count_if(failures > 0).alias("failing_periods"),
        )
        .groupBy("user_id")
        .agg(
            *totals,
            F.max("peak_failures").alias("peak_failures"),
            F.sum("failing_periods").alias("failing_periods"),
            count("*").alias("addresses"),
            count_if(failures > 0).alias("failing_addresses"),
            count_if(is_unknown_ip & (failures > 0)).alias("strangers"),
            count_if(is_unknown_ip & (failures > 1)).alias("insistent_strangers"),
            F.sum(when(is_unknown_ip, failures).otherwise(0)).alias(
                "failures_by_strangers"
            ),
            F.sum(failures / (col("successes") + 1) ** 2).alias(
                "failures_by_rare_addresses"
            ),
        )
    )


def _build_ip_features(requests: DataFrame, logins: DataFrame) -> DataFrame:
    requests = requests.where(all_not_null("ip"))
    logins = logins.where(all_not_null("ip"))
    request_features = requests.groupBy("ip").agg(
        count("*").alias("requests"),
        count_distinct("url").alias("urls"),
        count_if(extract_page_path("url").isNull()).alias("asset_requests"),
        count_if(~col("method").isin("GET", "get")).alias("non_get_requests"),
    )
    peak_request_rates = (
        requests.where(all_not_null("ts"))
        .groupBy("ip", time_bucket_index("ts", MINUTE))
        .agg(count("*").alias("sent"))
        .groupBy("ip")
        .agg(F.max("sent").alias("peak_per_minute"))
    )
    login_features = logins.groupBy("ip").agg(
        count_if(col("event_type") == SUCCESS).alias("logins"),
        count_if(is_failure()).alias("failed_logins"),
        count_distinct(when(is_failure(), col("user_id"))).alias("failed_accounts"),
    )
    return (
        request_features.join(peak_request_rates, "ip", "left")
        .join(login_features, "ip", "full")
        .fillna(0)
    )
