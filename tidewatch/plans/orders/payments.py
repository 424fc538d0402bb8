"""Match orders to payments and detect payment timeouts.

Each ``create`` event is evaluated independently, including duplicates. It succeeds if the order's next ``pay``
event occurs before its deadline. Other event types, including ``cancel``, do not affect the outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    percentile_approx,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tidewatch.functions.nulls import all_not_null
from tidewatch.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket_start,
    seconds_between,
    add_seconds,
)
from tidewatch.operators.sequences import (
    match_followed_by,
    match_asof_backward,
    match_asof_forward,
)
from tidewatch.operators.timeline import Timeline
from tidewatch.operators.windows import SlidingWindows, aggregate_by_window
from tidewatch.streaming.slices import Rows

PAYMENT_TIMEOUT_SECONDS = 15 * MINUTE
SUCCESS = "success"
TIMEOUT = "timeout"

BY_ORDER = Timeline(("order_id",))
RATE_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def is_create() -> Column:
    return col("event_type") == "create"


def is_pay() -> Column:
    return col("event_type") == "pay"


def filter_valid_order_events(order_events: DataFrame) -> DataFrame:
    """Return events with a non-null ``order_id`` and ``ts``."""
    return order_events.where(all_not_null("order_id", "ts")).select(
        "order_id", "ts", "seq", "event_type"
    )


def order_outcomes(
    order_events: DataFrame, timeout_seconds: int = PAYMENT_TIMEOUT_SECONDS
) -> Rows:
    """Label each create event as a success or timeout, with its matching payment. Supports batch and streaming."""
    return match_followed_by(
        filter_valid_order_events(order_events),
        BY_ORDER,
        is_create(),
        is_pay(),
        timeout_seconds,
    ).select(
        col("seq").alias("create_seq"),
        "order_id",
        unix_seconds("ts").alias("create_time"),
        when(isnull("match"), TIMEOUT).otherwise(SUCCESS).alias("outcome"),
        col("match.seq").alias("pay_seq"),
        seconds_between("ts", "match.ts").alias("wait_seconds"),
    )


def find_timed_out_orders(
    order_events: DataFrame, timeout_seconds: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Return create events that timed out. ``overdue_seconds`` is null for those that were never paid."""
    wait_seconds = col("wait_seconds")
    return (
        _compute_payment_latencies(order_events)
        .where(wait_seconds.isNull() | (wait_seconds >= timeout_seconds))
        .select(
            col("seq").alias("create_seq"),
            "order_id",
            (unix_seconds("ts") + timeout_seconds).alias("deadline"),
            (wait_seconds - timeout_seconds).alias("overdue_seconds"),
        )
    )


def unmatched_payments(
    order_events: DataFrame, timeout_seconds: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Return payments that do not complete an order, each with a reason, for refund or investigation."""
    reason = (
        when(isnull("create"), "no_create")
        .when(
            struct("pay.ts", "pay.seq") > struct("create.ts", "create.seq"), "repeated"
        )
        .when(col("ts") >= add_seconds("create.ts", timeout_seconds), "too_late")
    )
    return (
        match_asof_backward(
            filter_valid_order_events(order_events),
            BY_ORDER,
            is_pay(),
            {"create": is_create(), "pay": is_pay()},
        )
        .select(
            col("seq").alias("pay_seq"),
            "order_id",
            unix_seconds("ts").alias("pay_time"),
            reason.alias("reason"),
            col("create.seq").alias("create_seq"),
        )
        .where(all_not_null("reason"))
    )


def open_order_backlog(
    order_events: DataFrame, timeout_seconds: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Count the orders awaiting payment at the start of each minute and report the age of the oldest."""
    first_minute = ceil(unix_micros("ts") / (MINUTE * MICROS_PER_SECOND))
    last_minute = ceil(unix_micros("decided_at") / (MINUTE * MICROS_PER_SECOND)) - 1
    return (
        match_followed_by(
            filter_valid_order_events(order_events),
            BY_ORDER,
            is_create(),
            is_pay(),
            timeout_seconds,
        )
        .where(first_minute <= last_minute)
        .select(
            "order_id",
            "ts",
            explode(sequence(first_minute, last_minute)).alias("minute"),
        )
        .groupBy(timestamp_seconds(col("minute") * MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("open_creates"),
            count_distinct("order_id").alias("open_orders"),
            F.min("ts").alias("oldest"),
        )
        .withColumn("oldest_age_seconds", seconds_between("oldest", "minute_start"))
        .drop("oldest")
    )


def estimate_payment_latency_quantiles(order_events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 payment latency per hour of order creation."""
    quantiles = percentile_approx("wait_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _compute_payment_latencies(order_events)
        .where(all_not_null("wait_seconds"))
        .groupBy(time_bucket_start("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("paid_creates"),
            *(quantiles[i].alias(p) for i, p in enumerate(["p50", "p90", "p99"])),
        )
    )


def compute_timeout_rates(
    outcomes: DataFrame, windows: SlidingWindows = RATE_WINDOWS
) -> DataFrame:
    """Compute the timeout rate per window of creation time ``ts``. The rate rises during a payment outage."""
    timed_out = col("outcome") == TIMEOUT
    aggregations = {
        "creates": count("*"),
        "timeouts": count_if(timed_out),
        "timeout_rate": count_if(timed_out) / count("*"),
        "mean_wait_seconds": avg("wait_seconds"),
    }
    return aggregate_by_window(outcomes, [], windows, aggregations).drop("window_start")


def _compute_payment_latencies(order_events: DataFrame) -> DataFrame:
    """Return each create event with the ``wait_seconds`` until its next payment, ignoring the timeout."""
    matched = match_asof_forward(
        filter_valid_order_events(order_events),
        BY_ORDER,
        is_create(),
        {"pay": is_pay()},
    )
    return matched.withColumn("wait_seconds", seconds_between("ts", "pay.ts"))
