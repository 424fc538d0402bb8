"""A table with each order's current payment status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    floor,
    get,
    isnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from tidewatch.locations import Location
from tidewatch.plans.orders.payments import (
    PAYMENT_TIMEOUT_SECONDS,
    SUCCESS,
    TIMEOUT,
    is_create,
    is_pay,
    filter_valid_order_events,
)
from tidewatch.session import cached, get_shuffle_partitions
from tidewatch.sinks.tables import KeyedTable, Parts, Table

OPEN = "open"
NO_CREATE = "no_create"

# Each row stores the status and the minimal state needed to merge further events, however late they arrive.
SCHEMA = """
    order_id bigint, status string, creates bigint, pays bigint,
    last_event struct<time: bigint, seq: bigint, event_type: string>,
    last_create struct<time: bigint, seq: bigint>,
    later_pays array<struct<time: bigint, seq: bigint>>
"""

# Low bits of the order ID dropped before hashing, so that recent orders are co-located in a few buckets.
BUCKET_LOCALITY_BITS = 16


class OrderStatusTable:
    """Each order's status, based on its latest create event: ``open``, ``success``, ``timeout`` or ``no_create``.

    ``<path>/statuses`` is bucketed by order ID, with one bucket per shuffle partition of the session that first
    wrote it. ``<path>/open`` lists the deadlines still pending after each load. A load therefore reads and writes
    only the buckets containing its own orders or orders that it times out.
    """

    def __init__(
        self, spark: SparkSession, path: str, within: int = PAYMENT_TIMEOUT_SECONDS
    ) -> None:
        self.deadlines = Table(
            spark, f"{path}/open", "order_id bigint, deadline bigint"
        )
        num_buckets = Location(spark, f"{path}/buckets.json").remember(
            get_shuffle_partitions(spark)
        )
        bucket = pmod(
            xxhash64(shiftright("order_id", BUCKET_LOCALITY_BITS)), lit(num_buckets)
        )
        self.table = KeyedTable(
            spark, f"{path}/statuses", SCHEMA, ["order_id"], Parts("bucket", bucket)
        )
        self.within = within

    def apply(self, order_events: DataFrame, load_id: str) -> None:
        """Upsert orders with new events, and open orders whose deadline has expired as of the latest event time."""
        if self.deadlines.has(load_id):
            return
        valid_events = filter_valid_order_events(order_events).withColumn(
            "time", unix_seconds("ts")
        )
        with cached(self._summaries(valid_events)) as updates:
            if (
                max_event_time := updates.agg(F.max("last_event.time")).first()[0]
            ) is None:
                return
            now = max(max_event_time, self.deadlines.note().get("now", max_event_time))
            latest_version = self.deadlines.latest_version()
            pending = self.deadlines.read_versions(
                [latest_version] if latest_version else []
            )
            affected_ids = updates.select("order_id").union(
                pending.where(col("deadline") <= now).select("order_id")
            )
            merged = self._merged(
                updates.unionByName(
                    self.table.lookup(affected_ids).select(*updates.columns)
                )
            )
            self.table.write(
                merged.withColumn("status", self._status(now)), load_id, regroup=True
            )
        upserted = self.table.read_load(load_id)
        still_open = upserted.where(col("status") == OPEN).select(
            "order_id", self._deadline()
        )
        self.deadlines.write(
            pending.join(upserted, "order_id", "left_anti").union(still_open),
            load_id,
            note={"now": now},
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "order_id",
            "status",
            "creates",
            "pays",
            col("last_event.event_type").alias("last_event_type"),
            col("last_event.time").alias("last_event_time"),
        )

    def _summaries(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events by order and time bucket.

        The bucket width equals the payment timeout. If any payment in a bucket is on time for a create event,
        then so is the bucket's first or last payment, so only those two are kept.
        """
        position = struct("time", "seq")
        payment_position = when(is_pay(), position)
        return (
            events.groupBy("order_id", self._cell(position).alias("cell"))
            .agg(
                count_if(is_create()).alias("creates"),
                count_if(is_pay()).alias("pays"),
                F.max(struct("time", "seq", "event_type")).alias("last_event"),
                F.max(when(is_create(), position)).alias("last_create"),
                array_compact(
                    array(F.min(payment_position), F.max(payment_position))
                ).alias("later_pays"),
            )
            .drop("cell")
        )

    def _merged(self, summaries: DataFrame) -> DataFrame:
        payments = col("later_pays")

        def should_retain(payment: Column, index: Column) -> Column:
            is_bucket_interior = self._cell(get(payments, index - 1)) == self._cell(
                get(payments, index + 1)
            )
            return ~coalesce(
                is_bucket_interior | (payment < col("last_create")), lit(False)
            )

        return (
            summaries.groupBy("order_id")
            .agg(
                F.sum("creates").alias("creates"),
                F.sum("pays").alias("pays"),
                F.max("last_event").alias("last_event"),
                F.max("last_create").alias("last_create"),
                sort_array(flatten(collect_list(payments))).alias("later_pays"),
            )
            .withColumn("later_pays", F.filter(payments, should_retain))
        )

    def _status(self, now: int) -> Column:
        return (
            when(isnull("last_create"), NO_CREATE)
            .when(get("later_pays", 0)["time"] < self._deadline(), SUCCESS)
            .when(self._deadline() <= now, TIMEOUT)
            .otherwise(OPEN)
        )

    def _deadline(self) -> Column:
        return col("last_create.time") + self.within

    def _cell(self, position: Column) -> Column:
        return floor(position["time"] / self.within)
