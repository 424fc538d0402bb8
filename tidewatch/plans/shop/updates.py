"""Incremental updates to stored counts and rankings, including late-arriving events.

Past events are never reprocessed, and only the date partitions affected by a load are read from the stored
counts. Updates are idempotent by load ID, so an interrupted update is safe to retry.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from tidewatch.functions.times import HOUR, time_bucket_index, time_bucket_start
from tidewatch.operators.ranking import top_n_per_window
from tidewatch.operators.windows import SlidingWindows
from tidewatch.plans.shop.events import filter_valid_views
from tidewatch.plans.shop.rankings import SLIDING_HOUR, TOP_ITEMS
from tidewatch.session import cached
from tidewatch.sinks.tables import LOAD_COL, KeyedTable, Parts, Table


class HourlyViewCounts:
    """A table of view counts per item and UTC hour."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "item_id bigint, hour_start timestamp, cnt bigint, added bigint"
        self.table = KeyedTable(
            spark, path, schema, ["item_id", "hour_start"], Parts.days("hour_start")
        )

    def merge(self, clicks: DataFrame, load_id: str) -> None:
        """Add the views in ``clicks`` to the stored counts and upsert the new totals."""
        if self.table.has(load_id):
            return
        by_hour = filter_valid_views(clicks, "item_id").groupBy(
            "item_id", time_bucket_start("ts", HOUR).alias("hour_start")
        )
        new_counts = by_hour.agg(count("*").alias("cnt"), count("*").alias("added"))
        if not self.table.latest_version():
            self.table.write(new_counts, load_id, regroup=True)
            return
        with cached(new_counts):
            existing_counts = self.table.lookup(new_counts).withColumn("added", lit(0))
            sum_exprs = (F.sum(name).alias(name) for name in ("cnt", "added"))
            self.table.write(
                new_counts.unionByName(existing_counts)
                .groupBy(*self.table.key)
                .agg(*sum_exprs),
                load_id,
                regroup=True,
            )

    def read(self, load_id: str) -> DataFrame:
        """Return all counts. ``added`` is the increment from ``load_id`` in rows it was last to update, otherwise 0."""
        added = when(col(LOAD_COL) == load_id, col("added")).otherwise(0)
        return self.table.read(with_load=True).withColumn("added", added).drop(LOAD_COL)


class PublishedRanking:
    """The hot-item ranking table and the per-pane view counts used to recompute it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: SlidingWindows = SLIDING_HOUR,
        n: int = TOP_ITEMS,
    ) -> None:
        self.windows, self.n = windows, n
        self.panes = Table(
            spark,
            f"{path}/pane_counts",
            "item_id bigint, ts timestamp, views bigint",
            Parts.days("ts"),
        )
        entry_schema = "window_end timestamp, rnk int, old_item_id bigint, old_cnt bigint, item_id bigint, cnt bigint"
        self.entries = KeyedTable(
            spark,
            f"{path}/ranking",
            entry_schema,
            ["window_end", "rnk"],
            Parts.days("window_end"),
        )

    def apply(self, clicks: DataFrame, load_id: str) -> None:
        """Count the views in ``clicks``, re-rank the affected windows and upsert the changed entries."""
        if self.entries.has(load_id):
            return
        by_pane = filter_valid_views(clicks, "item_id").groupBy(
            "item_id", time_bucket_start("ts", self.windows.slide).alias("ts")
        )
        self.panes.write(by_pane.agg(count("*").alias("views")), load_id, regroup=True)

        overlap = self.windows.overlap
        affected_windows = self._around_panes_of(load_id, 1, overlap).withColumnRenamed(
            "ts", "window_end"
        )
        required_panes = self._around_panes_of(load_id, 1 - overlap, overlap - 1)
        pane_counts = self.panes.read(self.panes.parts.of(required_panes)).join(
            required_panes, "ts", "left_semi"
        )
        ranking = top_n_per_window(
            pane_counts, "item_id", self.windows, self.n, weight="views"
        )
        published = self.read(self.entries.parts.of(affected_windows))
        published = published.withColumnsRenamed(
            {"item_id": "old_item_id", "cnt": "old_cnt"}
        )
        is_unchanged = col("item_id").eqNullSafe(col("old_item_id")) & col(
            "cnt"
        ).eqNullSafe(col("old_cnt"))
        restated = ranking.join(affected_windows, "window_end", "left_semi").join(
            published, self.entries.key, "left"
        )
        self.entries.write(restated.where(~is_unchanged), load_id)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the current ranking, optionally limited to windows ending on the given UTC ``days``."""
        return self.entries.read(days).select("window_end", "rnk", "item_id", "cnt")

    def changes(self, load_id: str) -> DataFrame:
        """Return the entries changed by ``load_id``, with their old and new values."""
        return self.entries.read_load(load_id).withColumnsRenamed(
            {"item_id": "new_item_id", "cnt": "new_cnt"}
        )

    def _around_panes_of(
        self, load_id: str, min_offset: int, max_offset: int
    ) -> DataFrame:
        """Return the distinct ``ts`` values ``min_offset`` to ``max_offset`` slides after each pane start in the load."""
        pane = col("pane")
        return (
            self.panes.read_load(load_id)
            .select(time_bucket_index("ts", self.windows.slide).alias("pane"))
            .distinct()
            .select(
                explode(sequence(pane + min_offset, pane + max_offset)).alias("pane")
            )
            .select(self.windows.end_of(pane).alias("ts"))
            .distinct()
        )
