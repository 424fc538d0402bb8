"""Table writes are idempotent per load, and stored counts and rankings stay correct after retries and failures."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, floor

from tests.support import assert_rows_equal, create_df, unreadable
from tidewatch.locations import Location
from tidewatch.plans.orders.status import OrderStatusTable
from tidewatch.plans.shop.rankings import hot_items
from tidewatch.plans.shop.updates import HourlyViewCounts, PublishedRanking
from tidewatch.sinks.tables import KeyedTable, Parts, Table
from tidewatch.sources.feeds import CLICKSTREAM, ORDER_EVENTS

SCHEMA = "id int, name string"
OLD_CLICKS = [
    (1, 1, 10, 1, "pv", 0),
    (2, 1, 10, 1, "pv", 5),
    (3, 1, 20, 1, "pv", 9),
    (4, 1, 20, 1, "pv", 90_000),
]
NEW_CLICKS = [
    (5, 1, 20, 1, "pv", 3599),
    (6, 1, 20, 1, "pv", 7),
    (7, 1, 30, 1, "pv", 3600),
    (8, 1, 10, 1, "buy", 0),
]


def inject_publish_failure(monkeypatch, directory):
    """Make writes to ``directory`` fail after their files are staged but before they are committed."""
    original_rename = Location.rename_to

    def failing_rename(source, target):
        if directory in target.path:
            raise OSError("simulated outage")
        original_rename(source, target)

    monkeypatch.setattr(Location, "rename_to", failing_rename)


def test_duplicate_load_is_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert_rows_equal(table.read(), [])
    for load_id, row in [("007", (1, "a")), ("7", (2, None)), ("007", (3, "again"))]:
        table.write(create_df(spark, SCHEMA, [row]), load_id)
    assert_rows_equal(table.read(with_load=True), [(1, "a", "007"), (2, None, "7")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "table")).select("id", "name"), table.read()
    )


def test_failed_load_stays_uncommitted_when_its_version_is_reused(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        inject_publish_failure(patch, "/table/")
        table.write(create_df(spark, SCHEMA, [(1, "a")]), "first")
    table.write(create_df(spark, SCHEMA, [(2, "b")]), "second")
    assert not table.has("first")
    table.write(create_df(spark, SCHEMA, [(1, "a")]), "first")
    assert_rows_equal(table.read_load("first"), [(1, "a")])
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_latest_version(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    for version in range(20):
        assert table.latest_version() == version
        (tmp_path / f"version={version + 1}").mkdir()


def test_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="name"):
        Table(spark, str(tmp_path), SCHEMA).write(
            create_df(spark, SCHEMA, []), "../other"
        )


def test_upsert_keeps_latest_row_per_key_and_compacts_only_hot_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "compact_after", 8)
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], Parts("ten", floor(col("id") / 10))
    )
    table.write(
        create_df(spark, SCHEMA, [(2, "never changed"), (12, "elsewhere")]), "first"
    )
    with unreadable(tmp_path.glob("*/*/ten=1/*.parquet")):
        for i in range(10):
            table.write(create_df(spark, SCHEMA, [(i % 2, f"v{i}")]), f"load{i}")
        table.write(create_df(spark, SCHEMA, [(2, "repeated")]), "first")
        assert_rows_equal(
            table.lookup(create_df(spark, "id int", [(1,), (5,), (25,)])), [(1, "v9")]
        )
    assert_rows_equal(
        table.read(), [(0, "v8"), (1, "v9"), (2, "never changed"), (12, "elsewhere")]
    )
    assert_rows_equal(
        table.stored_rows(["0"]).select("version").distinct(),
        [(9,), (10,), (11,), (12,)],
    )


def test_order_update_reads_only_its_bucket_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    statuses = OrderStatusTable(spark, str(tmp_path))
    statuses.apply(
        create_df(
            spark, ORDER_EVENTS, [(seq, seq << 20, "create", 0) for seq in range(40)]
        ),
        "old",
    )
    payment = create_df(spark, ORDER_EVENTS, [(50, 7 << 20, "pay", 60)])
    (bucket,) = statuses.table.parts.of(payment)
    with unreadable(
        file
        for file in tmp_path.glob("statuses/**/*.parquet")
        if f"bucket={bucket}" not in str(file)
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
            inject_publish_failure(patch, "/open/version")
            statuses.apply(payment, "new")
        statuses.apply(payment, "new")
    statuses.apply(create_df(spark, ORDER_EVENTS, [(51, 0, "modify", 900)]), "later")
    assert_rows_equal(
        statuses.read().groupBy("status", "pays").count(),
        [("success", 1, 1), ("timeout", 0, 39)],
    )


def test_view_count_merge_is_idempotent_after_failure(spark, tmp_path, monkeypatch):
    counts = HourlyViewCounts(spark, str(tmp_path / "counts"))
    counts.merge(create_df(spark, CLICKSTREAM, OLD_CLICKS), "old")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        inject_publish_failure(patch, "/counts/")
        counts.merge(create_df(spark, CLICKSTREAM, NEW_CLICKS), "new")
    assert_rows_equal(
        counts.read("new"), [(10, 0, 2, 0), (20, 0, 1, 0), (20, 90_000, 1, 0)]
    )
    for _ in range(2):
        counts.merge(create_df(spark, CLICKSTREAM, NEW_CLICKS), "new")
        assert_rows_equal(
            counts.read("new"),
            [(10, 0, 2, 0), (20, 0, 3, 2), (30, 3600, 1, 1), (20, 90_000, 1, 0)],
        )


def test_ranking_update_is_idempotent_after_failure(spark, tmp_path, monkeypatch):
    ranking = PublishedRanking(spark, str(tmp_path))
    ranking.apply(create_df(spark, CLICKSTREAM, OLD_CLICKS), "old")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        inject_publish_failure(patch, "/ranking/")
        ranking.apply(create_df(spark, CLICKSTREAM, NEW_CLICKS), "new")
    for _ in range(2):
        ranking.apply(create_df(spark, CLICKSTREAM, NEW_CLICKS), "new")
        assert_rows_equal(
            ranking.read(),
            hot_items(create_df(spark, CLICKSTREAM, OLD_CLICKS + NEW_CLICKS)),
        )
    first_hour_changes = ranking.changes("new").where("unix_seconds(window_end) = 3600")
    assert_rows_equal(
        first_hour_changes, [(3600, 1, 10, 2, 20, 3), (3600, 2, 20, 1, 10, 2)]
    )
