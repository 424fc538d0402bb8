"""Tests that the mix matches a sequential earliest-deadline-first schedule and stays within a block of its weights."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import collect_records, table, with_conflicting_columns
from tidewatch.llm.mixing import (
    MixtureWeights,
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
    with_position,
)
from tidewatch.llm.queries import source_mix
from tidewatch.session import materialize, temporary_settings


def create_corpus(spark, sizes: dict[str | None, int]):
    return table(
        spark, "doc_id long, source string", enumerate(Counter(sizes).elements())
    )


def compute_reference_schedule(
    parts: dict[str, int], block_counts: dict[str, int]
) -> list[str]:
    weights = {
        source: Fraction(part, sum(parts.values())) for source, part in parts.items()
    }
    scheduled_counts, schedule = Counter(), []
    while True:
        released = [
            source
            for source in weights
            if math.floor(scheduled_counts[source] / weights[source]) <= len(schedule)
        ]
        source = min(
            released,
            key=lambda source: (
                math.ceil((scheduled_counts[source] + 1) / weights[source]),
                source,
            ),
        )
        if scheduled_counts[source] == block_counts[source]:
            return schedule
        scheduled_counts[source] += 1
        schedule.append(source)


@pytest.mark.parametrize(
    "parts",
    [
        {"a": 1},
        {"a": 50, "b": 30, "c": 20},
        dict(zip("abcdefgh", [31, 2, 3, 1, 1, 5, 1, 1])),
    ],
)
def test_schedule_is_earliest_deadline_first_and_within_one_block(spark, parts):
    sizes = {source: 900 if source == "a" else 150 for source in parts}
    rows = collect_records(
        schedule_sources(
            create_corpus(spark, sizes), MixtureWeights(parts), block_size=3
        ).orderBy("position")
    )
    assert len({row["position"] for row in rows}) == sum(sizes.values())
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    mix = [row for row in rows if row["in_mix"]]
    assert [row["position"] for row in mix] == list(range(len(mix)))
    assert [row["source"] for row in mix[::3]] == compute_reference_schedule(
        parts, {name: n // 3 for name, n in sizes.items()}
    )
    source_counts = Counter()
    for prefix_length, row in enumerate(mix, 1):
        source_counts[row["source"]] += 1
        assert all(
            abs(
                source_counts[name]
                - prefix_length * Fraction(part, sum(parts.values()))
            )
            < 3
            for name, part in parts.items()
        )


def test_order_is_independent_of_partitioning(spark):
    docs = create_corpus(spark, {"a": 300, "b": 80})
    weights = MixtureWeights({"a": 2, "b": 1})
    mix = collect_records(mix_sources(docs, weights))
    assert Counter(row["source"] for row in mix) == {"a": 168, "b": 80}
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert collect_records(mix_sources(docs.repartition(5), weights)) == mix


def test_with_position_recovers_order_of_materialized_mix(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix = mix_sources(
            with_conflicting_columns(create_corpus(spark, {"a": 300, "b": 80})),
            MixtureWeights({"a": 2, "b": 1}),
        )
        expected = dict(enumerate(row["doc_id"] for row in collect_records(mix)))
        for df in (mix, materialize(mix.withColumn("_metadata", lit(0)), "mix")):
            assert {
                row["position"]: row["doc_id"]
                for row in collect_records(with_position(df))
            } == expected


def test_supports_weighting_by_token_count(spark):
    docs = create_corpus(spark, {"long": 100, "short": 2000, "unknown": 2000})
    token_count = when(col("source") == "long", 10).when(col("source") == "short", 2)
    mix = mix_sources(
        docs,
        MixtureWeights({"long": 1, "short": 1, "unknown": 1}),
        block_size=20,
        size=token_count,
    )
    assert Counter(row["source"] for row in collect_records(mix)) == {
        "long": 100,
        "short": 500,
        "unknown": 1000,
    }


def test_temperature_downsamples_dominant_source_and_tiny_source_does_not_truncate_mix(
    spark,
):
    docs = create_corpus(spark, {"hot": 3200, "a": 400, "b": 398, "tiny": 1, None: 1})
    source_counts = Counter(
        row["source"]
        for row in collect_records(mix_sources(docs, compute_temperature_weights(docs)))
    )
    assert source_counts["hot"] == pytest.approx(math.sqrt(3200 * 4000 / 5), rel=0.02)
    assert [source_counts[source] for source in ("a", "b", "tiny", None)] == [
        400,
        398,
        1,
        1,
    ]


def test_many_small_sources_get_individual_weights_and_deadlines(spark):
    docs = create_corpus(
        spark, {"hot": 8000} | {f"small{number}": 8 for number in range(2000)}
    )
    rows = collect_records(schedule_sources(docs, compute_temperature_weights(docs)))
    small_source_rows = [row for row in rows if row["source"] != "hot"]
    mix = [row for row in rows if row["in_mix"]]
    assert all(row["in_mix"] and row["block"] < 2 for row in small_source_rows)
    assert all(
        row["target_weight"] == pytest.approx(0.981 / 2000, rel=1e-3)
        for row in small_source_rows
    )
    assert 1 - len(small_source_rows) / len(mix) == pytest.approx(0.019, abs=1e-3)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert sorted(row["position"] for row in mix) == list(range(len(mix)))


@pytest.mark.parametrize("rare", [{"rare": 2, None: 1}, {"rare": 7}])
def test_rare_sources_in_large_corpus_are_not_downsampled(spark, rare):
    sizes = {f"large{number}": 2000 for number in range(20)} | rare
    docs = create_corpus(spark, sizes)
    source_counts = Counter(
        row["source"]
        for row in collect_records(mix_sources(docs, compute_temperature_weights(docs)))
    )
    assert {source: source_counts.pop(source, 0) for source in rare} == rare
    scaled_size = math.sqrt(2000 * sum(sizes.values()) / len(sizes))
    assert len(source_counts) == 20 and min(source_counts.values()) >= scaled_size


@pytest.mark.parametrize("page_slots", [1, 7, 130])
def test_parallel_page_scheduling_matches_sequential_schedule(
    spark, monkeypatch, page_slots
):
    monkeypatch.setattr("tidewatch.llm.mixing.PAGE_SLOTS", (page_slots, page_slots))
    block_counts = dict(
        zip("abcdefghijklmn", [1, 1, 1, 2, 2, 3, 5, 5, 5, 11, 29, 29, 64, 173])
    )
    docs = create_corpus(spark, block_counts)
    mix = mix_sources(docs, compute_temperature_weights(docs, exponent=1), block_size=1)
    assert [
        row["source"] for row in collect_records(mix)
    ] == compute_reference_schedule(block_counts, block_counts)


def test_edge_case_rows(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, None),
        (1, None),
        (2, "unnamed"),
        (3, "unwanted"),
    ]
    docs = with_conflicting_columns(table(spark, "doc_id long, source string", rows))
    weights = MixtureWeights({"a": 1, "absent": 5, "unwanted": 0}, rest=1)
    scheduled = collect_records(
        schedule_sources(docs, weights, block_size=1).orderBy("position")
    )
    expected = [
        (None, False, 0.0),
        *((position, True, 0.5) for position in range(4)),
        (5, False, 0.5),
    ]
    assert [
        (row["position"], row["in_mix"], row["target_weight"]) for row in scheduled
    ] == expected
    mix = mix_sources(docs, weights, block_size=1)
    assert (
        mix.columns == docs.columns
        and [row["position"] for row in collect_records(mix)] == ["extra"] * 4
    )
    assert mix_sources(docs, MixtureWeights({"absent": 1})).count() == 0


def test_empty_input_and_invalid_weights(spark):
    docs = create_corpus(spark, {})
    assert mix_sources(docs, compute_temperature_weights(docs)).count() == 0
    for parts in ({}, {"a": -1, "b": 2}, {"a": 1, "b": 10**6}):
        with pytest.raises(ValueError, match="Parts"):
            MixtureWeights(parts).quotas()


def test_query_assigns_unique_position_to_every_document(spark, stored_data):
    rows = collect_records(source_mix(spark, str(stored_data / "sf0.01")))
    doc_count = spark.read.parquet(
        str(stored_data / "sf0.01/documents.parquet")
    ).count()
    assert (
        len({row["doc_id"] for row in rows})
        == len({row["position"] for row in rows})
        == doc_count
    )
