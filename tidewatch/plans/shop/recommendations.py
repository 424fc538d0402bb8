"""Personalized item recommendations based on consecutive item views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    xxhash64,
)

from tidewatch.functions.times import DAY
from tidewatch.operators.joins import join_lookup
from tidewatch.operators.ranking import rank_all, top_n
from tidewatch.operators.sequences import find_transitions
from tidewatch.operators.timeline import get_segment_rows
from tidewatch.plans.shop.events import filter_valid_views
from tidewatch.plans.shop.shoppers import BY_USER, SESSION_GAP
from tidewatch.session import sized_for, materialize, compute_num_tasks

# Added to each item's viewer count to down-weight similarities based on only a few viewers.
SHRINKAGE = 10
RANKS_PER_ROW = 1_000


def recommend_items(
    clicks: DataFrame, day: int, n: int = 10, neighbours: int = 10
) -> DataFrame:
    """For each user with a view before ``day``, recommend the top ``n`` items that only other users have viewed.

    This is an item-to-item nearest-neighbour model. Each item the user viewed adds to the scores of its
    ``neighbours`` most similar items, and the most popular items also get a small baseline score. A user
    gets fewer than ``n`` recommendations only if they have seen nearly the whole catalogue.
    """
    history = filter_valid_views(clicks, "user_id", "item_id").where(
        col("ts") < timestamp_seconds(lit(day * DAY))
    )
    history = materialize(history.select("user_id", "item_id", "ts", "seq"), "history")
    with sized_for(clicks.sparkSession, history.count()):
        user_items = materialize(
            history.select("user_id", "item_id").distinct(), "seen"
        )
        items = materialize(
            user_items.groupBy("item_id").agg(count("*").alias("viewers")), "items"
        )
        num_salts = ceil(count("*") / get_segment_rows(user_items)).alias("pieces")
        users = materialize(
            user_items.groupBy("user_id").agg(count("*").alias("seen"), num_salts),
            "users",
        )
        skewed_users = materialize(
            users.where(col("pieces") > 1).drop("seen"), "hot-users"
        )
        interactions = join_lookup(user_items, skewed_users, ["user_id"], "left")
        num_interactions = user_items.count()

        related_items = _find_related_items(history, items, neighbours)
        partial_scores = join_lookup(interactions, related_items, ["item_id"]).select(
            "user_id", "pieces", inline("related")
        )
        exclusions = interactions.withColumn("score", lit(-1))
        partial_scores = partial_scores.unionByName(
            _score_popular_items(users, items, num_interactions, n)
        ).unionByName(exclusions)
        max_rows = num_interactions * (neighbours + 2) + users.count() * n
        return materialize(
            _rank_unseen_items(partial_scores, max_rows, n), "recommendations"
        )


def _rank_unseen_items(partial_scores: DataFrame, max_rows: int, n: int) -> DataFrame:
    """Return each user's top ``n`` items by total score, excluding items with any negative partial score.

    Map-side aggregation would combine few rows, so scores are summed only after a shuffle sized for ``max_rows``.
    A user's items are salted into ``pieces`` buckets (one if null), and only each bucket's top ``n`` are reshuffled.
    """
    scores = (
        partial_scores.withColumn(
            "piece", pmod(xxhash64("item_id"), coalesce("pieces", lit(1)))
        )
        .repartition(
            compute_num_tasks(partial_scores.sparkSession, max_rows), "user_id", "piece"
        )
        .groupBy("user_id", "piece", "item_id")
        .agg(F.sum("score").alias("score"), F.min("score").alias("lowest"))
        .where(col("lowest") >= 0)
    )
    top_per_bucket = top_n(scores, ["user_id", "piece"], "item_id", "score", n).select(
        "user_id", "item_id", "score"
    )
    return top_n(top_per_bucket, ["user_id"], "item_id", "score", n).select(
        "user_id", "rnk", "item_id"
    )


def _find_related_items(
    history: DataFrame, items: DataFrame, neighbours: int
) -> DataFrame:
    """Find each item's nearest neighbours by the share of its viewers who viewed them directly before or after it."""
    symmetric_pairs = array(
        struct(col("src").alias("item_id"), col("dst").alias("other")),
        struct(col("dst").alias("item_id"), col("src").alias("other")),
    )
    pair_counts = (
        find_transitions(history, BY_USER, "item_id", SESSION_GAP)
        .select("user_id", inline(symmetric_pairs))
        .groupBy("item_id", "other")
        .agg(count_distinct("user_id").alias("movers"))
    )
    scored_neighbour = struct(
        col("other").alias("item_id"),
        _to_fixed_point(col("movers") / (col("viewers") + SHRINKAGE)),
    )
    top_neighbours = top_n(
        pair_counts, ["item_id"], "other", "movers", neighbours
    ).join(items, "item_id")
    return top_neighbours.groupBy("item_id").agg(
        collect_list(scored_neighbour).alias("related")
    )


def _score_popular_items(
    users: DataFrame, items: DataFrame, num_interactions: int, n: int
) -> DataFrame:
    """Assign baseline scores to enough of the most popular items to give each user ``n`` unseen candidates.

    A user who has seen ``k`` items needs the top ``k + n``, so the output is linear in the history size. Every user
    joins to the top ranks, which would be hot keys in a shuffle, so the first ``RANKS_PER_ROW`` are broadcast.
    """
    popularity = materialize(rank_all(items, [], "item_id", "viewers"), "popularity")
    max_rank = col("seen") + n
    offset = col("offset")
    user_ranks = (
        users.withColumn(
            "offset", explode(sequence(lit(0), max_rank - 1, lit(RANKS_PER_ROW)))
        )
        .repartition("user_id", "offset")
        .withColumn(
            "rnk",
            explode(
                sequence(offset + 1, least(offset + RANKS_PER_ROW, max_rank)).cast(
                    "array<int>"
                )
            ),
        )
    )
    head_candidates = user_ranks.where(offset == 0).join(
        broadcast(popularity.where(col("rnk") <= RANKS_PER_ROW)), "rnk"
    )
    tail_candidates = join_lookup(user_ranks.where(offset > 0), popularity, ["rnk"])
    score = sqrt("seen") * col("viewers") / max(num_interactions, 1)
    return head_candidates.unionByName(tail_candidates).select(
        "user_id", "pieces", "item_id", _to_fixed_point(score)
    )


def _to_fixed_point(score: Column) -> Column:
    """Convert a score to a fixed-point integer, so that sums and ties do not depend on summation order."""
    return (score * 1e9).cast("bigint").alias("score")
