"""Frequent itemset mining and association rules.

Each pass extends itemsets by one item, in ascending item order (Agrawal and Srikant, 1994). Each occurrence of
a frequent itemset carries the candidate items from its basket that can extend it. Occurrences are repartitioned
before being extended, so a very large basket is processed across tasks, unlike in Spark's built-in FP-growth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tidewatch.operators.joins import join_lookup
from tidewatch.session import get_shuffle_partitions, materialize


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return itemsets found in at least ``min_baskets`` baskets, as sorted ``items`` with support count ``baskets``.

    ``basket_items`` must be materialized, with distinct ``basket`` and ``item`` pairs. Infrequent items are dropped
    before a basket is collected into one row, so no array is longer than the row count divided by ``min_baskets``.
    """
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    levels = []
    prefix = col("stem")
    candidate_items = col("options")
    position = col("place")
    extensions = basket_items.select(
        "basket", F.slice(array("item"), 1, 0).alias("stem"), "item"
    )
    while True:
        counts = extensions.groupBy(prefix, "item").agg(count("*").alias("baskets"))
        frequent = materialize(counts.where(col("baskets") >= min_baskets), "frequent")
        levels.append(
            frequent.select(array_append(prefix, col("item")).alias("items"), "baskets")
        )
        if frequent.isEmpty():
            return reduce(DataFrame.union, levels)
        occurrences = (
            join_lookup(extensions, frequent, ["stem", "item"], "left_semi")
            .groupBy("basket", prefix)
            .agg(sort_array(collect_list("item")).alias("options"))
            .where(size(candidate_items) > 1)
        )
        extensions = (
            materialize(occurrences, "occurrences")
            .select("*", posexplode(candidate_items).alias("place", "item"))
            .select(
                "basket",
                array_append(prefix, col("item")),
                F.slice(candidate_items, position + 2, size(candidate_items)),
            )
            .toDF("basket", "stem", "options")
            .repartition(num_partitions, "basket", prefix)
            .select("basket", prefix, explode(candidate_items).alias("item"))
        )


def derive_association_rules(itemsets: DataFrame, total_baskets: int) -> DataFrame:
    """Derive a rule ``given`` -> ``item`` for each item of each itemset from :func:`find_frequent_itemsets`.

    The antecedent ``given`` is the rest of the itemset. ``confidence`` is the fraction of baskets containing it that
    also contain the item, and ``lift`` is the confidence divided by the item's share of ``total_baskets``.
    """
    rules = itemsets.where(size("items") > 1).withColumn("item", explode("items"))
    rules = rules.withColumn("given", array_remove("items", col("item")))
    item_counts = (
        itemsets.where(size("items") == 1)
        .select(col("items")[0], "baskets")
        .toDF("item", "with_item")
    )
    confidence = col("baskets") / col("with_given")
    lift = confidence / (col("with_item") / total_baskets)
    with_counts = join_lookup(
        join_lookup(rules, itemsets.toDF("given", "with_given"), ["given"]),
        item_counts,
        ["item"],
    )
    return with_counts.select(
        "given", "item", "baskets", confidence.alias("confidence"), lift.alias("lift")
    )
