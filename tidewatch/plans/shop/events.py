"""Shop event types and filters. Behaviors are matched exactly, so ``PV`` and ``pv `` are not views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidewatch.functions.nulls import all_not_null

VIEW = "pv"
FAVORITE = "fav"
CART = "cart"
BUY = "buy"


def has_behavior(behavior: str) -> Column:
    return col("behavior") == behavior


def filter_valid_views(clicks: DataFrame, *required_cols: str) -> DataFrame:
    """Return view events where ``ts`` and all ``required_cols`` are non-null."""
    return clicks.where(has_behavior(VIEW) & all_not_null("ts", *required_cols))
