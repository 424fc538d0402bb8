"""Pattern matching over each key's ordered events: consecutive steps, as-of matches and deadlines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, last, lit, struct, when

from tidewatch.functions.times import add_seconds
from tidewatch.operators.timeline import (
    IS_OWN_ROW_COL,
    SEGMENT_COL,
    Timeline,
    with_lookback_rows,
)
from tidewatch.streaming.slices import Rows, apply_by_time_slice


def match_consecutive(
    events: DataFrame,
    timeline: Timeline,
    steps: Mapping[str, Column],
    within: int,
    *,
    inclusive: bool = False,
) -> Rows:
    """Find consecutive events that satisfy the conditions in ``steps`` in order, in a batch or streaming DataFrame.

    Any intervening event for the key breaks a match, and matches may overlap. The last step must occur less
    than ``within`` seconds after the first, or at most ``within`` seconds after it if ``inclusive``.

    Returns the key and one struct per step, named after the step and holding that event's non-key columns.
    """
    if len(steps) < 2:
        raise ValueError("A pattern needs at least two steps.")
    first_step, *_, last_step = steps
    offsets = {name: len(steps) - 1 - index for index, name in enumerate(steps)}

    def match_in_slice(df: DataFrame) -> DataFrame:
        window = timeline.window(SEGMENT_COL)
        event = _event_struct(df, timeline)
        is_match = reduce(
            and_, (lag(_flag_col(name), offsets[name]).over(window) for name in steps)
        )
        end_ts = col(f"{last_step}.ts")
        deadline = add_seconds(f"{first_step}.ts", within)
        return (
            with_lookback_rows(
                _with_flags(df, steps), timeline, kind=lit(True), depth=len(steps) - 1
            )
            .withColumns(
                {
                    "_fits": is_match,
                    **{name: lag(event, offsets[name]).over(window) for name in steps},
                }
            )
            .where(
                col(IS_OWN_ROW_COL)
                & col("_fits")
                & (end_ts <= deadline if inclusive else end_ts < deadline)
            )
            .select(*timeline.key, *steps)
        )

    return apply_by_time_slice(
        events, match_in_slice, f"{last_step}.ts", look_back=within
    )


def find_transitions(
    events: DataFrame, timeline: Timeline, value_col: str, max_gap: int
) -> DataFrame:
    """Find changes in ``value_col`` between consecutive events at most ``max_gap`` seconds apart in a batch DataFrame.

    Returns the key, and the old and new values as ``src`` and ``dst``. Duplicate rows do not affect the result.
    """
    projected = events.select(
        *dict.fromkeys([*timeline.key, *timeline.order, value_col])
    )
    pair_steps = {"before": lit(True), "after": lit(True)}
    return (
        match_consecutive(
            projected.distinct(), timeline, pair_steps, max_gap, inclusive=True
        )
        .select(
            *timeline.key,
            col(f"before.{value_col}").alias("src"),
            col(f"after.{value_col}").alias("dst"),
        )
        .where(col("src") != col("dst"))
    )


def match_followed_by(
    events: DataFrame,
    timeline: Timeline,
    is_start: Column,
    is_end: Column,
    within: int,
    *,
    merge_copies: bool = False,
) -> Rows:
    """Match each ``is_start`` event to the next ``is_end`` event for its key, in a batch or streaming DataFrame.

    Intervening events are skipped, and one end event matches all pending starts. Returns each start event with
    its ``deadline``, the struct ``match``, which is null unless the end occurred before the deadline, and
    ``decided_at``: the match time, or the deadline if unmatched, after which a stream emits the row.
    If ``merge_copies`` is set, rows are deduplicated on all columns.
    """

    def match_in_slice(df: DataFrame) -> DataFrame:
        return (
            match_asof_forward(df, timeline, is_start, {"match": is_end})
            .withColumn("deadline", add_seconds("ts", within))
            .withColumn("match", when(col("match.ts") < col("deadline"), col("match")))
            .withColumn("decided_at", coalesce("match.ts", "deadline"))
        )

    return apply_by_time_slice(
        events.where(is_start | is_end),
        match_in_slice,
        "decided_at",
        look_back=within,
        merge_copies=merge_copies,
    )


def match_asof_backward(
    events: DataFrame,
    timeline: Timeline,
    condition: Column,
    targets: Mapping[str, Column],
) -> DataFrame:
    """Perform a backward as-of match with unbounded lookback.

    Returns the events that satisfy ``condition``. Each entry in ``targets`` adds a struct column with the
    key's latest preceding event that satisfies that entry's predicate, or null if there is none.
    """
    is_target = _any_flag(targets)
    relevant = _with_flags(events, {"_subject": condition, **targets}).where(
        _flag_col("_subject") | is_target
    )
    preceding = timeline.window(SEGMENT_COL).rowsBetween(Window.unboundedPreceding, -1)
    event = _event_struct(events, timeline)
    return (
        with_lookback_rows(
            relevant, timeline, kind=when(is_target, struct(*map(_flag_col, targets)))
        )
        .withColumns(
            {
                name: last(when(_flag_col(name), event), ignorenulls=True).over(
                    preceding
                )
                for name in targets
            }
        )
        .where(col(IS_OWN_ROW_COL) & _flag_col("_subject"))
        .select(*events.columns, *targets)
    )


def match_asof_forward(
    events: DataFrame,
    timeline: Timeline,
    condition: Column,
    targets: Mapping[str, Column],
) -> DataFrame:
    """Perform a forward as-of match: like :func:`match_asof_backward`, but with the next event for each target."""
    return match_asof_backward(events, timeline.reversed(), condition, targets)


def _event_struct(events: DataFrame, timeline: Timeline) -> Column:
    return struct(*(name for name in events.columns if name not in timeline.key))


def _with_flags(events: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    return events.withColumns(
        {f"_is_{name}": condition for name, condition in conditions.items()}
    )


def _flag_col(name: str) -> Column:
    return col(f"_is_{name}")


def _any_flag(names: Iterable[str]) -> Column:
    return reduce(or_, map(_flag_col, names))
