"""Find and replace text spans in roughly linear time using only Spark SQL functions.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    concat,
    get,
    greatest,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of a non-negative integer array, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, index: combine(value, zeroifnull(get(acc, index - stride))),
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, scan_step
        )

    return let(values, scan)


def to_hash_set(values: Column) -> Column:
    """Group an array of n values into about sqrt(n) hash buckets for :func:`hash_set_contains`."""

    def build_buckets(items: Column) -> Column:
        num_buckets = sqrt(size(items)).cast("int") + 1
        bucket_ids = sequence(lit(0), num_buckets - 1)
        return transform(
            bucket_ids,
            lambda i: F.filter(items, lambda x: pmod(F.hash(x), num_buckets) == i),
        )

    return let(values, build_buckets)


def hash_set_contains(value: Column, buckets: Column) -> Column:
    return array_contains(buckets[pmod(F.hash(value), size(buckets))], value)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans with the matched ``value``."""

    def to_spans(matches: Column) -> Column:
        gaps = split(text, pattern)
        ends = cumulative_scan(
            zip_with(gaps, matches, lambda gap, value: F.length(gap) + F.length(value)),
            operator.add,
        )
        return zip_with(
            matches,
            F.slice(ends, 1, size(matches)),
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)


def split_code_points(text: Column) -> Column:
    """Split text into an array of code points, which unlike a UTF-8 string supports constant-time indexing."""
    return split(text, "")


def between(code_points: Column, start: Column, end: Column) -> Column:
    """Return the substring in ``[start, end)``, or an empty string if ``end <= start``."""
    return array_join(
        F.slice(code_points, start + 1, greatest(end - start, lit(0))), ""
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement(span, length)``. ``spans`` must be sorted by start.

    ``length`` counts the span's code points not covered by earlier spans. Fully covered spans are skipped.
    """

    def rebuild_text(precomputed: Column) -> Column:
        code_points = precomputed["letters"]
        max_ends = precomputed["covered"]

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, index - 1))
            length = span["end"] - greatest(span["start"], prev_end)
            return when(
                length > 0,
                concat(
                    between(code_points, prev_end, span["start"]),
                    replacement(span, length),
                ),
            )

        suffix = between(
            code_points, zeroifnull(array_max(max_ends)), size(code_points)
        )
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(
        struct(
            split_code_points(text).alias("letters"),
            cumulative_scan(spans["end"], greatest).alias("covered"),
        ),
        rebuild_text,
    )
