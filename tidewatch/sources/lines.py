"""Line layouts of the two raw feeds, and parsers that convert their lines to typed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tidewatch.functions.fields import parse_integer, parse_log_time, split_fields
from tidewatch.functions.times import epoch_to_timestamp
from tidewatch.session import cached


@dataclass(frozen=True)
class LineLayout:
    """A delimited format with no header or quoting and at least ``field_count`` fields. Extra fields are ignored.

    Methods take a batch or streaming DataFrame with a ``line`` column. Every line is either accepted or rejected.
    """

    separator: str
    field_count: int
    read_fields: Callable[[list[Column]], dict[str, Column]]
    numbers: tuple[str, ...] = ()

    def accepted(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the parsed fields of the valid lines, followed by ``passthrough_cols``."""
        return _filter_valid(self._parsed(lines), *passthrough_cols)

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the invalid rows with their original columns and a rejection ``reason``.

        The reason is the first match among ``empty``, ``too_few_fields``, ``bad_number`` and ``bad_time``.
        """
        return _filter_invalid(self._parsed(lines))

    @contextmanager
    def sorted_out(
        self, lines: DataFrame, *passthrough_cols: str
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the valid and invalid rows of a batch DataFrame from one scan, cached for the ``with`` block."""
        with cached(self._parsed(lines)) as parsed_df:
            yield _filter_valid(parsed_df, *passthrough_cols), _filter_invalid(
                parsed_df
            )

    def typed_or_rejected(self, lines: DataFrame) -> DataFrame:
        """Add parsed fields to valid lines, and a ``rejected`` struct (original row and reason) to invalid ones."""
        is_valid = isnull("reason")
        rejected_col = when(~is_valid, struct(*lines.columns, "reason")).alias(
            "rejected"
        )
        parsed_df = self._parsed(lines).withColumn(
            "_typed", when(is_valid, col("_typed"))
        )
        return parsed_df.select(*lines.columns, "_typed.*", rejected_col)

    def _parsed(self, lines: DataFrame) -> DataFrame:
        typed_cols = self.read_fields(
            [get("_fields", index) for index in range(self.field_count)]
        )
        reason = when(coalesce("line", lit("")) == "", "empty")
        reason = reason.when(size("_fields") < self.field_count, "too_few_fields")
        for name in self.numbers:
            reason = reason.when(isnull(f"_typed.{name}"), "bad_number")
        return (
            lines.withColumn(
                "_fields", _prevent_inlining(split_fields(col("line"), self.separator))
            )
            .withColumn(
                "_typed",
                _prevent_inlining(
                    struct(*(value.alias(name) for name, value in typed_cols.items()))
                ),
            )
            .withColumn("reason", reason.when(isnull("_typed.ts"), "bad_time"))
            .drop("_fields")
        )


def _filter_valid(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    return parsed_df.where(isnull("reason")).select("_typed.*", *passthrough_cols)


def _filter_invalid(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(isnotnull("reason")).drop("_typed")


def _prevent_inlining(expr: Column) -> Column:
    """Prevent downstream filters from inlining ``expr``, which would parse each line once per predicate."""
    return explode(array(expr))


def _parse_shop_fields(fields: list[Column]) -> dict[str, Column]:
    user, item, category, behavior, epoch_seconds = fields
    return {
        "user_id": parse_integer(user, "bigint"),
        "item_id": parse_integer(item, "bigint"),
        "category_id": parse_integer(category, "int"),
        "behavior": behavior,
        "ts": epoch_to_timestamp(parse_integer(epoch_seconds, "bigint")),
    }


def _parse_request_fields(fields: list[Column]) -> dict[str, Column]:
    ip, _ident, user, time, _zone, method, url = fields
    return {
        "ip": ip,
        "user_id": user,
        "ts": parse_log_time(time),
        "method": method,
        "url": url,
    }


# user,item,category,behavior,epoch seconds
SHOP_LINE = LineLayout(
    ",", 5, _parse_shop_fields, numbers=("user_id", "item_id", "category_id")
)

# ip - user d/M/yyyy:H:m:s zone method url
REQUEST_LINE = LineLayout(" ", 7, _parse_request_fields)
