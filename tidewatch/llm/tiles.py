"""Tiled pairwise comparison of the rows in each cell, keeping task size bounded regardless of cell size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, combinations_with_replacement, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidewatch.llm.tasks import distribute_package
from tidewatch.operators.joins import join_lookup
from tidewatch.session import materialize

# Compares a batch of resident rows with another batch from the same cell. A self-comparison gets the same object twice.
Comparison = Callable[[pa.Table, pa.Table], pa.Table]

STEP_ROWS = 1024


def compare_in_tiles(
    members: DataFrame,
    compare: Comparison,
    schema: str,
    block_rows: int,
    *,
    among_residents: bool = True,
    step_rows: int = STEP_ROWS,
    order: str = "node",
) -> DataFrame:
    """Compare each resident (non-``visitor``) row with each ``visitor`` row in the same ``cell`` exactly once.

    If ``among_residents`` is set, each pair of residents is also compared once.

    Residents and visitors are hash-partitioned by ``node`` into blocks of about ``block_rows`` rows. Data is
    shuffled by tile (a pair of blocks), so a skewed cell is spread across the cluster. Pairs are materialized
    only as matrices inside ``compare``, which receives ``step_rows`` rows of each block at a time, sorted by
    ``order``, and should return at most a few rows per input row.
    """
    is_visitor = col("visitor")

    def count_blocks(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / block_rows), lit(1)).cast("int")

    counts = members.groupBy("cell").agg(
        count_blocks(~is_visitor).alias("_homes"),
        count_blocks(is_visitor).alias("_guests"),
    )
    skewed_cells = materialize(
        counts.where("_homes > 1 OR _guests > 1"), "crowded-cells"
    )
    resident_blocks, visitor_blocks = (
        coalesce(name, lit(1)) for name in ("_homes", "_guests")
    )
    salt = xxhash64("node", "cell")
    block_id = (
        when(is_visitor, resident_blocks + pmod(salt, visitor_blocks))
        .otherwise(pmod(salt, resident_blocks))
        .cast("int")
    )
    paired_block_ids = when(
        is_visitor, sequence(lit(0), resident_blocks - 1)
    ).otherwise(
        sequence(
            lit(0) if among_residents else resident_blocks,
            resident_blocks + visitor_blocks - 1,
        )
    )
    # A block's self-comparison runs in its tile with the first visitor block, so an unskewed cell needs only one tile.
    tiled = (
        join_lookup(members, skewed_cells, ["cell"], "left")
        .withColumns({"_block": block_id, "_homes": resident_blocks})
        .withColumn("_partner", explode(array_remove(paired_block_ids, col("_block"))))
        .withColumns(
            {
                "_low": least("_block", "_partner"),
                "_high": greatest("_block", "_partner"),
            }
        )
        .drop("_partner", "_guests")
    )

    def split_block(block: pa.Table) -> list[pa.Table]:
        sorted_block = block.sort_by(order).combine_chunks()
        return [
            sorted_block.slice(start, step_rows)
            for start in range(0, len(block), step_rows)
        ]

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        is_low_block = pc.equal(tile["_block"], tile["_low"])
        resident_batches = split_block(tile.filter(is_low_block))
        batch_pairs = product(
            resident_batches, split_block(tile.filter(pc.invert(is_low_block)))
        )
        if among_residents and tile["_high"][0] == tile["_homes"][0]:
            batch_pairs = chain(
                batch_pairs, combinations_with_replacement(resident_batches, 2)
            )
        for left, right in batch_pairs:
            yield from compare(left, right).to_batches()

    distribute_package(members.sparkSession)
    return tiled.groupBy("cell", "_low", "_high").applyInArrow(compare_tile, schema)
