"""Interleave sources in target proportions using proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks, and the mix is a sequence of slots that hold one block each.
Block ``k`` of a source with weight ``w`` is released at slot ``floor(k / w)`` and due before
``ceil((k + 1) / w)``. Each slot is assigned the released block with the earliest deadline. This keeps every
source less than one block from its target share after any number of slots.

With integer weights the schedule is periodic, and the period is the sum of the weights. Only one period is
therefore computed, split into pages of consecutive slots that are filled in parallel, and blocks are joined
to it to get their slots. The implementation uses only Spark SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tidewatch.llm.spans import let
from tidewatch.operators.joins import join_lookup
from tidewatch.session import get_shuffle_partitions, materialize

# Maximum sum of explicit weights in lowest terms, since their sources become literals in the query plan.
MAX_PARTS = 10_000

# Slots per page equal the number of sources, clamped to these bounds. The bounds do not affect results.
PAGE_SLOTS = (1_000, 100_000)

# Appending to an array copies it, so a page is filled in batches of this many slots.
RUN_SLOTS = 100

# Hash ranges per shuffle partition used to rank a source's rows, so a skewed source spreads across all tasks.
RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixtureWeights:
    """Integer weights (``parts``) for named sources. Unlisted and null sources share the ``rest`` weight."""

    parts: Mapping[str, int]
    rest: int = 0

    def quotas(self) -> list[int]:
        """Return the slots per period for each named source in alphabetical order, followed by ``rest``."""
        weights = [*(self.parts[name] for name in sorted(self.parts)), self.rest]
        if min(weights) < 0 or not 0 < sum(weights) <= MAX_PARTS * math.gcd(*weights):
            raise ValueError(
                f"Parts cannot be negative, and in lowest terms must add up to 1 to {MAX_PARTS}."
            )
        divisor = math.gcd(*weights)
        return [weight // divisor for weight in weights]

    def lane(self, source: Column) -> Column:
        entries = chain.from_iterable(
            (name, index) for index, name in enumerate(sorted(self.parts))
        )
        index_by_source = create_map(*map(lit, entries)).cast("map<string, int>")
        return coalesce(
            try_element_at(index_by_source, source.cast("string")), lit(len(self.parts))
        )

    def shares(self, block_counts_df: DataFrame, block_size: int) -> DataFrame:
        """Add the ``quota`` of slots per period for each source key (``lane``). Each is its own group (``team``)."""
        return block_counts_df.withColumns(
            {"quota": lit(self.quotas())[col("lane")].cast("long"), "team": col("lane")}
        )


@dataclass(frozen=True)
class MixtureWeightsTable:
    """A table of the target ``amount`` per ``source``. Null is a valid source; unlisted sources are excluded."""

    amounts: DataFrame

    def lane(self, source: Column) -> Column:
        return coalesce(concat(lit("="), source.cast("string")), lit(""))

    def shares(self, block_counts_df: DataFrame, block_size: int) -> DataFrame:
        """Add the amount in blocks as ``quota`` per source key (``lane``). Equal quotas share a group (``team``)."""
        quota = _blocks(col("amount"), block_size)
        quotas_df = self.amounts.select(
            self.lane(col("source")).alias("lane"), quota.alias("quota")
        )
        return block_counts_df.join(quotas_df, "lane").withColumn("team", col("quota"))


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> MixtureWeightsTable:
    """Compute weights that downsample large sources, so no ``source`` dominates and none needs upsampling.

    A source of ``x`` times the average size is capped at ``x ** exponent`` times the average. Its weight is
    its share of the blocks needed for these amounts, with a partial block taking a full slot. All sources
    therefore reach their targets together, and sources of at most the average size are kept in full.
    """
    sizes_df = docs.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(_row_size(size)).alias("size")
    )
    sizes_df = materialize(sizes_df, "source-sizes")
    avg_size = sizes_df.agg(avg("size")).first()[0] or 1
    target_size = least(
        "size", ceil(F.pow(col("size") / avg_size, exponent) * avg_size)
    )
    return MixtureWeightsTable(sizes_df.select("source", target_size.alias("amount")))


def schedule_sources(
    docs: DataFrame,
    weights: MixtureWeights | MixtureWeightsTable,
    block_size: int = 4,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in a mix that interleaves rows by ``source``.

    A block is ``block_size`` documents, or that many units of ``size``, such as tokens. A document belongs
    to the block in which it starts, and a source's last block may be partial. The added columns are
    ``target_weight``, the ``block`` index within the source, its ``release``, ``deadline`` and ``slot``, the
    sort key ``position``, and ``in_mix``. The mix ends at the first slot whose source is exhausted, since the
    weights cannot be maintained beyond it; later rows have a slot but are not ``in_mix``.

    A zero-weight source gets no slots, and the weight of an empty source is redistributed among the others.
    Each source is shuffled and distributed across tasks by a hash of ``doc_id``. Rows with duplicate or null
    IDs get distinct but adjacent positions and are processed in one task. A size that is null or below one
    counts as one. Document text is not read. Empty input produces empty output.
    """
    num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    hashed_df = docs.select(
        struct("*").alias("doc"),
        weights.lane(col("source")).alias("lane"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        _row_size(size).alias("size"),
    ).withColumn("range", shiftright("draw", 64 - num_ranges.bit_length()))
    size_col = col("size")
    range_totals_df = hashed_df.groupBy("lane", "range").agg(
        F.sum(size_col).alias("size")
    )
    range_offset = (
        F.sum(size_col).over(Window.partitionBy("lane").orderBy("range")) - size_col
    )
    range_totals_df = materialize(
        range_totals_df.withColumn("earlier", range_offset), "source-ranges"
    )

    block_counts_df = range_totals_df.groupBy("lane").agg(
        _blocks(F.sum(size_col), block_size).alias("blocks")
    )
    member = row_number().over(Window.partitionBy("team").orderBy("lane")) - 1
    sources_df = materialize(
        weights.shares(block_counts_df, block_size)
        .where("quota > 0")
        .withColumn("member", member),
        "mix-lanes",
    )
    groups_df = materialize(
        sources_df.groupBy("team", "quota").agg(count("*").alias("members")),
        "mix-teams",
    )
    period, num_sources = (
        total or 0 for total in sources_df.agg(F.sum("quota"), count("*")).first()
    )
    schedule_df = materialize(
        _schedule_first_period(
            groups_df, period, min(max(num_sources, PAGE_SLOTS[0]), PAGE_SLOTS[1])
        ),
        "mix-period",
    )

    def with_slot(blocks_df: DataFrame) -> DataFrame:
        return (
            join_lookup(blocks_df, sources_df.drop("blocks"), ["lane"], "left")
            .withColumn("turn", col("block") % col("quota"))
            .join(schedule_df, ["team", "member", "turn"], "left")
            .withColumn(
                "slot",
                _integer_divide(col("block"), col("quota")) * period + col("slot"),
            )
        )

    first_missing_blocks_df = sources_df.select("lane", col("blocks").alias("block"))
    end_slot = with_slot(first_missing_blocks_df).agg(F.min("slot")).first()[0] or 0

    range_window = (
        Window.partitionBy("lane", "range")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assigned_df = with_slot(
        hashed_df.withColumn("within", F.sum(size_col).over(range_window) - size_col)
        .join(range_totals_df.drop("size"), ["lane", "range"])
        .withColumn("offset", col("earlier") + col("within"))
        .withColumn("block", _integer_divide(col("offset"), lit(block_size)))
    )
    block = col("block")
    quota = col("quota")
    slot = col("slot")
    output_cols = {
        "target_weight": zeroifnull(try_divide(quota, lit(period))),
        "block": block,
        "release": _release_slot(block, quota, period),
        "deadline": _deadline(block, quota, period),
        "slot": slot,
        "position": slot * block_size + col("offset") % block_size,
        "in_mix": coalesce(slot < end_slot, lit(False)),
    }
    doc = col("doc")
    for name, value in output_cols.items():
        doc = doc.withField(name, value)
    return assigned_df.select(doc.alias("doc")).select("doc.*")


def mix_sources(
    docs: DataFrame,
    weights: MixtureWeights | MixtureWeightsTable,
    block_size: int = 4,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that :func:`schedule_sources` puts in the mix, in order and with only their input columns."""
    packed_df = docs.select(
        "doc_id", "source", _row_size(size).alias("size"), struct("*").alias("row")
    )
    scheduled_df = schedule_sources(packed_df, weights, block_size, col("size"), seed)
    return scheduled_df.where("in_mix").orderBy("position").select("row.*")


def with_position(mix_df: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` to a mix stored as Parquet, since Spark may read its files in any order.

    Input that is not read directly from files is materialized first. Only the per-file row counts are sorted.
    """
    try:
        metadata = mix_df.metadataColumn("_metadata")
    except AnalysisException:
        return with_position(materialize(mix_df, "mix"))
    rows_df = mix_df.select(
        struct("*").alias("doc"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row"),
    )
    row_counts_df = rows_df.groupBy("file").agg((F.max("row") + 1).alias("rows"))
    file_offset = F.sum("rows").over(Window.orderBy(length("file"), "file")) - col(
        "rows"
    )
    file_offsets_df = materialize(
        row_counts_df.select("file", file_offset.alias("earlier")), "mix-files"
    )
    doc_with_position = col("doc").withField("position", col("earlier") + col("row"))
    return (
        rows_df.join(file_offsets_df, "file")
        .select(doc_with_position.alias("doc"))
        .select("doc.*")
    )


def _row_size(size: Column | None) -> Column:
    one = lit(1).cast("long")
    return one if size is None else greatest(size.cast("long"), one)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _multiply_wide(left: Column, right: Column) -> Column:
    """Multiply two integer columns as decimals to avoid 64-bit overflow."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def _blocks(total_size: Column, block_size: int) -> Column:
    return _integer_divide(total_size + block_size - 1, lit(block_size))


def _release_slot(block: Column, quota: Column, period: int) -> Column:
    return _integer_divide(_multiply_wide(block, lit(period)), quota)


def _deadline(block: Column, quota: Column, period: int) -> Column:
    return _integer_divide(_multiply_wide(block + 1, lit(period)) + quota - 1, quota)


def _schedule_first_period(
    groups_df: DataFrame, period: int, page_slots: int
) -> DataFrame:
    """Compute the first period's ``slot`` for each block (``turn``) of each ``member`` of each group (``team``).

    A page can be filled independently once it is known which blocks were scheduled early, meaning before the
    page although not yet due. Their count follows from the weights, and a trial pass assumes they are the
    highest-priority ones. A block is scheduled only when no higher-priority block is pending, so the number
    of slots given to blocks beyond any deadline equals the maximum shortfall of higher-priority blocks so
    far, and each page's trial finds the maximum within that page. The n-th lowest-priority early block is
    therefore exactly the lowest-priority n-th block across all trials so far.
    """
    page_start = col("first")
    quota = col("quota")
    group_size = col("members")
    page_starts = sequence(
        lit(0).cast("long"), lit(max(period - 1, 0)), lit(page_slots)
    )
    num_partitions = get_shuffle_partitions(groups_df.sparkSession)
    pages_df = (
        groups_df.repartition(num_partitions, "team")
        .withColumn("first", explode(page_starts))
        .withColumn(
            "turn", _integer_divide(_multiply_wide(page_start, quota), lit(period))
        )
        .repartition(num_partitions, "first")
    )
    block_index = col("turn")
    page_window = Window.partitionBy("first")
    num_released = when(
        _release_slot(block_index, quota, period) < page_start, group_size
    ).otherwise(0)
    num_higher_priority = (
        F.sum(num_released).over(
            page_window.orderBy(_deadline(block_index, quota, period), "team")
        )
        - num_released
    )
    free_slots = (
        page_start
        - F.sum(block_index * group_size).over(page_window)
        - num_higher_priority
    )
    estimated_df = pages_df.withColumn(
        "early", least(num_released, greatest(free_slots, lit(0)))
    )
    member = explode(sequence(lit(0), col("early") - 1))
    assumed_early_df = estimated_df.where("early > 0").select(
        page_start, _deadline(block_index, quota, period), "team", member
    )
    trial_df = (
        _fill_page_slots(estimated_df, period, page_slots)
        .select(page_start, "due", "team", "member")
        .union(assumed_early_df)
    )

    priority_key = struct("due", "team", "member")
    early_counts_df = (
        trial_df.withColumn("first", page_start + page_slots)
        .where(col("due") > page_start)
        .withColumn("nth", row_number().over(page_window.orderBy(priority_key.desc())))
        .select(
            "first",
            F.max(priority_key)
            .over(Window.partitionBy("nth").orderBy("first"))["team"]
            .alias("team"),
        )
        .groupBy("first", "team")
        .agg(count("*").alias("early"))
    )
    resolved_df = pages_df.join(
        materialize(early_counts_df, "mix-early"), ["first", "team"], "left"
    ).fillna(0, "early")
    return _fill_page_slots(
        resolved_df.repartition(num_partitions, "first"), period, page_slots
    ).select("team", "member", "turn", "slot")


def _fill_page_slots(pages_df: DataFrame, period: int, page_slots: int) -> DataFrame:
    """Assign a block to each ``slot`` of each page. Deadline ties go to the lowest ``team``, then ``member``.

    At a page's ``first`` slot, each group is at block index ``turn``, and ``early`` is the number of its
    members for which that block is already scheduled.
    """
    empty_schedule = array().cast(
        "array<struct<due: long, team: long, turn: long, member: long>>"
    )

    def build_candidate(group: Column, num_scheduled: Column) -> Column:
        quota = group["quota"]
        group_size = group["members"]
        block_index = _integer_divide(num_scheduled, group_size)
        return struct(
            _deadline(block_index, quota, period).alias("due"),
            group["team"].cast("long").alias("team"),
            block_index.alias("turn"),
            (num_scheduled % group_size).alias("member"),
            _release_slot(block_index, quota, period).alias("release"),
            quota.alias("quota"),
            group_size.alias("members"),
        )

    def fill_slot(state: Column, slot: Column) -> Column:
        def schedule_block(selected: Column) -> Column:
            next_candidate = build_candidate(
                selected,
                selected["turn"] * selected["members"] + selected["member"] + 1,
            )
            candidates = transform(
                state["claims"],
                lambda x: when(x["team"] == selected["team"], next_candidate).otherwise(
                    x
                ),
            )
            block = struct(
                *(
                    selected[name].alias(name)
                    for name in ("due", "team", "turn", "member")
                )
            )
            return struct(
                candidates.alias("claims"),
                concat(state["order"], array(block)).alias("order"),
            )

        return let(
            array_min(F.filter(state["claims"], lambda x: x["release"] <= slot)),
            schedule_block,
        )

    def fill_batch(state: Column, batch_start: Column) -> Column:
        slots = sequence(batch_start, least(batch_start + RUN_SLOTS - 1, last_slot))
        batch_state = aggregate(
            slots, state.withField("order", empty_schedule), fill_slot
        )
        return let(
            batch_state,
            lambda result: result.withField(
                "order", concat(state["order"], result["order"])
            ),
        )

    last_slot = least(col("first") + page_slots, lit(period)) - 1
    initial_candidate = build_candidate(
        struct("team", "quota", "members"), col("turn") * col("members") + col("early")
    )
    initial_state = struct("claims", empty_schedule.alias("order"))
    schedule = aggregate(
        sequence("first", last_slot, lit(RUN_SLOTS)), initial_state, fill_batch
    )["order"]
    return (
        pages_df.groupBy("first")
        .agg(collect_list(initial_candidate).alias("claims"))
        .select("first", posexplode(schedule).alias("place", "block"))
        .select("first", "block.*", (col("first") + col("place")).alias("slot"))
    )
