"""Track the ids not yet seen from a source as a persisted set of ranges.

Ids increase as rows are recorded, but they arrive out of order: transactions commit late, and files
are delivered out of sequence. A high-water mark alone would miss such rows, so the gaps below it
are also tracked, with no expiry. The set is stored by *block*, a fixed-size id range, which bounds
row size and lets ids be matched to ranges with an equi-join. A block with no row is entirely unseen.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    inline,
    isnull,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_add,
)

from fleetlens.functions.ranges import HIGHEST, LOWEST, Range, coalesce_ranges
from fleetlens.operators.joins import with_join_hint
from fleetlens.operators.ordered import MAX, with_preceding_aggregate
from fleetlens.store.revisions import (
    REVISION_COLUMNS,
    append_revision,
    lookup_current_rows,
    read_current_rows,
)
from fleetlens.store.tables import Partitioning, Store, Table

BLOCK_BITS = 10
BLOCK_IDS = 1 << BLOCK_BITS

# Approximate cap on the number of ranges requested from a source, which bounds driver memory.
MAX_LISTED_IDS = 1 << 14


def make_block_table(name: str, **columns: str) -> Table:
    """Define a revision table keyed by ``block`` with the given ``columns``."""
    partitioning = Partitioning(
        "part", "bigint", lambda: expr("pmod(shiftright(block, 14), 4096)")
    )
    return Table(
        name,
        dict(block="bigint", **columns, **REVISION_COLUMNS),
        ("block",),
        partitioning,
        ("block",),
    )


def make_unseen_table(name: str) -> Table:
    """Define a block table whose ``ranges`` are disjoint, sorted and relative to the block start."""
    return make_block_table(name, ranges="array<struct<low:int,high:int>>")


class UnseenIds:
    """Tracks the unseen values of an id ``column``.

    All ids are initially unseen. Input DataFrames must yield the same rows on every evaluation.
    """

    def __init__(self, store: Store, table: Table, column: str):
        self._store = store
        self._table = table
        self._block = shiftright(column, BLOCK_BITS).alias("block")
        self._offset = col(column).bitwiseAND(BLOCK_IDS - 1).cast("int")

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose id is unseen as of this call."""
        joined_df = self._with_ranges(
            rows.select("*", self._block), self._blocks_of(rows)
        )
        is_unseen = isnull("offsets") | array_contains("offsets", self._offset)
        return joined_df.filter(is_unseen).select(*rows.columns)

    def strike_off(self, rows: DataFrame) -> None:
        """Mark the ids in ``rows`` as seen. Only changed blocks are written.

        Each id splits its range, adding an upper bound at id - 1 and a lower bound at id + 1. The
        sorted lower and upper bounds are then zipped, and empty ranges are dropped.
        """
        blocks = rows.groupBy(self._block).agg(collect_set(self._offset).alias("ids"))
        lows = concat("ranges.low", transform("ids", lambda offset: offset + 1))
        highs = concat("ranges.high", transform("ids", lambda offset: offset - 1))
        pairs = arrays_zip(
            sort_array(lows).alias("low"), sort_array(highs).alias("high")
        )
        changed_blocks = (
            self._with_ranges(blocks, self._blocks_of(rows))
            .withColumn("ids", coalesce(array_intersect("ids", "offsets"), "ids"))
            .filter(size("ids") > 0)
            .select(
                "block",
                F.filter(pairs, lambda pair: pair.low <= pair.high).alias("ranges"),
            )
        )
        append_revision(self._store, self._table, changed_blocks)

    def gaps(self) -> DataFrame:
        """Return the ``low`` and ``high`` bounds of every unseen range between two seen ids."""
        paired_df = with_preceding_aggregate(
            self._turns(), "low", MAX, col("id"), [], ["id"]
        )
        return paired_df.filter("step < 0 AND low IS NOT NULL").selectExpr(
            "low", "id - 1 AS high"
        )

    def listed(self, limit: int = MAX_LISTED_IDS) -> list[Range]:
        """Return the sorted unseen ranges to request from a source.

        If there are more than ``limit``, ids are split into about ``limit`` equal-width buckets and
        the ranges within each are merged. The result then includes some seen ids, which ``among``
        filters out.
        """
        if not self._store.folders(self._table):
            return [(LOWEST, HIGHEST)]
        boundaries = self._turns()
        count, min_id, max_id = boundaries.agg(
            F.count("*"), F.min("id"), F.max("id")
        ).first()
        bucket_bits = (
            0
            if count <= 2 * limit
            else min(63, ((max_id - min_id) // limit).bit_length())
        )
        buckets = boundaries.groupBy(shiftright("id", bucket_bits).alias("zone")).agg(
            F.min("id").alias("first"), F.max(struct("id", "step")).alias("last")
        )
        buckets = sorted(buckets.collect())
        stops = [*(bucket.first for bucket in buckets[1:]), HIGHEST + 1]
        seen = [
            (bucket.last.id, stop)
            for bucket, stop in zip(buckets, stops)
            if bucket.last.step < 0
        ]
        lows = [LOWEST, *(stop for _, stop in seen)]
        highs = [*(start - 1 for start, _ in seen), HIGHEST]
        return [(low, high) for low, high in zip(lows, highs) if low <= high]

    def has_few_gaps(self, limit: int) -> bool:
        """Return whether any id has been seen and the unseen ids form at most ``limit`` ranges."""
        return (
            bool(self._store.folders(self._table)) and self._turns().count() < 2 * limit
        )

    def listed_in(self, blocks: DataFrame, limit: int = MAX_LISTED_IDS) -> list[Range]:
        """Like ``listed``, but restricted to ``blocks``, whose rows must be deterministic."""
        block_start = shiftleft("block", BLOCK_BITS)
        ranges = (
            self._with_ranges(blocks, blocks)
            .select("block", inline("ranges"))
            .select(
                *((block_start + col(bound)).alias(bound) for bound in ("low", "high"))
            )
        )
        count, min_low, max_low = ranges.agg(
            F.count("*"), F.min("low"), F.max("low")
        ).first()
        if not count:
            return []
        bucket_bits = (
            0
            if count <= limit
            else min(63, ((max_low - min_low) // limit).bit_length())
        )
        buckets = ranges.groupBy(shiftright("low", bucket_bits)).agg(
            F.min("low"), F.max("high")
        )
        return coalesce_ranges(
            ((low, high) for _, low, high in buckets.collect()), limit
        )

    def _blocks_of(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._block).distinct()

    def _with_ranges(self, df: DataFrame, blocks: DataFrame) -> DataFrame:
        """Add each block's unseen ``ranges`` and, for stored blocks, the ``offsets`` they contain.

        Ranges are expanded once per block, which is far cheaper than checking each range per id.
        """
        offsets = expr("flatten(transform(ranges, gap -> sequence(gap.low, gap.high)))")
        stored_df = lookup_current_rows(self._store, self._table, blocks).withColumn(
            "offsets", offsets
        )
        full_range = expr(f"array(named_struct('low', 0, 'high', {BLOCK_IDS - 1}))")
        joined_df = df.join(with_join_hint(stored_df), "block", "left")
        return joined_df.withColumn("ranges", coalesce("ranges", full_range))

    def _turns(self) -> DataFrame:
        """Return each boundary ``id`` that starts an unseen range (``step`` 1) or a seen one (-1).

        A stored block counts as seen outside its ranges. Steps cancel out where adjacent ranges meet.
        """
        steps = f"""inline(concat(
            array(named_struct('at', 0, 'step', -1), named_struct('at', {BLOCK_IDS}, 'step', 1)),
            transform(ranges, gap -> named_struct('at', gap.low, 'step', 1)),
            transform(ranges, gap -> named_struct('at', gap.high + 1, 'step', -1))
        ))"""
        return (
            read_current_rows(self._store, self._table)
            .selectExpr("block", steps)
            .groupBy(try_add(shiftleft("block", BLOCK_BITS), "at").alias("id"))
            .agg(F.sum("step").alias("step"))
            .filter("step <> 0 AND id IS NOT NULL")
        )
