"""Running aggregates over ordered groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from fleetlens.functions.clock import floor_to
from fleetlens.session import materialize


@dataclass(frozen=True)
class AssociativeAggregate:
    """An associative aggregate with a null-safe function to combine two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = AssociativeAggregate(
    F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
)
MIN = AssociativeAggregate(F.min, least)
MAX = AssociativeAggregate(F.max, greatest)


def with_preceding_aggregate(
    rows: DataFrame,
    output_col: str,
    aggregator: AssociativeAggregate,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over all preceding rows with the same keys.

    Equivalent to a window over the preceding rows, but avoids sorting each group in a single task.
    Rows are range-partitioned by ``keys`` and ``order_by``, which splits even a group that holds
    all rows. Each partition computes its own window and combines it with the aggregate of earlier
    partitions. With no ``keys``, the whole table is one group. ``order_by`` must not have ties
    within a group.
    """
    columns = rows.columns
    keys = ["_all", *keys]
    # Range bounds are sampled, so materialize to keep the partitions identical in both passes.
    partitioned = materialize(
        rows.withColumn("_all", lit(True))
        .repartitionByRange(*keys, *order_by)
        .withColumn("_slice", spark_partition_id())
    )

    def build_preceding_window(
        window_keys: Sequence[str], window_order: Sequence[Column | str]
    ):
        window = Window.partitionBy(*window_keys).orderBy(*window_order)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    prefix_aggregates = (
        partitioned.groupBy(*keys, "_slice")
        .agg(aggregator.aggregate(value).alias("_total"))
        .withColumn(
            "_carried",
            aggregator.aggregate(col("_total")).over(
                build_preceding_window(keys, ["_slice"])
            ),
        )
        .filter(col("_carried").isNotNull())
    )
    local_aggregate = aggregator.aggregate(value).over(
        build_preceding_window([*keys, "_slice"], order_by)
    )
    # Only one group can span a partition boundary, so at most one row per partition is broadcast.
    return (
        partitioned.withColumn("_within", local_aggregate)
        .join(broadcast(prefix_aggregates), [*keys, "_slice"], "left")
        .select(
            *columns,
            aggregator.combine(col("_carried"), col("_within")).alias(output_col),
        )
    )


def assign_time_blocks(rows: DataFrame, block_seconds: int, lookback: int) -> DataFrame:
    """Assign rows to a time ``block`` for windows that look back at most ``lookback`` seconds.

    Rows near the end of a block are duplicated into the next with ``home`` set to false, so a window
    partitioned by block has its full lookback. ``lookback`` must not exceed ``block_seconds``.
    """
    block_start = floor_to("clock", block_seconds)
    blocks = sequence(
        block_start, floor_to(f"clock + {lookback}", block_seconds), lit(block_seconds)
    )
    return rows.withColumn("block", explode(blocks)).withColumn(
        "home", col("block") == block_start
    )
