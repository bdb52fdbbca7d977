"""Pair each document with the next one without moving the corpus into a single partition.

Ids are split into balanced ranges that each start at an existing id. The first document of a range
is replicated into the previous range, where it sorts last, so ``lead`` can run on each range
independently. This takes one shuffle and collects only one id per range to the driver.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    pmod,
    split,
    when,
)

from fleetlens.functions.ranges import LOWEST
from fleetlens.llm.corpus import temp_column_name

RANGES_PER_TASK = 8
MAX_RANGES = 100_000


def with_next_value(docs: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the next row's ``input_col`` by ``doc_id``, wrapping at the end.

    Null ids sort first, and ties are ordered by ``input_col``. A single row gets its own value.
    All rows and other columns are preserved, and empty input returns an empty DataFrame.
    """
    key = coalesce(col("doc_id").cast("long"), lit(LOWEST))
    starts = _compute_range_starts(docs.select(key.alias("key")))
    range_col, replica_col, partition_col = (temp_column_name() for _ in range(3))
    is_range_start = key == _array_literal(starts, "long")[col(range_col)]
    replica_flags = when(is_range_start, array(lit(0), lit(1))).otherwise(array(lit(0)))
    window = Window.partitionBy(partition_col).orderBy(replica_col, key, input_col)
    return (
        docs.withColumn(range_col, _find_range_index(starts, key))
        .withColumn(replica_col, explode(replica_flags))
        .withColumn(
            partition_col, pmod(col(range_col) - col(replica_col), lit(len(starts)))
        )
        .withColumn(output_col, lead(input_col).over(window))
        .filter(col(replica_col) == 0)
        .drop(range_col, replica_col, partition_col)
    )


def _compute_range_starts(keys_df: DataFrame) -> list[int]:
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(MAX_RANGES, RANGES_PER_TASK * num_partitions)
    probabilities = _array_literal(
        [n / num_ranges for n in range(num_ranges)], "double"
    )
    quantiles = keys_df.agg(
        percentile_approx("key", probabilities, 10 * num_ranges)
    ).first()[0]
    if not quantiles:
        return [LOWEST]
    # Quantiles are rounded to doubles, so round each one up to an existing id.
    starts_df = keys_df.groupBy(_find_range_index(quantiles, col("key"))).agg(
        F.min("key").alias("first")
    )
    return sorted(row["first"] for row in starts_df.collect())


def _array_literal(values: list, element_type: str) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def _find_range_index(starts: list[int], key: Column) -> Column:
    """Binary search for the index of the last start <= ``key``, or 0 if there is none."""
    starts_array = _array_literal(starts, "long")
    steps = array(*(lit(1 << bit) for bit in reversed(range(len(starts).bit_length()))))
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(starts_array, idx + step) <= key, idx + step
        ).otherwise(idx),
    )
