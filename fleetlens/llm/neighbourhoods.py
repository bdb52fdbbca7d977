"""Co-locate bucket members for pairwise comparison without enumerating the pairs.

Similar texts share many buckets and would be shuffled to each one. To avoid this, overlapping
buckets are merged into *neighbourhoods*, which hold each member once. Large neighbourhoods are then
split into blocks, and each pair of blocks forms a *tile*: a unit of work of bounded size. Each pair
in a bucket is compared in exactly one tile of that bucket's neighbourhood, unless both members are
already resolved (``settled``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.session import materialize

TILE_KEY = ("anchor", "low_block", "high_block")


def assign_neighbourhoods(memberships: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each remaining bucket's ``members`` count and ``anchor``.

    The anchor identifies the bucket's neighbourhood and is the minimum member of all overlapping
    buckets. Stopping after one hop prevents long chains of buckets from merging.
    """
    bucket_stats = (
        memberships.groupBy("bucket")
        .agg(F.min("member").alias("lowest"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    members = materialize(
        memberships.join(prepare_for_skew_join(bucket_stats), "bucket")
    )
    min_neighbours = members.groupBy("member").agg(F.min("lowest").alias("nearest"))
    anchors = (
        members.join(min_neighbours, "member")
        .groupBy("bucket")
        .agg(F.min("nearest").alias("anchor"))
    )
    return members.drop("lowest").join(prepare_for_skew_join(anchors), "bucket")


def in_blocks(members: DataFrame, load: Column) -> DataFrame:
    """Hash each ``member`` to a ``block`` and add its ``anchor``'s block count as ``blocks``.

    ``load`` is the fraction of a block that the member occupies. ``members`` is read twice.
    """
    block_counts = members.groupBy("anchor").agg(
        ceil(F.sum(least(load, lit(1)))).alias("blocks")
    )
    return (
        members.join(
            materialize(block_counts.filter(col("blocks") > 1)), "anchor", "left"
        )
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("member"), col("blocks")))
    )


def in_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Replicate each member to every tile (``TILE_KEY``) that includes its ``block``.

    Diagonal tiles compare members within one block; other tiles compare only across their two
    blocks. ``settled`` members need no comparison with each other, so they get separate blocks,
    numbered last. With few unresolved members there are only about as many tiles as blocks, and
    with none there are no tiles. ``members`` is read twice.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, least(load, lit(1))).otherwise(0)))

    is_settled = col("settled")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    block_counts = members.groupBy("anchor").agg(
        count_blocks(~is_settled).alias("open_blocks"),
        count_blocks(is_settled).alias("settled_blocks"),
    )
    member_hash = xxhash64("member")
    num_tiles = when(is_settled, open_blocks).otherwise(open_blocks + settled_blocks)
    block = when(is_settled, open_blocks + pmod(member_hash, settled_blocks)).otherwise(
        pmod(member_hash, open_blocks)
    )
    return (
        members.join(materialize(block_counts.filter(open_blocks > 0)), "anchor")
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
    )
