"""Index high-CPU runs as intervals, to look up the runs affected by a changed day.

Time gaps do not break a run, so a day's segments may merge with segments arbitrarily far away.
An *interval* extends from one segment that starts a new run to the next, and may hold any number of
samples, including none. It is keyed by its first segment (``from_day``, ``from_piece``) and ends on
the day the next interval starts (``to_day``). An item's intervals cover the full range between the
sentinel bounds ``DAWN`` and ``DUSK``, so every day falls in at least one. Segments are the rows
produced by ``thresholds.breach_pieces``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    isnull,
    lead,
    lit,
    when,
    zeroifnull,
)

DAWN, DUSK = -(2**62), 2**62

ITEM_DAY_KEY = ["itemid", "day_start"]


def find_affected_intervals(intervals: DataFrame, changed_days: DataFrame) -> DataFrame:
    """Return the intervals that each item's ``changed_days`` could extend, shorten or split."""
    return _semi_join_by_item(
        intervals, changed_days, expr("day_start BETWEEN from_day AND to_day")
    )


def find_affected_segments(
    segments: DataFrame, intervals: DataFrame, changed_days: DataFrame
) -> DataFrame:
    """Return segments on ``changed_days``, plus those on other days belonging to ``intervals``."""
    starts_interval = "day_start = from_day AND piece = from_piece"
    continues_interval = "piece = 0 AND day_start > from_day AND day_start <= to_day"
    unchanged = segments.join(changed_days, ITEM_DAY_KEY, "left_anti")
    matched = _semi_join_by_item(
        unchanged, intervals, expr(f"({starts_interval}) OR ({continues_interval})")
    )
    return segments.join(changed_days, ITEM_DAY_KEY, "left_semi").unionByName(matched)


def rebuild_intervals(
    segments: DataFrame, old_intervals: DataFrame, changed_days: DataFrame
) -> DataFrame:
    """Compute replacements for the ``old_intervals`` affected by ``changed_days``.

    ``old_intervals`` comes from ``find_affected_intervals`` and ``segments`` from
    ``find_affected_segments``. ``first_day`` and ``last_day`` give the day range of an interval's
    segments, and are null if it has none.
    """
    new_items = (
        changed_days.select("itemid")
        .distinct()
        .join(old_intervals, "itemid", "left_anti")
    )
    unbounded_items = new_items.union(
        old_intervals.filter(col("from_day") == DAWN).select("itemid")
    )
    # If an old interval ends on an unchanged day, its successor is kept and bounds the new ones.
    upper_bounds = old_intervals.selectExpr("itemid", "to_day AS day_start").join(
        changed_days, ITEM_DAY_KEY, "left_anti"
    )
    sentinels = unbounded_items.selectExpr(
        "itemid", f"{DAWN} AS day_start", "false AS fence"
    ).unionByName(upper_bounds.withColumn("fence", lit(True)))
    item_window = Window.partitionBy("itemid").orderBy(
        "day_start", "piece", desc("fence")
    )
    segment_day = when(isnull("fence"), col("day_start"))
    next_start = lead("from_day", 1, DUSK).over(
        Window.partitionBy("itemid").orderBy("number")
    )
    return (
        segments.unionByName(
            sentinels.withColumn("piece", lit(1)), allowMissingColumns=True
        )
        .withColumn("number", count_if(col("piece") > 0).over(item_window))
        .groupBy("itemid", "number")
        .agg(
            F.min("day_start").alias("from_day"),
            F.max("piece").alias("from_piece"),
            F.min(segment_day).alias("first_day"),
            F.max(segment_day).alias("last_day"),
            F.min("start_clock").alias("start_clock"),
            F.max("end_clock").alias("end_clock"),
            zeroifnull(F.sum("amostras")).alias("amostras"),
            count_if("fence").alias("fences"),
        )
        .withColumn("to_day", next_start)
        .filter("fences = 0")
        .drop("number", "fences")
    )


def _semi_join_by_item(
    rows: DataFrame, other: DataFrame, condition: Column
) -> DataFrame:
    """Left semi join ``rows`` to ``other`` on ``itemid`` and ``condition``."""
    other = other.withColumnRenamed("itemid", "partner")
    return rows.join(other, (col("itemid") == col("partner")) & condition, "left_semi")
