"""Full-history summaries that need little aggregation state per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from fleetlens.functions.clock import to_utc_date

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# A sketch of 2 ** 14 registers has a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_percentiles(metrics: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 per host and kind; each estimate is an observed value."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx(
        "valor", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return metrics.groupBy("hostid", "tipo").agg(
        count("*").alias("samples"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def count_rows_per_item_and_day(history: DataFrame) -> DataFrame:
    """Count rows per item and UTC day."""
    return history.groupBy(to_utc_date("clock").alias("day"), "itemid").agg(
        count("*").alias("item_rows")
    )


def estimate_daily_coverage(
    readings: DataFrame, items: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Compute daily row counts and approximate distinct counts of reporting items and hosts.

    The trailing week is the union of daily HyperLogLog sketches, so history is scanned only once.
    """
    daily_stats = (
        count_rows_per_item_and_day(readings)
        .join(items.select("itemid", "hostid"), "itemid", "left")
        .groupBy("day")
        .agg(
            F.sum("item_rows").alias("row_count"),
            hll_sketch_agg("itemid", HLL_LG_CONFIG_K).alias("items"),
            hll_sketch_estimate(hll_sketch_agg("hostid", HLL_LG_CONFIG_K)).alias(
                "day_hosts"
            ),
        )
        .withColumn("day_items", hll_sketch_estimate("items"))
    )
    same_day_aggregates = [
        F.max(when(col("later") == 0, col(name))).alias(name)
        for name in ("row_count", "day_items", "day_hosts")
    ]
    return (
        daily_stats.withColumn(
            "later", explode(sequence(lit(0), lit(trailing_days - 1)))
        )
        .groupBy(date_add("day", col("later")).alias("day"))
        .agg(
            *same_day_aggregates,
            hll_sketch_estimate(hll_union_agg("items")).alias("week_items"),
        )
        .filter(col("row_count").isNotNull())
    )


def find_flooding_items(history: DataFrame, min_fraction: float) -> DataFrame:
    """Return the items that account for at least ``min_fraction`` of a day's rows.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    item_counts = count_rows_per_item_and_day(history)
    daily_totals = item_counts.groupBy("day").agg(F.sum("item_rows").alias("day_rows"))
    return item_counts.join(daily_totals, "day").filter(
        col("item_rows") / col("day_rows") >= min_fraction
    )
