"""Per-item time series models, fitted with aggregations so that no series is ever collected."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from fleetlens.functions import bands
from fleetlens.functions.clock import DAY, HOUR, floor_to
from fleetlens.functions.kinds import DISK
from fleetlens.operators.reports import filter_by_kind

# Disk usage growing by at most this many percentage points per day is considered steady.
STEADY_SLOPE_THRESHOLD = 0.01

# Smoothing offsets: each hourly mean counts twice for its own hour and once for each adjacent hour.
HOUR_OFFSETS = (-1, 0, 0, 1)


def forecast_disk_usage(
    metrics: DataFrame,
    now: int,
    threshold: float = bands.DISK_CRITICAL,
    min_samples: int = 10,
) -> DataFrame:
    """Fit a linear trend per disk and estimate the days to reach ``threshold`` (null if never)."""
    days = (col("clock") - now) / DAY
    slope = col("slope_per_day")
    level = col("level_now")
    is_growing = slope > STEADY_SLOPE_THRESHOLD
    days_left = when(level >= threshold, 0.0).when(
        is_growing, (threshold - level) / slope
    )
    return (
        filter_by_kind(metrics, DISK)
        .groupBy("itemid", "hostid")
        .agg(
            count("*").alias("samples"),
            regr_slope("valor", days).alias("slope_per_day"),
            regr_intercept("valor", days).alias("level_now"),
        )
        .filter(col("samples") >= min_samples)
        .withColumn("days_to_critical", days_left)
    )


def detect_zscore_anomalies(
    metrics: DataFrame,
    cutoff: int,
    threshold: float = 3.0,
    min_samples: int = 30,
    min_span: int = DAY,
) -> DataFrame:
    """Return samples after ``cutoff`` whose absolute z-score exceeds ``threshold``.

    Each item's baseline is its history up to ``cutoff``. Items are skipped if that baseline has
    too few samples, spans too little time or is constant.
    """
    has_valid_baseline = (
        (count("*") >= min_samples)
        & (F.max("clock") - F.min("clock") >= min_span)
        & (F.max("valor") > F.min("valor"))
    )
    baselines = (
        metrics.filter(col("clock") <= cutoff)
        .groupBy("itemid")
        .agg(
            avg("valor").alias("mean"),
            stddev_samp("valor").alias("deviation"),
            has_valid_baseline.alias("trusted"),
        )
        .filter("trusted")
    )
    z_score = try_divide(col("valor") - col("mean"), col("deviation"))
    return (
        metrics.filter(col("clock") > cutoff)
        .join(baselines, "itemid")
        .select("itemid", "clock", "hostid", "tipo", "valor", z_score.alias("z_score"))
        .filter(F.abs("z_score") > threshold)
    )


def forecast_hourly_usage(
    metrics: DataFrame, start: int, min_hours: int = 72
) -> DataFrame:
    """Forecast each item's hourly mean percentage for 24 hours from an hour-aligned ``start``.

    Each prediction is the median of the item's historical hourly means around that time of day,
    which captures daily seasonality and is robust to spikes. Hours with no history fall back to
    the item's median across hours of the day. Data from ``start`` onwards is excluded from
    training and only populates ``actual``.
    """
    is_history = col("hour") < start
    hourly_means = (
        metrics.filter(col("clock") < start + DAY)
        .groupBy("itemid", floor_to("clock", HOUR).alias("hour"))
        .agg(avg("valor").alias("mean"))
    )
    # Each item now has one row per hour of history, regardless of its sampling rate.
    item_window = Window.partitionBy("itemid")
    offsets = when(is_history, lit(list(HOUR_OFFSETS))).otherwise(lit([0]))
    hour_start = start + pmod(col("hour") + col("shift") * HOUR - start, lit(DAY))
    daily_profiles = (
        hourly_means.withColumn("hours_seen", count_if(is_history).over(item_window))
        .filter(col("hours_seen") >= min_hours)
        .withColumn("shift", explode(offsets))
        .groupBy("itemid", hour_start.alias("hour_start"))
        .agg(
            median(when(is_history, col("mean"))).alias("usual"),
            F.max(when(~is_history, col("mean"))).alias("actual"),
        )
        .groupBy("itemid")
        .agg(
            map_from_entries(
                collect_list(struct("hour_start", struct("usual", "actual")))
            ).alias("hours"),
            median("usual").alias("typical"),
        )
    )
    forecast_hours = sequence(
        lit(start).cast("bigint"), lit(start + DAY - HOUR), lit(HOUR)
    )
    hour_stats = try_element_at("hours", "hour_start")
    prediction = coalesce(hour_stats["usual"], "typical")
    return daily_profiles.withColumn("hour_start", explode(forecast_hours)).select(
        "itemid",
        "hour_start",
        least(greatest(prediction, lit(0.0)), lit(100.0)).alias("predicted"),
        hour_stats["actual"].alias("actual"),
    )
