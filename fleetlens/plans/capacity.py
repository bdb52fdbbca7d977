"""Queries for fleet resource utilization and data ingestion health."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions import bands
from fleetlens.functions.clock import DAY, DEFAULT_NOW
from fleetlens.functions.kinds import CPU, DISK, MEMORY
from fleetlens.operators import audit, inventory, rollups, samples, sketches, thresholds
from fleetlens.operators.joins import prefilter_by_keys
from fleetlens.plans.common import MetricSource, read_metrics
from fleetlens.sources import SourceLike, open_source
from fleetlens.store.graph import Graph


def cpu_bands(spark: SparkSession, source: MetricSource) -> DataFrame:
    """Classify each CPU percentage sample into a band, from idle to saturated."""
    return thresholds.cpu_bands(read_metrics(spark, source, [CPU], percent_only=True))


def capacity_bands(spark: SparkSession, source: MetricSource) -> DataFrame:
    """Classify each memory and disk percentage sample into a band, from healthy to critical."""
    return thresholds.capacity_bands(
        read_metrics(spark, source, [MEMORY, DISK], percent_only=True)
    )


def capacity_alerts(
    spark: SparkSession,
    source: MetricSource,
    min_free_memory: float = bands.FREE_MEMORY_CRITICAL,
    max_used_disk: float = bands.DISK_CRITICAL,
) -> DataFrame:
    """Return samples that breach the free memory or disk usage threshold."""
    metrics = read_metrics(spark, source, [MEMORY, DISK], percent_only=True)
    return thresholds.capacity_alerts(metrics, min_free_memory, max_used_disk)


def cpu_breach_runs(
    spark: SparkSession,
    source: MetricSource,
    threshold: float = bands.CPU_PEAK_THRESHOLD,
    duration: int = thresholds.BREACH_DURATION,
) -> DataFrame:
    """Find runs of consecutive CPU samples above ``threshold`` lasting longer than ``duration``."""
    if isinstance(source, Graph):
        series = read_metrics(spark, source, [CPU], percent_only=True)
        segments = thresholds.breach_pieces(series, threshold, duration)
    else:
        source = open_source(spark, source)
        items = samples.classify_items(source, [CPU], percent_only=True)
        deduplicated = samples.deduplicate_readings(
            prefilter_by_keys(samples.get_readings(source), items, "itemid")
        )
        series = deduplicated.withColumnRenamed("value", "valor")
        item_hosts = samples.prepare_items_for_join(source, items).select(
            "itemid", "hostid"
        )
        segments = thresholds.breach_pieces(series, threshold, duration).join(
            item_hosts, "itemid"
        )
    return thresholds.join_pieces(segments, duration)


def group_health(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW, lookback: int = DAY
) -> DataFrame:
    """Summarize CPU, memory and disk health per host group."""
    source = open_source(spark, source)
    metrics = read_metrics(spark, source, since=now - lookback, percent_only=True)
    health = rollups.compute_group_health(
        metrics, inventory.get_group_memberships(source).distinct()
    )
    return health.join(source.groups, "groupid", "left_semi")


def busiest_hosts_per_tag(
    spark: SparkSession,
    source: SourceLike,
    now: int = DEFAULT_NOW,
    lookback: int = DAY,
    limit: int = 3,
) -> DataFrame:
    """Return the top ``limit`` active hosts by mean CPU usage for each tag."""
    source = open_source(spark, source)
    metrics = read_metrics(spark, source, [CPU], now - lookback, percent_only=True)
    tags = inventory.to_tag_pairs(inventory.get_active_host_tags(source))
    return rollups.get_busiest_hosts_per_tag(metrics, tags, limit)


def approx_metric_percentiles(spark: SparkSession, source: MetricSource) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of CPU, memory and disk per host."""
    return sketches.estimate_percentiles(read_metrics(spark, source, percent_only=True))


def silent_items(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW, lookback: int = DAY
) -> DataFrame:
    """Find numeric items on active hosts that are missing from reports for lack of recent data."""
    return samples.find_silent_items(open_source(spark, source), now, lookback)


def approx_daily_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate distinct reporting items and hosts per day, and items over the trailing week."""
    source = open_source(spark, source)
    return sketches.estimate_daily_coverage(samples.get_readings(source), source.items)


def approx_flooding_items(
    spark: SparkSession, source: SourceLike, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: items that account for at least ``share`` of a day's raw history rows."""
    source = open_source(spark, source)
    history_tables = (source.history_float, source.history_uint)
    return sketches.find_flooding_items(
        audit.union_all(df.drop("value") for df in history_tables), share
    )
