"""Fleet reports over host metrics that are already filtered to the reporting period.

Metrics include their host and item name, so no report needs a join. Each report uses partial
aggregation or a top-k limit before the shuffle, which avoids skew from a dominant host.
"Per host" means per ``host`` name unless a report returns ``hostid``. Thresholds are exclusive and
apply to values before rounding.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
)

from fleetlens.functions import bands
from fleetlens.functions.clock import format_utc_timestamp
from fleetlens.functions.kinds import CPU, DISK, MEMORY
from fleetlens.functions.numbers import round_with_tolerance

# An hour needs more samples than this before its mean counts as sustained.
SUSTAINED_MIN_SAMPLES = 30


def filter_by_kind(metrics: DataFrame, *kinds: str) -> DataFrame:
    """Filter metrics to the given kinds."""
    return metrics.filter(col("tipo").isin(*kinds))


def compute_metric_stats(metrics: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean, min, max, standard deviation and sample count per key."""
    return metrics.groupBy(*keys).agg(
        avg("valor").alias("mean"),
        F.min("valor").alias("least"),
        F.max("valor").alias("greatest"),
        coalesce(stddev_samp("valor"), lit(0.0)).alias("deviation"),
        count("*").alias("samples"),
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every task before the shuffle, so a large group is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def _get_first_and_last_cpu(metrics: DataFrame, *keys: str) -> DataFrame:
    sort_key = struct("clock", "itemid")
    return (
        filter_by_kind(metrics, CPU)
        .groupBy(*keys)
        .agg(
            min_by("valor", sort_key).alias("first"),
            max_by("valor", sort_key).alias("last"),
        )
    )


def fleet_health(
    metrics: DataFrame, thresholds: Mapping[str, float] = bands.MEAN_THRESHOLDS
) -> DataFrame:
    """Report mean, min and max per host and kind, flagging means above the kind's threshold."""
    in_alert = bands.exceeds_threshold(col("tipo"), col("mean"), thresholds)
    return (
        compute_metric_stats(metrics, "host", "tipo")
        .orderBy("host", "tipo")
        .select(
            "host",
            "tipo",
            round_with_tolerance("mean").alias("media"),
            F.round("least", 2).alias("minimo"),
            F.round("greatest", 2).alias("maximo"),
            col("samples").alias("num_amostras"),
            when(in_alert, bands.ALERT).otherwise(bands.OK).alias("status"),
        )
    )


def cpu_by_host(metrics: DataFrame) -> DataFrame:
    """Rank hosts by mean CPU usage, with min, max and standard deviation."""
    return (
        compute_metric_stats(filter_by_kind(metrics, CPU), "host")
        .orderBy(desc("mean"), "host")
        .select(
            "host",
            round_with_tolerance("mean").alias("cpu_media_percent"),
            F.round("least", 2).alias("cpu_minima"),
            F.round("greatest", 2).alias("cpu_maxima"),
            round_with_tolerance("deviation").alias("desvio_padrao"),
            col("samples").alias("amostras"),
        )
    )


def cpu_peaks(
    metrics: DataFrame, threshold: float = bands.CPU_PEAK_THRESHOLD, limit: int = 30
) -> DataFrame:
    """Return the latest ``limit`` CPU samples above ``threshold``."""
    return (
        filter_by_kind(metrics, CPU)
        .filter(col("valor") > threshold)
        .orderBy(desc("clock"), "itemid")
        .limit(limit)
        .select(
            "host",
            format_utc_timestamp("clock").alias("horario"),
            col("valor").alias("cpu_percent"),
            col("item_name").alias("metrica"),
            "itemid",
        )
    )


def disk_usage(
    metrics: DataFrame,
    warning: float = bands.DISK_WARNING,
    critical: float = bands.DISK_CRITICAL,
) -> DataFrame:
    """Report mean and peak usage per host and disk, highest peak first."""
    return (
        compute_metric_stats(filter_by_kind(metrics, DISK), "host", "item_name")
        .orderBy(desc("greatest"), "host", "item_name")
        .select(
            "host",
            col("item_name").alias("particao"),
            round_with_tolerance("mean").alias("uso_medio_percent"),
            F.round("greatest", 2).alias("uso_maximo_percent"),
            bands.disk_status(col("greatest"), warning, critical).alias("status"),
        )
    )


def cpu_trend(metrics: DataFrame) -> DataFrame:
    """Compare each host's first and last CPU samples, largest increase first."""
    first, last = col("first"), col("last")
    return (
        _get_first_and_last_cpu(metrics, "hostid", "host")
        .orderBy(desc(last - first), "hostid")
        .select(
            "hostid",
            "host",
            F.round(first, 2).alias("cpu_inicial"),
            F.round(last, 2).alias("cpu_final"),
            round_with_tolerance(last - first).alias("diferenca"),
            bands.trend_direction(first, last).alias("tendencia"),
        )
    )


def host_comparison(metrics: DataFrame) -> DataFrame:
    """Report mean CPU, memory and disk per host, summing items with the same kind and clock."""
    aliases = {CPU: "cpu_media", MEMORY: "mem_media", DISK: "disco_media"}

    def mean_load(kind: str) -> Column:
        mean = avg(when(col("tipo") == kind, col("load")))
        return round_with_tolerance(coalesce(mean, lit(0.0)))

    return (
        metrics.groupBy("host", "tipo", "clock")
        .agg(F.sum("valor").alias("load"))
        .groupBy("host")
        .agg(*(mean_load(kind).alias(name) for kind, name in aliases.items()))
        .orderBy(desc("cpu_media"), "host")
    )


def cpu_timeline(metrics: DataFrame, limit: int = 720) -> DataFrame:
    """Return each host's earliest ``limit`` CPU samples in chronological order, for charts."""
    return (
        top_n_per_group(
            filter_by_kind(metrics, CPU), ["host"], ["clock", "itemid"], limit
        )
        .orderBy("host", "place")
        .select(
            "host",
            "itemid",
            format_utc_timestamp("clock").alias("horario"),
            col("valor").alias("cpu_percent"),
            col("item_name").alias("metrica"),
        )
    )


def build_sustained_alerts(
    stats: DataFrame,
    keys: Sequence[str],
    threshold: float = bands.MEAN_THRESHOLDS[CPU],
    min_samples: int = SUSTAINED_MIN_SAMPLES,
) -> DataFrame:
    """Build an alert for each ``stats`` row whose ``mean`` and ``samples`` exceed their thresholds."""
    return stats.filter(
        (col("mean") > threshold) & (col("samples") > min_samples)
    ).select(
        *keys,
        round_with_tolerance("mean").alias("cpu_media_percent"),
        lit(bands.SUSTAINED_CPU_ALERT).alias("alerta"),
        col("samples").alias("minutos_com_cpu_alta"),
    )


def sustained_cpu(
    metrics: DataFrame,
    threshold: float = bands.MEAN_THRESHOLDS[CPU],
    min_samples: int = SUSTAINED_MIN_SAMPLES,
) -> DataFrame:
    """Report hosts with mean CPU usage above ``threshold`` over more than ``min_samples`` samples."""
    stats = compute_metric_stats(filter_by_kind(metrics, CPU), "host")
    return build_sustained_alerts(stats, ["host"], threshold, min_samples)


def executive_summary(metrics: DataFrame, now: int, lookback: int) -> DataFrame:
    """Return a single-row fleet summary.

    Host and sample counts cover the lookback window; CPU peaks and critical disks cover all metrics.
    """
    kind, value = col("tipo"), col("valor")
    host_stats = metrics.groupBy("hostid").agg(
        count_if(col("clock") > now - lookback).alias("recent"),
        count_if((kind == CPU) & (value > bands.CPU_PEAK_THRESHOLD)).alias("peaks"),
        bool_or((kind == DISK) & (value > bands.DISK_CRITICAL)).alias("disk_critical"),
    )
    return host_stats.agg(
        count_if(col("recent") > 0).alias("total_hosts_monitorados"),
        coalesce(F.sum("recent"), lit(0)).alias("total_metricas_24h"),
        coalesce(F.sum("peaks"), lit(0)).alias("picos_cpu_acima_80"),
        count_if("disk_critical").alias("hosts_com_disco_critico"),
        format_utc_timestamp(now).alias("timestamp"),
    )


def cpu_load_distribution(metrics: DataFrame) -> DataFrame:
    """Count CPU samples per host and load category."""
    return (
        filter_by_kind(metrics, CPU)
        .groupBy("host", bands.load_category(col("valor")).alias("categoria"))
        .agg(count("*").alias("quantidade"))
        .orderBy("host", "categoria")
    )


def summarize_host_cpu(metrics: DataFrame) -> DataFrame:
    """Compute the unrounded mean, min and max CPU usage per host."""
    return compute_metric_stats(filter_by_kind(metrics, CPU), "host").select(
        "host",
        col("mean").alias("cpu_media"),
        col("least").alias("cpu_minima"),
        col("greatest").alias("cpu_maxima"),
        col("samples").alias("num_amostras"),
    )


def compute_cpu_variability(metrics: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of CPU usage per host, highest mean first."""
    return (
        compute_metric_stats(filter_by_kind(metrics, CPU), "host")
        .orderBy(desc("mean"), "host")
        .select(
            "host",
            col("mean").alias("media"),
            round_with_tolerance("deviation").alias("desvio_padrao"),
        )
    )


def summarize_memory_by_item(metrics: DataFrame) -> DataFrame:
    """Compute count and mean per host and item name, keeping used and available memory separate."""
    return compute_metric_stats(
        filter_by_kind(metrics, MEMORY), "host", "item_name"
    ).select(
        "host",
        "item_name",
        col("samples").alias("num_amostras"),
        col("mean").alias("media_valor"),
    )


def get_latest_cpu_samples(metrics: DataFrame, limit: int = 60) -> DataFrame:
    """Return each host's latest ``limit`` CPU samples, newest first."""
    return (
        top_n_per_group(
            filter_by_kind(metrics, CPU), ["host"], [desc("clock"), "itemid"], limit
        )
        .orderBy("host", "place")
        .select(
            "host", "itemid", format_utc_timestamp("clock").alias("timestamp"), "valor"
        )
    )


def build_cpu_growth_alerts(metrics: DataFrame, factor: float = 1.5) -> DataFrame:
    """Build alerts for hosts whose last CPU sample exceeds ``factor`` times their first."""
    return (
        _get_first_and_last_cpu(metrics, "host")
        .filter(col("last") > col("first") * factor)
        .select(
            "host",
            col("first").alias("primeira"),
            col("last").alias("ultima"),
            format_string(bands.CPU_GROWTH_ALERT, "first", "last").alias("alerta"),
        )
    )


def compute_store_stats(metrics: DataFrame) -> DataFrame:
    """Return a single row with counts of samples, distinct kinds and distinct host names."""
    return (
        metrics.groupBy("host", "tipo")
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("total"),
            count_distinct("tipo").alias("tipos"),
            count_distinct("host").alias("hosts"),
        )
    )


def preview_metrics(metrics: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first ``limit`` samples in key order as a preview of the collected data."""
    preview = metrics.orderBy("hostid", "itemid", "clock").limit(limit)
    return preview.select(
        "host",
        "tipo",
        "valor",
        "units",
        format_utc_timestamp("clock").alias("timestamp"),
    )
