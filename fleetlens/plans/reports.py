"""Fleet reporting jobs.

``source`` is either the monitoring tables or a ``Graph`` with a populated metric store. The latter
is much cheaper when running several reports. ``lookback`` is in seconds, and ``host`` filters a
report to the hosts with that name.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions import bands
from fleetlens.functions.clock import DAY, DEFAULT_NOW, HOUR
from fleetlens.functions.kinds import CPU, DISK, MEMORY
from fleetlens.operators import audit, reports
from fleetlens.plans.common import MetricSource, read_metrics
from fleetlens.plans.metrics import collect_incremental
from fleetlens.session import run_in_parallel
from fleetlens.sources import SourceLike, open_source
from fleetlens.store.graph import Graph
from fleetlens.store.tables import Table


def fleet_health(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = DAY,
) -> DataFrame:
    """Report the CPU, memory and disk health of every host, with an alert status."""
    return reports.fleet_health(read_metrics(spark, source, since=now - lookback))


def cpu_by_host(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = DAY,
) -> DataFrame:
    """Rank hosts by mean CPU usage, including its range and variability."""
    return reports.cpu_by_host(read_metrics(spark, source, [CPU], now - lookback))


def cpu_peaks(
    spark: SparkSession,
    source: MetricSource,
    threshold: float = bands.CPU_PEAK_THRESHOLD,
    limit: int = 30,
) -> DataFrame:
    """Return the latest CPU samples above ``threshold`` across the fleet."""
    return reports.cpu_peaks(
        read_metrics(spark, source, [CPU], above=threshold), threshold, limit
    )


def disk_usage(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = DAY,
) -> DataFrame:
    """Report disk usage and status per host and disk partition."""
    return reports.disk_usage(read_metrics(spark, source, [DISK], now - lookback))


def cpu_trend(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = 6 * HOUR,
) -> DataFrame:
    """Report whether each host's CPU usage increased or decreased."""
    return reports.cpu_trend(read_metrics(spark, source, [CPU], now - lookback))


def host_comparison(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = DAY,
) -> DataFrame:
    """Compare CPU, memory and disk usage across hosts."""
    return reports.host_comparison(read_metrics(spark, source, since=now - lookback))


def cpu_timeline(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = 12 * HOUR,
    host: str | None = None,
    limit: int = 720,
) -> DataFrame:
    """Return each host's CPU time series for charting, truncated to ``limit`` points."""
    return reports.cpu_timeline(
        read_metrics(spark, source, [CPU], now - lookback, host), limit
    )


def sustained_cpu(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = HOUR,
    threshold: float = bands.MEAN_THRESHOLDS[CPU],
) -> DataFrame:
    """Return alerts for hosts with sustained high CPU usage."""
    return reports.sustained_cpu(
        read_metrics(spark, source, [CPU], now - lookback), threshold
    )


def executive_summary(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = DAY,
) -> DataFrame:
    """Summarize recent hosts and samples, and all-time CPU peaks and critical disks, in one row."""
    return reports.executive_summary(read_metrics(spark, source), now, lookback)


def cpu_load_distribution(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = DAY,
) -> DataFrame:
    """Count CPU samples per host and load category."""
    return reports.cpu_load_distribution(
        read_metrics(spark, source, [CPU], now - lookback)
    )


def host_cpu_summary(
    spark: SparkSession, source: MetricSource, host: str | None = None
) -> DataFrame:
    """Summarize each host's CPU usage over its full history."""
    return reports.summarize_host_cpu(read_metrics(spark, source, [CPU], host=host))


def cpu_variability(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = DAY,
) -> DataFrame:
    """Report the level and variability of each host's CPU usage."""
    return reports.compute_cpu_variability(
        read_metrics(spark, source, [CPU], now - lookback)
    )


def memory_by_item(
    spark: SparkSession, source: MetricSource, host: str | None = None
) -> DataFrame:
    """Return the count and mean per host and memory item, to compare available and used memory."""
    return reports.summarize_memory_by_item(
        read_metrics(spark, source, [MEMORY], host=host)
    )


def cpu_last_hour(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    host: str | None = None,
    limit: int = 60,
) -> DataFrame:
    """Return each host's latest CPU samples from the last hour."""
    return reports.get_latest_cpu_samples(
        read_metrics(spark, source, [CPU], now - HOUR, host), limit
    )


def host_daily_health(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    host: str = "core-hub-01",
) -> DataFrame:
    """Report the health of the given host over the last day."""
    metrics = read_metrics(spark, source, since=now - DAY, host=host)
    return reports.fleet_health(metrics).drop("host", "num_amostras")


def cpu_growth_alert(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = 4 * HOUR,
    host: str | None = None,
    factor: float = 1.5,
) -> DataFrame:
    """Return alerts for hosts whose CPU usage grew beyond ``factor`` times its initial value."""
    metrics = read_metrics(spark, source, [CPU], now - lookback, host)
    return reports.build_cpu_growth_alerts(metrics, factor)


def metric_store_stats(spark: SparkSession, source: MetricSource) -> DataFrame:
    """Count the samples, kinds and hosts in the metrics."""
    return reports.compute_store_stats(read_metrics(spark, source))


def metric_preview(
    spark: SparkSession, source: MetricSource, limit: int = 3
) -> DataFrame:
    """Preview the first ``limit`` samples with their hosts."""
    return reports.preview_metrics(read_metrics(spark, source), limit)


STANDARD_REPORTS = {
    "fleet_health": fleet_health,
    "cpu_by_host": cpu_by_host,
    "cpu_peaks": lambda spark, source, now: cpu_peaks(spark, source),
    "disk_usage": disk_usage,
    "cpu_trend": cpu_trend,
    "host_comparison": host_comparison,
    "cpu_timeline": cpu_timeline,
    "sustained_cpu": sustained_cpu,
    "executive_summary": executive_summary,
    "cpu_load_distribution": cpu_load_distribution,
}


def write_daily_reports(graph: Graph, now: int) -> DataFrame:
    """Write the ten standard reports from the metric store, each to its own directory in ``graph``.

    A single commit replaces them atomically, so readers never see reports from different runs.
    """

    def write_report(name: str) -> DataFrame:
        report_df = STANDARD_REPORTS[name](graph.spark, graph, now)
        table = Table(name, dict(report_df.dtypes))
        graph.overwrite(table, report_df)
        return graph.read(table)

    report_dfs = run_in_parallel(
        graph.spark, [partial(write_report, name) for name in STANDARD_REPORTS]
    )
    graph.commit(reports_as_of=now)
    return audit.count_rows_by_table(
        dict(zip(STANDARD_REPORTS, report_dfs)), "report", "row_count"
    )


def daily_report_run(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Load raw tables into the metric store, write the standard reports and count their rows."""
    graph = Graph(spark, output)
    collect_incremental(graph, open_source(spark, source), now)
    return write_daily_reports(graph, now)
