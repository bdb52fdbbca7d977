"""Forecasting and machine learning jobs for the fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.functions.clock import DAY, DEFAULT_NOW, HOUR, WEEK
from fleetlens.functions.kinds import CPU, DISK
from fleetlens.operators import events, forecasts, inventory, learning
from fleetlens.plans.common import MetricSource, read_metrics
from fleetlens.sources import SourceLike, open_source
from fleetlens.sources.schemas import PROBLEM


def disk_full_forecast(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = WEEK,
) -> DataFrame:
    """Estimate each disk's growth over the lookback window and the days until usage is critical."""
    metrics = read_metrics(spark, source, [DISK], now - lookback, percent_only=True)
    return forecasts.forecast_disk_usage(metrics, now)


def metric_anomalies(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = DAY,
    deviations: float = 3.0,
) -> DataFrame:
    """Detect z-score outliers in the lookback window against each item's historical baseline."""
    return forecasts.detect_zscore_anomalies(
        read_metrics(spark, source), now - lookback, deviations
    )


def cpu_hourly_forecast(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    holdout: int = DAY,
) -> DataFrame:
    """Forecast each CPU item's hourly mean one day ahead, as of ``holdout`` seconds ago.

    The default backtests yesterday's forecast against actuals; 0 forecasts the coming day.
    """
    forecast_start = (now - holdout) // HOUR * HOUR
    return forecasts.forecast_hourly_usage(
        read_metrics(spark, source, [CPU], percent_only=True), forecast_start
    )


def host_load_profiles(
    spark: SparkSession,
    source: MetricSource,
    now: int = DEFAULT_NOW,
    lookback: int = DAY,
    profiles: int = 5,
) -> DataFrame:
    """Cluster hosts by CPU, memory and disk utilization, numbering profiles by ascending CPU."""
    metrics = read_metrics(spark, source, since=now - lookback, percent_only=True)
    return learning.cluster_load_profiles(
        learning.compute_host_utilization(metrics), profiles
    )


def trigger_firing_risk(
    spark: SparkSession,
    source: SourceLike,
    now: int = DEFAULT_NOW,
    holdout: int = WEEK,
    history_weeks: int = 3,
) -> DataFrame:
    """Predict each enabled trigger's risk of firing within a week, as of ``holdout`` seconds ago.

    The default backtests last week's prediction against actuals; 0 scores the coming week.
    Features are computed from the preceding ``history_weeks``.
    """
    source = open_source(spark, source)
    firings = events.read_raw_trigger_events(source).filter(col("value") == PROBLEM)
    triggers = inventory.get_enabled_triggers(source)
    return learning.predict_firing_risk(triggers, firings, now - holdout, history_weeks)
