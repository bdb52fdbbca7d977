"""Detect alert storms on each host and rank their likely root-cause triggers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    last,
    least,
    lit,
    row_number,
    stddev,
    try_divide,
    when,
    zeroifnull,
)

from fleetlens.functions.clock import floor_to
from fleetlens.operators import samples
from fleetlens.operators.joins import prefilter_by_keys
from fleetlens.session import materialize
from fleetlens.sources.schemas import MAX_SEVERITY

STORM_KEY = ["hostid", "start_clock"]

# Weight of each feature in the root-cause score. Every feature is normalized to [0, 1].
CAUSE_WEIGHTS = {
    "earliness": 0.40,
    "metric_shift": 0.25,
    "spread": 0.15,
    "gravity": 0.10,
    "unresolved": 0.10,
}

# Absolute z-score at which the metric_shift feature equals 0.5.
SHIFT_ZSCORE_THRESHOLD = 2.0

# Scores that are equal after rounding to this many decimal places are tied.
SCORE_DECIMAL_PLACES = 9


def sessionize_events(
    events: DataFrame, trigger_hosts: DataFrame, gap: int
) -> DataFrame:
    """Sessionize events by host, returning one row per host, session and trigger.

    A session ends after more than ``gap`` seconds of inactivity, so events in the same
    ``gap``-second bucket always share a session. They are therefore pre-aggregated by bucket before
    fanning out to hosts, and the window processes one row per bucket regardless of event volume.
    """
    buckets = (
        events.groupBy("triggerid", floor_to("clock", gap).alias("cell"))
        .agg(
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
            count("*").alias("events"),
            F.max("severity").alias("severity"),
        )
        .join(trigger_hosts, "triggerid")
    )
    time_bounds = (
        F.min("first_clock").alias("first_clock"),
        F.max("last_clock").alias("last_clock"),
    )
    host_window = Window.partitionBy("hostid").orderBy("cell")
    idle_time = col("first_clock") - lag("last_clock").over(host_window)
    session_starts = (
        buckets.groupBy("hostid", "cell")
        .agg(*time_bounds)
        .withColumn(
            "opens_at", when(idle_time.isNull() | (idle_time > gap), col("first_clock"))
        )
        .select(
            "hostid", "cell", F.max("opens_at").over(host_window).alias("start_clock")
        )
    )
    return (
        buckets.join(session_starts, ["hostid", "cell"])
        .groupBy(*STORM_KEY, "triggerid")
        .agg(
            *time_bounds,
            F.sum("events").alias("events"),
            F.max("severity").alias("severity"),
        )
    )


def detect_storms(session_triggers: DataFrame, min_triggers: int) -> DataFrame:
    """Return the sessions in which at least ``min_triggers`` distinct triggers fired."""
    return (
        session_triggers.groupBy(*STORM_KEY)
        .agg(
            F.max("last_clock").alias("end_clock"),
            F.sum("events").alias("event_count"),
            count("*").alias("trigger_count"),
            F.max("severity").alias("worst_severity"),
        )
        .filter(col("trigger_count") >= min_triggers)
    )


def _compute_metric_shifts(
    candidates: DataFrame, trigger_items: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute the maximum absolute z-score across a trigger's items at the time it fired.

    Each item's latest sample is compared with its history up to then; later samples are ignored.
    """
    lookups = candidates.select("triggerid", "first_clock").distinct()
    lookups = lookups.join(trigger_items.distinct(), "triggerid").withColumnRenamed(
        "first_clock", "clock"
    )
    item_readings = samples.deduplicate_readings(
        prefilter_by_keys(readings, lookups, "itemid")
    )
    item_window = Window.partitionBy("itemid").orderBy("clock")
    deviation = last("value", ignorenulls=True).over(item_window) - avg("value").over(
        item_window
    )
    shifts = (
        item_readings.unionByName(
            lookups.select("itemid", "clock").distinct(), allowMissingColumns=True
        )
        .withColumn(
            "shift", try_divide(F.abs(deviation), stddev("value").over(item_window))
        )
        .filter(col("value").isNull())
    )
    return (
        lookups.join(shifts, ["itemid", "clock"])
        .groupBy("triggerid", col("clock").alias("first_clock"))
        .agg(F.max("shift").alias("shift"))
    )


def rank_root_causes(
    session_triggers: DataFrame,
    trigger_hosts: DataFrame,
    problems: DataFrame,
    trigger_items: DataFrame,
    readings: DataFrame,
    min_triggers: int,
) -> DataFrame:
    """Rank each storm's triggers as root-cause candidates, with the rank in ``place``.

    A root cause tends to fire first, monitor a metric that shifted, span several hosts, have high
    severity and remain in the problem table. ``score`` is a weighted sum of these features, not a
    probability.
    """
    candidates = materialize(
        session_triggers.join(detect_storms(session_triggers, min_triggers), STORM_KEY)
    )
    shifts = _compute_metric_shifts(candidates, trigger_items, readings)
    host_counts = trigger_hosts.groupBy("triggerid").agg(
        count("*").alias("hosts_watched")
    )
    problem_starts = problems.groupBy("triggerid").agg(
        F.min("clock").alias("listed_since")
    )
    delay = col("first_clock") - col("start_clock")
    shift = zeroifnull("shift")
    still_listed = coalesce(col("listed_since") <= col("end_clock"), lit(False))
    features: dict[str, Column] = {
        "earliness": 1 - delay / (col("end_clock") - col("start_clock") + 1),
        "metric_shift": shift / (shift + SHIFT_ZSCORE_THRESHOLD),
        "spread": 1 - 1 / col("hosts_watched"),
        "gravity": greatest(least(col("severity") / MAX_SEVERITY, lit(1)), lit(0)),
        "unresolved": still_listed.cast("double"),
    }
    score = sum(weight * features[name] for name, weight in CAUSE_WEIGHTS.items())
    scored = (
        candidates.join(shifts, ["triggerid", "first_clock"], "left")
        .join(host_counts, "triggerid")
        .join(problem_starts, "triggerid", "left")
        .select(
            *STORM_KEY,
            "triggerid",
            F.round(score, SCORE_DECIMAL_PLACES).alias("score"),
            delay.alias("delay_s"),
            shift.alias("metric_shift"),
            "hosts_watched",
            "severity",
            still_listed.alias("still_listed"),
        )
    )
    rank_window = Window.partitionBy(*STORM_KEY).orderBy(desc("score"), "triggerid")
    return scored.withColumn("place", row_number().over(rank_window))
