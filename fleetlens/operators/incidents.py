"""Event sequence analysis: incidents, recoveries, flapping, availability and late events.

The log can be heavily skewed towards one trigger, so no window here spans a trigger's raw events.
They are either split up by ``with_preceding_aggregate`` or pre-aggregated to one row per second.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from fleetlens.functions.clock import floor_to
from fleetlens.operators import samples
from fleetlens.operators.joins import prefilter_by_keys
from fleetlens.operators.ordered import (
    MAX,
    MIN,
    SUM,
    assign_time_blocks,
    with_preceding_aggregate,
)
from fleetlens.session import materialize
from fleetlens.sources.schemas import PROBLEM, RECOVERY

EVENT_ORDER = ("clock", "eventid")

# Time block size in lookback periods. One in this many rows is duplicated into the next block.
LOOKBACKS_PER_BLOCK = 24


def build_incidents(events: DataFrame) -> DataFrame:
    """Group each trigger's problem events and their closing recovery into incidents.

    Events with the same number of preceding recoveries form one incident: a run of problems
    followed by at most one recovery. Recoveries with no open problem are ignored.
    """
    is_problem = col("value") == PROBLEM
    numbered_events = with_preceding_aggregate(
        events.filter(col("value").isin(PROBLEM, RECOVERY)),
        "incident",
        SUM,
        (~is_problem).cast("bigint"),
        ["triggerid"],
        EVENT_ORDER,
    )
    return (
        numbered_events.groupBy("triggerid", "incident")
        .agg(
            F.min(when(is_problem, struct(*EVENT_ORDER, "severity"))).alias("opening"),
            F.max(when(~is_problem, col("clock"))).alias("end_clock"),
            count_if(is_problem).alias("problem_events"),
        )
        .filter(col("problem_events") > 0)
        .select(
            "opening.eventid",
            "triggerid",
            col("opening.clock").alias("start_clock"),
            "end_clock",
            (col("end_clock") - col("opening.clock")).alias("duration_s"),
            "opening.severity",
            "problem_events",
        )
    )


def recovered_problems(problems: DataFrame, events: DataFrame) -> DataFrame:
    """Return each recovered problem with the first subsequent recovery of its trigger.

    Problems and recoveries are unioned and sorted to avoid a many-to-many join on the trigger.
    """
    columns = ("triggerid", *EVENT_ORDER)
    recoveries = events.filter(col("value") == RECOVERY).join(
        problems.select("triggerid").distinct(), "triggerid", "left_semi"
    )
    timeline = recoveries.select(*columns, lit(True).alias("recovers")).unionByName(
        problems.select(*columns, lit(False).alias("recovers"))
    )
    newest_first = [desc("clock"), desc("eventid"), "recovers"]
    recovery = when(col("recovers"), struct(*EVENT_ORDER))
    return (
        with_preceding_aggregate(
            timeline, "recovery", MIN, recovery, ["triggerid"], newest_first
        )
        .filter(~col("recovers") & col("recovery").isNotNull())
        .select(
            "eventid",
            "triggerid",
            "clock",
            col("recovery.eventid").alias("recovery_eventid"),
            col("recovery.clock").alias("recovery_clock"),
        )
    )


def find_late_events(events: DataFrame, overlap: int) -> DataFrame:
    """Return events whose clock is at least ``overlap`` seconds behind a previously logged one."""
    event_log = events.select("eventid", "triggerid", "clock")
    return (
        with_preceding_aggregate(
            event_log, "cursor_clock", MAX, col("clock"), [], ["eventid"]
        )
        .withColumn("late_seconds", col("cursor_clock") - col("clock"))
        .filter(col("late_seconds") >= overlap)
    )


def flapping_triggers(events: DataFrame, period: int, min_changes: int) -> DataFrame:
    """Return triggers with at least ``min_changes`` state changes within ``period`` seconds."""
    state = struct(*EVENT_ORDER, "value")
    changes_per_second = (
        with_preceding_aggregate(
            events.drop("severity"), "previous", MAX, state, ["triggerid"], EVENT_ORDER
        )
        .filter(col("value") != col("previous.value"))
        .groupBy("triggerid", "clock")
        .agg(count("*").alias("changes"))
    )
    # Subtract two running totals: each is O(1) per row, while a sliding frame is re-summed per row.
    block_window = Window.partitionBy("triggerid", "block").orderBy("clock")
    running_total = F.sum("changes").over(
        block_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_total = F.sum("changes").over(
        block_window.rangeBetween(Window.unboundedPreceding, -period)
    )
    return (
        assign_time_blocks(changes_per_second, LOOKBACKS_PER_BLOCK * period, period)
        .withColumn("in_period", running_total - zeroifnull(expired_total))
        .filter("home")
        .groupBy("triggerid")
        .agg(
            F.sum("changes").alias("changes"),
            F.max("in_period").alias("peak_changes"),
            min_by("clock", struct(-col("in_period"), "clock")).alias("peak_clock"),
        )
        .filter(col("peak_changes") >= min_changes)
    )


def compute_availability(
    hosts: DataFrame, trigger_hosts: DataFrame, events: DataFrame, now: int, period: int
) -> DataFrame:
    """Compute each host's downtime and availability percentage over the last ``period`` seconds.

    A host is down while any of its triggers is firing. Events may contain duplicates. They are
    reduced to the final state per second, with older events clamped to the period's first second,
    so no window partition holds more than ``period`` rows.
    """
    clamped_clock = greatest("clock", lit(now - period)).alias("second")
    firing = max_by((col("value") == PROBLEM).cast("int"), struct(*EVENT_ORDER))
    trigger_window = Window.partitionBy("triggerid").orderBy("second")
    transitions = (
        events.filter(col("clock") < now)
        .groupBy("triggerid", clamped_clock)
        .agg(firing.alias("firing"))
        .withColumn("step", col("firing") - lag("firing", 1, 0).over(trigger_window))
        .filter(col("step") != 0)
    )
    host_window = Window.partitionBy("hostid").orderBy("second")
    downtime = (
        transitions.join(trigger_hosts, "triggerid")
        .groupBy("hostid", "second")
        .agg(F.sum("step").alias("step"))
        .select(
            "hostid",
            F.sum("step").over(host_window).alias("triggers_firing"),
            (lead("second", 1, now).over(host_window) - col("second")).alias("seconds"),
        )
        .filter(col("triggers_firing") > 0)
        .groupBy("hostid")
        .agg(F.sum("seconds").alias("seconds"))
    )
    problem_seconds = zeroifnull("seconds")
    return hosts.join(downtime, "hostid", "left").select(
        "hostid",
        problem_seconds.alias("problem_seconds"),
        (100 * (period - problem_seconds) / period).alias("availability_percent"),
    )


def join_metrics_as_of(
    events: DataFrame, trigger_functions: DataFrame, readings: DataFrame, lookback: int
) -> DataFrame:
    """Join each event to the latest sample within ``lookback`` for each item of its trigger.

    This as-of join avoids a range join: distinct event timestamps are unioned with the samples,
    which are then forward-filled within each time block. A block has at most two rows per second.
    """
    event_items = materialize(
        events.select("eventid", "triggerid", "clock").join(
            trigger_functions.distinct(), "triggerid"
        )
    )
    lookback_bounds = array(col("clock") - lookback, "clock")
    lookup_keys = event_items.select("itemid", explode(lookback_bounds).alias("clock"))
    candidates = samples.deduplicate_readings(
        prefilter_by_keys(readings, lookup_keys, "itemid", floor_to("clock", lookback))
    )
    timeline = candidates.drop("unsigned").unionByName(
        event_items.select("itemid", "clock").distinct(), allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy("itemid", "block")
        .orderBy("clock", isnull("value"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    measured_at = when(isnotnull("value"), col("clock"))
    latest_samples = (
        assign_time_blocks(timeline, LOOKBACKS_PER_BLOCK * lookback, lookback)
        .withColumns(
            {
                "sample_clock": F.max(measured_at).over(fill_window),
                "sample_value": last("value", ignorenulls=True).over(fill_window),
            }
        )
        .filter(col("home") & isnull("value"))
        .filter(col("sample_clock") > col("clock") - lookback)
    )
    return event_items.join(latest_samples, ["itemid", "clock"], "left").select(
        "eventid",
        "itemid",
        "triggerid",
        col("clock").alias("event_clock"),
        "sample_clock",
        "sample_value",
    )
