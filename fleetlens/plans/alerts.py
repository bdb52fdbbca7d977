"""On-call queries over triggers, problems and the event log."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.clock import DEFAULT_NOW, HOUR, MINUTE, WEEK
from fleetlens.operators import events, incidents, inventory, rollups, samples, storms
from fleetlens.session import materialize
from fleetlens.sources import SourceLike, open_source

# Typical lookback for a consumer that reads the event log using only a timestamp cursor.
CURSOR_OVERLAP = 10 * MINUTE

STORM_GAP = 5 * MINUTE
STORM_TRIGGERS = 3


def host_status_board(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW
) -> DataFrame:
    """Return each monitored host's trigger count, problem count and most severe problem."""
    source = open_source(spark, source)
    hosts = inventory.get_monitored_hosts(source)
    problems = events.read_trigger_problems(source)
    return rollups.build_status_board(
        hosts, inventory.get_monitored_trigger_hosts(source), problems, now
    )


def group_problem_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate problems on monitored hosts by group, counting each problem once per group."""
    source = open_source(spark, source)
    memberships = inventory.get_group_memberships(source).join(
        inventory.get_monitored_hosts(source), "hostid", "left_semi"
    )
    trigger_hosts = inventory.get_monitored_trigger_hosts(source)
    problems = events.read_trigger_problems(source)
    return rollups.aggregate_group_problems(
        source.groups, memberships.distinct(), trigger_hosts, problems
    )


def incident_durations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Pair problem events with their recoveries and compute each incident's duration."""
    return incidents.build_incidents(
        events.read_trigger_events(open_source(spark, source))
    )


def host_availability(
    spark: SparkSession,
    source: SourceLike,
    now: int = DEFAULT_NOW,
    lookback: int = WEEK,
) -> DataFrame:
    """Compute the percentage of the lookback window with no trigger firing, per monitored host."""
    source = open_source(spark, source)
    hosts = inventory.get_monitored_hosts(source)
    trigger_hosts = inventory.get_monitored_trigger_hosts(source)
    return incidents.compute_availability(
        hosts, trigger_hosts, events.read_raw_trigger_events(source), now, lookback
    )


def flapping_triggers(
    spark: SparkSession, source: SourceLike, period: int = HOUR, min_changes: int = 10
) -> DataFrame:
    """Find triggers that changed state at least ``min_changes`` times within ``period``."""
    trigger_events = events.read_trigger_events(open_source(spark, source))
    return incidents.flapping_triggers(trigger_events, period, min_changes)


def alert_storms(
    spark: SparkSession,
    source: SourceLike,
    gap: int = STORM_GAP,
    min_triggers: int = STORM_TRIGGERS,
) -> DataFrame:
    """Detect bursts of problem events per host so they can be grouped into one notification."""
    source = open_source(spark, source)
    session_triggers = storms.sessionize_events(
        events.problem_events(source),
        inventory.get_monitored_trigger_hosts(source),
        gap,
    )
    return storms.detect_storms(session_triggers, min_triggers)


def alert_root_causes(
    spark: SparkSession,
    source: SourceLike,
    gap: int = STORM_GAP,
    min_triggers: int = STORM_TRIGGERS,
) -> DataFrame:
    """Rank each storm's likely root causes by timing, shared triggers and metric shifts."""
    source = open_source(spark, source)
    trigger_hosts = materialize(inventory.get_monitored_trigger_hosts(source))
    return storms.rank_root_causes(
        storms.sessionize_events(events.problem_events(source), trigger_hosts, gap),
        trigger_hosts,
        events.read_trigger_problems(source),
        source.functions,
        samples.get_readings(source),
        min_triggers,
    )


def event_metric_context(
    spark: SparkSession, source: SourceLike, max_age: int = HOUR
) -> DataFrame:
    """As-of join each problem event to the latest sample of each of its trigger's items."""
    source = open_source(spark, source)
    problem_events = events.problem_events(source)
    return incidents.join_metrics_as_of(
        problem_events, source.functions, samples.get_readings(source), max_age
    )


def recovered_problems(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find listed problems that the graph still flags although their trigger has recovered."""
    source = open_source(spark, source)
    problems = events.read_trigger_problems(source)
    return incidents.recovered_problems(problems, events.read_trigger_events(source))


def late_event_audit(
    spark: SparkSession, source: SourceLike, overlap: int = CURSOR_OVERLAP
) -> DataFrame:
    """Find late-arriving events that a timestamp cursor with this ``overlap`` could miss."""
    return incidents.find_late_events(
        events.read_trigger_events(open_source(spark, source)), overlap
    )
