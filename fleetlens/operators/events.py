"""Views of the event log and the problem list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fleetlens.sources import Source
from fleetlens.sources.schemas import EVENT_SOURCE_TRIGGER, PROBLEM


def read_raw_trigger_events(source: Source) -> DataFrame:
    """Read trigger events, including duplicates from overlapping polls."""
    return filter_trigger_events(source.events)


def filter_trigger_events(events: DataFrame) -> DataFrame:
    """Filter event log rows to those raised by a trigger."""
    trigger_events = events.filter(
        f"source = {EVENT_SOURCE_TRIGGER} AND object = {EVENT_SOURCE_TRIGGER}"
    )
    return trigger_events.selectExpr(
        "eventid", "objectid AS triggerid", "clock", "value", "severity"
    )


def read_trigger_events(source: Source) -> DataFrame:
    """Read deduplicated trigger events."""
    return read_raw_trigger_events(source).distinct()


def problem_events(source: Source) -> DataFrame:
    """Return the deduplicated events in which a trigger fired."""
    return read_trigger_events(source).filter(col("value") == PROBLEM)


def read_trigger_problems(source: Source) -> DataFrame:
    """Read the problem list entries raised by a trigger."""
    trigger_problems = source.problems.filter(f"source = {EVENT_SOURCE_TRIGGER}")
    return trigger_problems.selectExpr(
        "eventid", "objectid AS triggerid", "clock", "severity", "name"
    )


def compute_trigger_states(
    events: DataFrame, previous_states: DataFrame | None = None
) -> DataFrame:
    """Compute each trigger's latest event and problem statistics from deduplicated events.

    ``previous_states`` is an earlier result over a disjoint set of events. The merge is
    order-independent, so a late-arriving event is counted but never overwrites a newer state.
    """
    is_problem = col("value") == PROBLEM
    states = events.select(
        "triggerid",
        col("eventid").alias("last_eventid"),
        col("clock").alias("last_clock"),
        col("value").alias("last_value"),
        is_problem.cast("bigint").alias("problem_events"),
        when(is_problem, col("clock")).alias("last_problem_clock"),
    )
    if previous_states is not None:
        states = states.unionByName(previous_states)
    return (
        states.groupBy("triggerid")
        .agg(
            F.max(struct("last_clock", "last_eventid", "last_value")).alias("last"),
            F.sum("problem_events").alias("problem_events"),
            F.max("last_problem_clock").alias("last_problem_clock"),
        )
        .select("*", "last.*")
        .select(*states.columns)
    )
