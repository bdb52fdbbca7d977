"""Streaming jobs that consume the event log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    current_timestamp,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    unix_seconds,
    zeroifnull,
)

from fleetlens.functions.clock import DAY, DEFAULT_NOW
from fleetlens.operators import events, inventory, loads, samples
from fleetlens.plans.common import BACKFILL_DAYS
from fleetlens.session import run_in_parallel, materialize, staged
from fleetlens.sources import Source, SourceLike
from fleetlens.sources.schemas import PROBLEM
from fleetlens.store import model
from fleetlens.store.graph import Graph
from fleetlens.store.tables import Store, Table
from fleetlens.streaming.runner import with_streaming_tables, merge_batches, run

COUNTED_EVENTS = Table(
    "counted_events",
    dict(eventid="bigint"),
    ("eventid",),
    model.EVENT_BLOCK_PARTITIONING,
    ("eventid",),
)
TRIGGER_STATE = Table(
    "trigger_state",
    dict(
        triggerid="bigint",
        last_eventid="bigint",
        last_clock="bigint",
        last_value="int",
        problem_events="bigint",
        last_problem_clock="bigint",
    ),
    ("triggerid",),
    bucket_by="triggerid",
)
EVENT_TABLES = (model.EVENT, model.TRIGGER_EVENT, COUNTED_EVENTS, TRIGGER_STATE)

# Routes up to MAX_BROADCAST_BYTES are broadcast. Larger ones are joined with ROUTE_SALTS salt values.
MAX_BROADCAST_BYTES = 64 * 2**20
ROUTE_SALTS = 16


def stream_events(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
    backfill_days: int = BACKFILL_DAYS,
    interval: int | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Backfill recent trigger events, then merge new ones into the graph, however late they arrive."""
    graph = Graph(spark, store)
    tables = with_streaming_tables(spark, source, max_files, "alert_events")
    graph.merge(loads.build_trigger_load(tables))
    graph.commit()

    def merge_batch(batch_df: DataFrame) -> None:
        with staged(batch_df.distinct()) as deduplicated_df:
            graph.merge(loads.sync_events(deduplicated_df))

    recent_events = samples.after(
        events.read_raw_trigger_events(tables), now - backfill_days * DAY
    )
    merge_batches(recent_events, merge_batch, graph, "events", interval, EVENT_TABLES)
    return (
        graph.with_linked(model.TRIGGER_EVENT)
        .withColumnRenamed("objectid", "triggerid")
        .drop("name", "ativo", "first_cycle")
    )


def stream_trigger_state(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    interval: int | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain each trigger's current state and the time it last fired.

    Processed event ids are committed with the states, so duplicates and replays are not counted twice.
    """
    target = Store(spark, store)
    tables = with_streaming_tables(spark, source, max_files, "alert_events")

    def merge_batch(batch_df: DataFrame) -> None:
        counted_ids = target.read_near(COUNTED_EVENTS, batch_df)
        with staged(
            batch_df.distinct().join(counted_ids, "eventid", "left_anti")
        ) as new_events:
            affected_triggers = new_events.select("triggerid").distinct()
            previous_states = target.read(TRIGGER_STATE).join(
                affected_triggers, "triggerid", "left_semi"
            )
            upsert_states = partial(
                target.upsert,
                TRIGGER_STATE,
                events.compute_trigger_states(new_events, previous_states),
            )
            run_in_parallel(
                spark,
                [upsert_states, partial(target.write, COUNTED_EVENTS, new_events)],
            )

    trigger_events = events.read_raw_trigger_events(tables)
    merge_batches(
        trigger_events, merge_batch, target, "trigger_state", interval, EVENT_TABLES
    )
    return target.read(TRIGGER_STATE)


def stream_alert_feed(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
    backfill_days: int = BACKFILL_DAYS,
    interval: int | None = None,
    max_files: int | None = None,
    sliding: bool = False,
) -> DataFrame:
    """Append one alert per problem event and active host to ``<store>/outbox``, exactly once.

    Events are included from ``backfill_days`` before ``now``, and deduplication state never expires.
    For a long-running feed, ``sliding`` uses processing time instead of ``now``; an id is then
    evicted from state a day after its event leaves the backfill window. A given store must always
    use the same mode.
    """
    target = Store(spark, store)
    tables = with_streaming_tables(spark, source, max_files, "alert_events")
    problem_events = events.read_raw_trigger_events(tables).filter(
        col("value") == PROBLEM
    )
    if sliding:
        problem_events = (
            problem_events.withColumn("arrived", current_timestamp())
            .filter(col("clock") > unix_seconds("arrived") - backfill_days * DAY)
            .withWatermark("arrived", f"{backfill_days + 1} days")
            .dropDuplicatesWithinWatermark(["eventid"])
        )
    else:
        problem_events = samples.after(
            problem_events, now - backfill_days * DAY
        ).dropDuplicates(["eventid"])
    alerts = _routed(problem_events, tables).select(
        "eventid", "hostid", "host", "triggerid", "description", "clock", "severity"
    )
    outbox = target.folder.path("outbox")
    run(
        alerts.writeStream.format("parquet").option("path", outbox),
        target,
        "alert_feed",
        interval,
    )
    return spark.read.schema(alerts.schema).parquet(outbox)


def _routed(problem_events: DataFrame, tables: Source) -> DataFrame:
    """Join each problem event to the active hosts of its trigger.

    Stateful streams are not replanned at run time, so the join strategy is chosen here: a broadcast
    join if the routes are small, otherwise a salted join that spreads a skewed trigger across tasks.
    """
    hosts = inventory.get_active_hosts(tables).select("hostid", "host")
    routes = materialize(
        inventory.map_triggers_to_hosts(tables, hosts)
        .join(hosts, "hostid")
        .join(tables.triggers.select("triggerid", "description"), "triggerid")
    )
    row_bytes = 64 + octet_length("host") + octet_length("description")
    if routes.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES:
        return problem_events.join(broadcast(routes), "triggerid")
    salted_routes = routes.withColumn(
        "salt", explode(sequence(lit(0), lit(ROUTE_SALTS - 1)))
    )
    salted_events = problem_events.withColumn(
        "salt", pmod(F.hash("eventid"), lit(ROUTE_SALTS))
    )
    return salted_events.join(salted_routes, ["triggerid", "salt"])
