"""Incremental sync that updates the graph from the source in repeated cycles."""

import logging
import pkgutil
import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from fleetlens.functions.clock import DAY, DEFAULT_NOW, MINUTE
from fleetlens.functions.ranges import MAX_RANGES, Range
from fleetlens.operators import audit, events, loads
from fleetlens.operators.refresh import INVENTORY_PARTS, TEMPLATE_PART, InventoryRefresh
from fleetlens.plans import metrics
from fleetlens.plans.common import BACKFILL_DAYS
from fleetlens.session import run_in_parallel, staged
from fleetlens.sinks import graph_database
from fleetlens.sources import FrameSource, Source, SourceLike, open_source
from fleetlens.sources.census import BLOCK_STATS_COLUMNS
from fleetlens.store import model
from fleetlens.store.census import changed_blocks
from fleetlens.store.changes import diff_rows
from fleetlens.store.gathering import MAX_SMALL_WRITES, compact_tables
from fleetlens.store.graph import Graph, GraphBatch
from fleetlens.store.metrics import expire_samples
from fleetlens.store.unseen import (
    BLOCK_IDS,
    UnseenIds,
    make_block_table,
    make_unseen_table,
)

logger = logging.getLogger(__name__)

INTERVAL = 5 * MINUTE
RETRY_DELAY = 20

# Samples are loaded in the first cycle, and in every cycle whose number is a multiple of this.
SAMPLE_CYCLES = 3

SYNCED_TABLES = (
    model.HOST,
    model.TAG,
    model.GROUP,
    model.INTERFACE,
    model.ITEM,
    model.TRIGGER,
    model.EVENT,
    model.SAMPLE,
    model.HOST_TAG,
    model.HOST_GROUP,
    model.HOST_INTERFACE,
    model.HOST_ITEM,
    model.HOST_TRIGGER,
    model.TRIGGER_EVENT,
    model.ITEM_SAMPLE,
)

# Properties that are internal sync metadata or are set only by other jobs.
NOT_FROM_SOURCE = [
    "sync",
    "first_cycle",
    "objectid",
    "tags",
    "last_snapshot",
    *model.ITEM_ORIGIN_COLUMNS,
]

UNSEEN_EVENTS = make_unseen_table("unseen_event_ids")
EVENT_CENSUS = make_block_table(
    "event_census", **dict.fromkeys(BLOCK_STATS_COLUMNS, "bigint")
)


@dataclass(frozen=True)
class Cursor:
    """Sync progress: the last cycle, its timestamp and the event id high-water mark.

    Gaps below that id are tracked in ``UNSEEN_EVENTS``. ``bookmark`` is source-specific state.
    """

    cycle: int
    backfill_start: int
    clock: int
    eventid: int | None
    bookmark: Any = None

    @classmethod
    def stored_in(cls, graph: Graph) -> "Cursor | None":
        """Return the cursor of the last committed cycle, or None if no cycle has committed."""
        return cls(**graph.progress["sync"]) if "sync" in graph.progress else None


@dataclass(frozen=True)
class HousekeepingConfig:
    """Settings for limiting source load and maintaining the store.

    With a ``cadence``, history is read only in the first cycle and in those whose number is a
    multiple of it. With ``retention_days``, every cycle ends by removing older samples. A partition
    is compacted once it has more than ``max_writes`` small writes.
    """

    cadence: int | None = None
    retention_days: int | None = None
    max_writes: int = MAX_SMALL_WRITES

    def __post_init__(self):
        if self.cadence is not None and self.cadence < 1:
            raise ValueError("the cadence must be at least 1")
        if self.retention_days is not None and self.retention_days < 0:
            raise ValueError("the retention must not be negative")

    def is_due(self, cycle: int, default_cadence: int) -> bool:
        """Return whether a step that reads history should run in this cycle."""
        return cycle == 1 or cycle % (self.cadence or default_cadence) == 0

    def tidy(self, graph: Graph, now: int) -> None:
        """Expire old samples and compact small writes as part of the cycle's commit."""
        if self.retention_days is not None:
            expire_samples(graph, now - self.retention_days * DAY)
        tables = (*model.NODE_TYPES, *model.EDGE_TYPES, UNSEEN_EVENTS, EVENT_CENSUS)
        compact_tables(graph, tables, self.max_writes)


def get_unseen_event_ids(graph: Graph) -> UnseenIds:
    """Return the event ids that no sync cycle on this store has seen."""
    return UnseenIds(graph, UNSEEN_EVENTS, "eventid")


def _merge_with_new_events(
    graph: Graph, source: Source, last: Cursor, batch: GraphBatch
) -> tuple[int | None, Any]:
    """Merge unseen events, then ``batch``. Return the new high-water mark and bookmark.

    Any event with a clock after the start of the initial backfill is included, even if it arrives
    late or out of id order. Rows are requested from the source once, and only for unseen ids. If
    there are many gaps, block statistics first narrow the read to the blocks that have changed.
    """
    unseen_ids = get_unseen_event_ids(graph)

    def get_ranges_to_read() -> list[Range]:
        if unseen_ids.has_few_gaps(MAX_RANGES):
            return unseen_ids.listed()
        block_stats = source.census("alert_events", BLOCK_IDS)
        return unseen_ids.listed_in(
            stack.enter_context(changed_blocks(graph, EVENT_CENSUS, block_stats))
        )

    with ExitStack() as stack:
        incoming_df, bookmark = source.arrivals(
            "alert_events", get_ranges_to_read, last.bookmark
        )
        if incoming_df is None:
            graph.merge(batch)
            return last.eventid, bookmark
        recent_df = incoming_df.filter(col("clock") > last.backfill_start).distinct()
        incoming_df = stack.enter_context(staged(recent_df))
        event_batch = loads.sync_events(
            events.filter_trigger_events(unseen_ids.among(incoming_df)), last.cycle + 1
        )
        max_id_df = incoming_df.agg(greatest(F.max("eventid"), lit(last.eventid)))
        writes = partial(graph.merge, event_batch + batch), partial(
            unseen_ids.strike_off, incoming_df
        )
        (max_event_id,), *_ = run_in_parallel(graph.spark, [max_id_df.first, *writes])
    return max_event_id, bookmark


def run_cycle(
    graph: Graph,
    source: Source,
    now: int,
    backfill_days: int = BACKFILL_DAYS,
    with_samples: bool | None = None,
    with_templates: bool = False,
    metric_days: int = 0,
    housekeeping: HousekeepingConfig = HousekeepingConfig(),
) -> Cursor:
    """Refresh the inventory, then merge new events, current problems and, when due, samples.

    Host metrics for the last ``metric_days`` are also collected. All tables and the cursor are
    committed atomically at the end, so a failed cycle commits nothing and is safe to retry.
    Inventory parts known to be unchanged since the last cycle are not read.
    """
    backfill_start = now - backfill_days * DAY
    last = Cursor.stored_in(graph) or Cursor(0, backfill_start, backfill_start, None)
    cycle = last.cycle + 1

    parts = (*INVENTORY_PARTS, TEMPLATE_PART) if with_templates else INVENTORY_PARTS
    inventory = InventoryRefresh(graph, source, parts)
    batch = inventory.load(now) + loads.sync_problems(source, cycle)
    if with_samples is None:
        with_samples = housekeeping.is_due(cycle, SAMPLE_CYCLES)
    with ExitStack() as stack:
        if with_samples:
            # Stage the samples so that nodes and edges share a single history scan.
            latest_samples_df = stack.enter_context(
                staged(loads.get_latest_samples(source, now))
            )
            batch += loads.build_sample_load(latest_samples_df, cycle)
        max_event_id, bookmark = _merge_with_new_events(graph, source, last, batch)
    if metric_days and housekeeping.is_due(cycle, 1):
        metrics.merge_period(graph, source, since=now - metric_days * DAY, until=now)
    housekeeping.tidy(graph, now)
    inventory.note()
    cursor = Cursor(cycle, last.backfill_start, now, max_event_id, bookmark)
    graph.commit(sync=asdict(cursor))
    logger.info("cycle %d committed at %d", cycle, now)
    return cursor


def keep_in_sync(
    graph: Graph,
    source_factory: Callable[[int], Source],
    interval: int = INTERVAL,
    backfill_days: int = BACKFILL_DAYS,
    last_cycle: int | None = None,
    metric_days: int = 0,
    after_cycle: Callable[[Cursor], object] = lambda cursor: None,
    max_retries: int = 30,
    timer=time,
    housekeeping: HousekeepingConfig = HousekeepingConfig(),
) -> None:
    """Run sync cycles from the stored cursor, sleeping ``interval`` seconds between them.

    ``source_factory`` reopens the source for each cycle's timestamp. ``after_cycle`` must succeed
    before the next cycle begins, and is called again for the last cycle on restart. A failed step
    is retried up to ``max_retries`` times in a row. ``timer`` provides ``time()`` and ``sleep()``.
    """

    def run_next_cycle() -> None:
        now = int(timer.time())
        options = dict(metric_days=metric_days, housekeeping=housekeeping)
        run_cycle(graph, source_factory(now), now, backfill_days, **options)

    def run_after_cycle_hook() -> None:
        after_cycle(Cursor.stored_in(graph))

    def run_with_retries(step: Callable[[], None]) -> None:
        for _ in range(max_retries):
            try:
                return step()
            except Exception:
                logger.exception("cycle failed; trying again in %d s", RETRY_DELAY)
                timer.sleep(RETRY_DELAY)
                graph.refresh()
        return step()

    def count_completed_cycles() -> int:
        cursor = Cursor.stored_in(graph)
        return cursor.cycle if cursor else 0

    if count_completed_cycles():
        run_with_retries(run_after_cycle_hook)
    sleep_seconds = 0
    while last_cycle is None or count_completed_cycles() < last_cycle:
        timer.sleep(sleep_seconds)
        run_with_retries(run_next_cycle)
        run_with_retries(run_after_cycle_hook)
        sleep_seconds = interval


def sync_cycle(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
    backfill_days: int = BACKFILL_DAYS,
    with_samples: bool = True,
    with_templates: bool = False,
) -> DataFrame:
    """Run one sync cycle and return the graph's row counts per node label and edge type."""
    graph = Graph(spark, store)
    run_cycle(
        graph,
        open_source(spark, source),
        now,
        backfill_days,
        with_samples,
        with_templates,
    )
    template_tables = (model.TEMPLATE, model.HOST_TEMPLATE) if with_templates else ()
    return graph.counts(SYNCED_TABLES + template_tables)


def sync_event_gaps(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Run one sync cycle and return the unseen event id ranges below the high-water mark.

    A wide range suggests a missing export file. Its events are loaded whenever they arrive.
    """
    graph = Graph(spark, store)
    run_cycle(graph, open_source(spark, source), now)
    return get_unseen_event_ids(graph).gaps()


def sync_pending_edges(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Run one sync cycle and list the missing triggers and items referenced by events and samples.

    These are disabled, deleted or not yet exported. Each gets its edges as soon as it is stored.
    """
    graph = Graph(spark, store)
    run_cycle(graph, open_source(spark, source), now)
    return graph.pending_edges()


def sync_loop(
    spark: SparkSession,
    source: SourceLike,
    store: str,
    interval: int = INTERVAL,
    backfill_days: int = BACKFILL_DAYS,
    metric_days: int = 1,
    connect: str | None = None,
    last_cycle: int | None = None,
    cadence: int | None = None,
    retention_days: int | None = None,
    max_writes: int = MAX_SMALL_WRITES,
) -> DataFrame:
    """Sync the graph and its metrics continuously until stopped, or until ``last_cycle``.

    If ``connect`` names a ``module:function`` that opens graph database sessions, each cycle ends
    by publishing its inserts and updates. A restart publishes pending changes before resuming.
    By default, metrics are collected every cycle and retained indefinitely; ``cadence`` limits
    history reads and ``retention_days`` limits retention. Partitions with more than ``max_writes``
    small writes are compacted.
    """
    graph, source = Graph(spark, store), open_source(spark, source)
    session_factory = pkgutil.resolve_name(connect) if connect else None

    def reopen_source(_: int) -> Source:
        # A new wrapper reopens every table, so each cycle sees the files added since the last one.
        return FrameSource(spark, source)

    def publish(_: Cursor) -> None:
        if session_factory:
            graph_database.publish_changes(graph, session_factory)

    schedule_args = interval, backfill_days, last_cycle, metric_days
    housekeeping = HousekeepingConfig(cadence, retention_days, max_writes)
    keep_in_sync(
        graph,
        reopen_source,
        *schedule_args,
        after_cycle=publish,
        housekeeping=housekeeping
    )
    return graph.counts(SYNCED_TABLES)


def sync_unattended(
    spark: SparkSession,
    source: SourceLike,
    store: str,
    interval: int = INTERVAL,
    backfill_days: int = BACKFILL_DAYS,
    metric_days: int = 1,
    cadence: int = SAMPLE_CYCLES,
    retention_days: int = metrics.RETENTION_DAYS,
    connect: str | None = None,
    last_cycle: int | None = None,
) -> DataFrame:
    """Run the sync loop with reduced source load and automatic cleanup that needs no downtime.

    History is read only in the first cycle and in every ``cadence``-th. Each cycle ends by removing
    samples older than ``retention_days`` and their edges. The cadence is preserved across restarts.
    """
    schedule_args = interval, backfill_days, metric_days, connect, last_cycle
    return sync_loop(spark, source, store, *schedule_args, cadence, retention_days)


def reconcile_graph(
    spark: SparkSession,
    source: SourceLike,
    store: str,
    now: int = DEFAULT_NOW,
    backfill_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Return the nodes and edges that differ between a store and a fresh sync of its source.

    The sync does not propagate deletes, so a store drifts. The expected graph is synced into a
    temporary store, and each ``finding`` is missing, stale or changed. Neither the store nor the
    source is modified.
    """
    stored_graph = Graph.existing(spark, store)
    expected_graph = Graph(spark)
    run_cycle(expected_graph, open_source(spark, source), now, backfill_days)

    def diff_table(table: model.NodeType | model.EdgeType) -> DataFrame:
        properties = sorted(table.columns.keys() - {*table.key, *NOT_FROM_SOURCE})
        return diff_rows(
            table, stored_graph.read(table), expected_graph.read(table), properties
        )

    return audit.union_all(map(diff_table, SYNCED_TABLES))
