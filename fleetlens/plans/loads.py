"""Standalone jobs for the individual sync stages. Each returns the stored data after its merge.

Each stage also merges the source nodes of its edges, so it can run on an empty store.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.clock import DAY, DEFAULT_NOW
from fleetlens.operators import discovery, events, loads, samples
from fleetlens.plans.common import BACKFILL_DAYS, merge_loads
from fleetlens.sources import Source, SourceLike, open_source
from fleetlens.sources.schemas import ACTIVE, FLAG_DISCOVERED, PROBLEM
from fleetlens.store import model
from fleetlens.store.graph import EdgeBatch, Graph, GraphBatch, NodeBatch


def load_hosts(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync one node per monitored host, with its main address and sync time."""
    graph = merge_loads(spark, store, loads.sync_hosts(open_source(spark, source), now))
    return graph.read(model.HOST).drop("tags")


def load_tags(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync the tags of active hosts as shared nodes, with an edge from each host."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.sync_hosts(source, now) + loads.sync_tags(source)
    )
    return graph.read(model.HOST_TAG)


def load_groups(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync every host group and link its monitored members."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.sync_hosts(source, now) + loads.sync_groups(source)
    )
    return graph.with_edges(model.HOST_GROUP)


def load_interfaces(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync every interface and link it to its host if the host is monitored."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.sync_hosts(source, now) + loads.sync_interfaces(source)
    )
    return graph.with_edges(model.HOST_INTERFACE)


def load_templates(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync the templates in use and link the monitored hosts that use them directly."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.sync_hosts(source, now) + loads.sync_templates(source)
    )
    return graph.with_edges(model.HOST_TEMPLATE)


def load_items(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync the enabled items and link each to its host if the host is monitored."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.sync_hosts(source, now) + loads.sync_items(source)
    )
    items = graph.with_edges(model.HOST_ITEM)
    return items.select("itemid", "name", "key_", "value_type", "units", "hostid")


def merge_item_snapshots(
    spark: SparkSession,
    snapshots: Iterable[SourceLike],
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Merge inventory snapshots in order, recording the ``last_snapshot`` each item appeared in.

    Nothing is deleted: an item missing from later snapshots keeps its last known state, and an
    item that moves to another host gets a second edge.
    """
    graph = Graph(spark, store)
    for snapshot_id, snapshot in enumerate(
        snapshots, start=graph.progress.get("snapshot", 0) + 1
    ):
        source = open_source(spark, snapshot)
        graph.merge(
            loads.sync_hosts(source, now) + loads.sync_items(source, snapshot_id)
        )
        graph.commit(snapshot=snapshot_id)
    items = graph.with_edges(model.HOST_ITEM)
    return items.select("itemid", "name", "units", "last_snapshot", "hostid")


def discovered_item_enrichment(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Upsert discovered items, enriched with their prototype and discovery rule when known.

    Each item is linked to its host if the host is in the store. Other nodes are unchanged.
    """
    source = open_source(spark, source)
    items = discovery.resolve_discovered_items(
        source.items, source.discovery, source.hosts
    )
    host_cols = "owner_hostid AS hostid", "owner_host AS host"
    lineage_cols = "prototype_itemid", "prototype_name", "rule_itemid", "rule_name"
    return (
        merge_loads(
            spark,
            store,
            [NodeBatch(model.ITEM, items), EdgeBatch(model.HOST_ITEM, items)],
        )
        .read(model.ITEM)
        .join(source.items.filter(f"flags = {FLAG_DISCOVERED}"), "itemid", "left_semi")
        .selectExpr("itemid", *host_cols, "name", *lineage_cols)
    )


def load_triggers(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync the enabled triggers and link each to every monitored host that it references."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.sync_hosts(source, now) + loads.sync_triggers(source)
    )
    return graph.with_edges(model.HOST_TRIGGER)


def _build_event_backfill(source: Source, now: int, days: int) -> GraphBatch:
    return loads.sync_events(
        samples.after(events.read_trigger_events(source), now - days * DAY)
    )


def _merge_and_read_events(
    source: Source, store: str | None, batch: GraphBatch
) -> DataFrame:
    graph = merge_loads(source.spark, store, loads.build_trigger_load(source) + batch)
    return graph.with_edges(model.TRIGGER_EVENT).drop("objectid", "first_cycle")


def load_events(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
    backfill_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Load the recent trigger events and link them to their triggers."""
    source = open_source(spark, source)
    batch = _build_event_backfill(source, now, backfill_days)
    return _merge_and_read_events(source, store, batch).drop("name", "ativo")


def load_problems(
    spark: SparkSession, source: SourceLike, store: str | None = None
) -> DataFrame:
    """Load the problem records as active events and link them to their triggers."""
    source = open_source(spark, source)
    return _merge_and_read_events(source, store, loads.sync_problems(source)).drop(
        "value"
    )


def load_events_and_problems(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
    backfill_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Load the recent trigger events, then merge the problem records into the same nodes."""
    source = open_source(spark, source)
    batch = _build_event_backfill(source, now, backfill_days) + loads.sync_problems(
        source
    )
    return _merge_and_read_events(source, store, batch)


def load_latest_samples(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Store each item's latest float and unsigned sample from the last ten minutes."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.build_item_load(source) + loads.sync_samples(source, now)
    )
    stored_samples = graph.with_linked(model.ITEM_SAMPLE)
    return stored_samples.select(
        "id", "itemid", "clock", "value", "tipo", "timestamp", "linked"
    )


def latest_item_values(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Store the latest samples and return each with its linked item's name and units, if any."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.build_item_load(source) + loads.sync_samples(source, now)
    )
    linked_items = graph.read(model.ITEM_SAMPLE).join(graph.read(model.ITEM), "itemid")
    return (
        graph.read(model.SAMPLE)
        .join(linked_items, list(model.SAMPLE.key), "left")
        .select("id", "itemid", "clock", "value", "tipo", "timestamp", "name", "units")
    )


def traverse_firing_triggers(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync hosts and triggers, then traverse from active hosts to their firing triggers."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.sync_hosts(source, now) + loads.sync_triggers(source)
    )
    return graph.traverse(
        model.HOST_TRIGGER, {"status": ACTIVE}, {"value": PROBLEM}
    ).select(
        "source.hostid",
        "source.host",
        "target.triggerid",
        "target.description",
        "target.priority",
    )


def traverse_main_interfaces(
    spark: SparkSession,
    source: SourceLike,
    store: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Sync hosts and interfaces, then traverse from active hosts to their main interfaces."""
    source = open_source(spark, source)
    graph = merge_loads(
        spark, store, loads.sync_hosts(source, now) + loads.sync_interfaces(source)
    )
    return graph.traverse(model.HOST_INTERFACE, {"status": ACTIVE}, {"main": 1}).select(
        "source.hostid", "source.host", "target.interfaceid", "target.ip", "target.port"
    )
