"""Incremental refresh of the inventory parts that may have changed.

A cycle runs every few minutes, while most inventory tables change a few times a day. Merges are
idempotent, so one can be skipped without reading any data if both its source and target tables are
unchanged. Changes are detected with a *fingerprint* that is committed with each cycle.
"""

import json
from collections.abc import Callable, Sequence
from functools import cache
from hashlib import sha256
from typing import NamedTuple

from fleetlens import __version__
from fleetlens.operators import loads
from fleetlens.sources import FrameSource, Source
from fleetlens.store import model
from fleetlens.store.graph import Graph, GraphBatch

# Key in the store's progress metadata that holds each part's fingerprint.
INVENTORY_VERSIONS = "inventory_stamps"

# Every part depends on these tables: they determine which hosts, and so which edges, are stored.
HOST_TABLES = ("fleet_hosts", "host_interfaces")


class InventoryPart(NamedTuple):
    """A host ``edge`` type, its ``load`` function and the tables it ``reads`` besides ``HOST_TABLES``."""

    edge: model.EdgeType
    load: Callable[[Source], GraphBatch]
    reads: tuple[str, ...] = ()


INVENTORY_PARTS = (
    InventoryPart(model.HOST_TAG, loads.sync_tags, ("host_tags",)),
    InventoryPart(model.HOST_GROUP, loads.sync_groups, ("host_groups", "host_links")),
    InventoryPart(model.HOST_INTERFACE, loads.sync_interfaces),
    InventoryPart(model.HOST_ITEM, loads.sync_items, ("host_items",)),
    InventoryPart(
        model.HOST_TRIGGER,
        loads.sync_triggers,
        ("host_items", "alert_triggers", "trigger_functions"),
    ),
)
TEMPLATE_PART = InventoryPart(
    model.HOST_TEMPLATE, loads.sync_templates, ("host_links",)
)


class InventoryRefresh:
    """Incremental refresh of the hosts and the given ``parts`` for one cycle.

    Each table's version is captured once, before the table is opened, so a change made in between
    is merged again in the next cycle and never missed. For an unversioned source, such as a
    database, all parts are merged in every cycle.
    """

    def __init__(
        self,
        graph: Graph,
        source: Source,
        parts: Sequence[InventoryPart] = INVENTORY_PARTS,
    ):
        table_names = {*HOST_TABLES, *(name for part in parts for name in part.reads)}
        self._graph, self._parts = graph, parts
        self._versions = {name: source.version(name) for name in table_names}
        self._open = cache(source.table)

    def due(self) -> list[InventoryPart]:
        """Return the parts whose source changed or whose target tables another job wrote to."""
        saved_fingerprints = self._graph.progress.get(INVENTORY_VERSIONS, {})
        unchanged = dict(self._stamps().items() & saved_fingerprints.items())
        return [part for part in self._parts if part.edge.name not in unchanged]

    def load(self, now: int) -> GraphBatch:
        """Build the batch for the stale parts and the hosts, whose sync time changes every cycle."""
        batch = loads.sync_hosts(self._with_hosts(), now)
        for part in self.due():
            batch += part.load(self._with_hosts(*part.reads))
        return batch

    def note(self) -> None:
        """Record the fingerprints for the next commit. Call after all of the cycle's writes."""
        self._graph.note(**{INVENTORY_VERSIONS: self._stamps()})

    def _with_hosts(self, *table_names: str) -> Source:
        """Expose only the host tables and ``table_names``, so a load's fingerprint covers its reads."""
        tables = {name: self._open(name) for name in (*HOST_TABLES, *table_names)}
        return FrameSource(self._graph.spark, **tables)

    def _stamps(self) -> dict[str, str]:
        fingerprints = {}
        for edge, _, table_names in self._parts:
            versions = [self._versions[name] for name in (*HOST_TABLES, *table_names)]
            if None not in versions:
                # Data directories are immutable, so their names identify their contents.
                directories = [
                    sorted(self._graph.listed(t))
                    for t in (edge.source, edge, edge.target)
                ]
                state = json.dumps([__version__, versions, directories])
                fingerprints[edge.name] = sha256(state.encode()).hexdigest()
        return fingerprints
