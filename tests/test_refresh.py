"""A sync cycle upserts only inventory that may have changed, and matches a full refresh."""

import os

import pytest

from fleetlens.operators.refresh import INVENTORY_PARTS, TEMPLATE_PART, InventoryRefresh
from fleetlens.plans import sync
from fleetlens.sources import FrameSource, LandedSource, ParquetSource, open_source
from fleetlens.store import model
from fleetlens.store.graph import Graph
from fleetlens.store.tables import Store
from tests.compare import collect_sorted_rows
from tests.fleet import NOW, make_df, corrupt_file

INVENTORY_EDGES = {part.edge for part in INVENTORY_PARTS}


def due(graph, source) -> set:
    return {part.edge for part in InventoryRefresh(graph, source).due()}


@pytest.mark.parametrize(
    ("table", "edges"),
    [
        ("alert_events", set()),
        ("host_tags", {model.HOST_TAG}),
        ("host_links", {model.HOST_GROUP}),
        ("trigger_functions", {model.HOST_TRIGGER}),
        ("host_items", {model.HOST_ITEM, model.HOST_TRIGGER}),
        ("host_interfaces", INVENTORY_EDGES),
        ("fleet_hosts", INVENTORY_EDGES),
    ],
)
def test_modified_file_invalidates_dependent_parts(spark, fleet, store, table, edges):
    graph = Graph(spark, store)
    source = open_source(spark, fleet.write())
    assert due(graph, source) == INVENTORY_EDGES
    InventoryRefresh(graph, source).note()
    os.utime(fleet.folder / f"{table}.parquet" / "0.parquet", (NOW, NOW))
    assert due(graph, source) == edges


def test_unversioned_or_uncommitted_parts_always_need_refresh(spark, fleet, store):
    graph = Graph(spark, store)
    parquet_source = ParquetSource(spark, fleet.write())
    source = FrameSource(spark, parquet_source, host_tags=parquet_source.tags)
    InventoryRefresh(graph, source).note()
    assert due(graph, source) == due(graph, parquet_source) == {model.HOST_TAG}
    assert InventoryRefresh(graph, parquet_source, [TEMPLATE_PART]).due() == [
        TEMPLATE_PART
    ]
    graph.refresh()
    assert due(graph, parquet_source) == INVENTORY_EDGES


def test_snapshot_version_is_stable_until_reloaded(spark, fleet, store):
    parquet_source = ParquetSource(spark, fleet.write())
    snapshot = LandedSource(Store(spark))
    graph = Graph(spark, store)
    snapshot.land(parquet_source)
    InventoryRefresh(graph, snapshot).note()
    assert due(graph, snapshot) == set()
    snapshot.land(parquet_source)
    assert due(graph, snapshot) == INVENTORY_EDGES


def test_cycles_skip_unchanged_files_and_apply_all_changes(spark, fleet, store):
    def run_cycle() -> Graph:
        graph = Graph(spark, store)
        sync.run_cycle(graph, source, NOW + next(offsets), with_samples=False)
        return graph

    fleet.host(1)
    fleet.host(2, ip=False)
    fleet.item(10, 1, "first")
    fleet.item(20, 2, "second")
    fleet.add("host_tags", (1, "site", "north"), (2, "site", "north"))
    source = ParquetSource(spark, fleet.write())
    offsets = iter(range(4))
    assert collect_sorted_rows(run_cycle().read(model.HOST_ITEM)) == [(1, 10)]

    # Adding an IP address makes host 2 monitored, so its item is linked although no item changed.
    fleet.interface(2, "10.0.0.2")
    fleet.write()
    graph = run_cycle()
    assert collect_sorted_rows(graph.read(model.HOST_ITEM)) == [(1, 10), (2, 20)]

    for table in ("host_tags", "host_groups", "host_links", "alert_triggers"):
        corrupt_file(fleet.folder / f"{table}.parquet" / "0.parquet")
    previous_sync_times = collect_sorted_rows(graph.read(model.HOST), "sync")
    graph.upsert(
        model.ITEM, make_df(spark, [(10, "renamed")], itemid="bigint", name="string")
    )
    graph.commit()
    assert due(graph, source) == {model.HOST_ITEM}
    graph = run_cycle()
    assert collect_sorted_rows(graph.read(model.ITEM), "itemid", "name") == [
        (10, "first"),
        (20, "second"),
    ]
    assert collect_sorted_rows(graph.read(model.HOST_TAG), "hostid") == [(1,), (2,)]
    assert min(collect_sorted_rows(graph.read(model.HOST), "sync")) > max(
        previous_sync_times
    )
    assert due(graph, source) == set()
