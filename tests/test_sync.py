"""Test the sync and metric jobs across multiple runs against the same store."""

import pytest

from fleetlens.functions.clock import DAY, HOUR
from fleetlens.plans import loads, metrics, reports, sync, upkeep
from fleetlens.sinks.graph_database import publish_changes
from fleetlens.sources import ParquetSource
from fleetlens.store import model
from fleetlens.store.graph import Graph
from fleetlens.store.metrics import METRIC_EDGES, expire_samples
from tests.compare import collect_sorted_rows
from tests.fleet import NOW, FleetBuilder, FakeClock, make_df
from tests.receiver import FakeGraphDatabase


def test_sync_cycle_is_idempotent_and_preserves_graph_integrity(
    spark, odd_tables, store
):
    def list_folders():
        return [Graph(spark, store).folders(table) for table in upkeep.ALL_TABLES]

    sync.sync_cycle(spark, odd_tables, store, with_templates=True)
    initial_folders = list_folders()
    sync.sync_cycle(spark, odd_tables, store, with_templates=True)
    assert list_folders() == initial_folders
    assert upkeep.store_key_violations(spark, store).isEmpty()
    assert {
        row.total for row in upkeep.store_dangling_edges(spark, store).collect()
    } == {0}


def test_sync_loop_retries_resumes_and_loads_late_arriving_events(spark, fleet, store):
    fleet.measured(1, [10.0])
    fleet.trigger(7, 1)
    fleet.event(100, 7, NOW - 60)
    fleet.problem(100, 7, NOW - 50, severity=5)
    source_dir, attempt_times = fleet.write(), []

    def open_flaky_source(now):
        attempt_times.append(now - NOW)
        if len(attempt_times) == 1:
            raise ConnectionError
        return ParquetSource(spark, source_dir)

    sync.keep_in_sync(
        Graph(spark, store), open_flaky_source, last_cycle=1, timer=FakeClock(NOW)
    )
    fleet.event(101, 7, NOW - 3 * DAY)
    fleet.event(102, 7, NOW - 8 * DAY)
    fleet.floats(1, [20.0], last=NOW + 200)
    fleet.write()
    graph = Graph(spark, store)
    sync.keep_in_sync(
        graph, open_flaky_source, last_cycle=2, timer=FakeClock(NOW + 300)
    )

    assert attempt_times == [0, sync.RETRY_DELAY, 300]
    assert collect_sorted_rows(
        graph.read(model.EVENT), "eventid", "severity", "value", "first_cycle"
    ) == [
        (100, 5, 1, 1),
        (101, 2, 1, 2),
    ]
    assert collect_sorted_rows(graph.read(model.TRIGGER_EVENT)) == [(7, 100), (7, 101)]
    assert collect_sorted_rows(graph.read(model.SAMPLE), "value") == [(10.0,)]


def test_sync_loads_late_event_with_id_below_cursor(spark, fleet, store):
    fleet.event(1, 7, NOW - 2 * DAY)
    fleet.event(4, 7, NOW - HOUR)
    fleet.problem(3, 7, NOW - DAY)
    sync.sync_cycle(spark, fleet.write(), store)
    fleet.event(2, 7, NOW - DAY)
    fleet.event(3, 7, NOW - DAY)
    sync.sync_cycle(spark, fleet.write(), store, NOW + 300)
    graph = Graph(spark, store)
    stored_rows = collect_sorted_rows(
        graph.read(model.EVENT), "eventid", "value", "first_cycle"
    )
    assert stored_rows == [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 1, 1)]
    assert sync.Cursor.stored_in(graph).eventid == 4


def test_sync_links_event_to_trigger_loaded_in_next_cycle(spark, fleet, store):
    fleet.measured(1, [])
    fleet.event(1, 7, NOW)
    sync.sync_cycle(spark, fleet.write(), store)
    fleet.trigger(7, 1)
    sync.sync_cycle(spark, fleet.write(), store, NOW + 300)
    assert collect_sorted_rows(Graph(spark, store).read(model.TRIGGER_EVENT)) == [
        (7, 1)
    ]


def test_sync_updates_report_data_and_publishes_pending_changes_on_restart(
    spark, fleet, store, tmp_path
):
    database = FakeGraphDatabase(tmp_path / "received")

    def run_until(cycle):
        graph = Graph(spark, store)
        source = ParquetSource(spark, fleet.write())
        sync.keep_in_sync(
            graph,
            lambda _: source,
            last_cycle=cycle,
            metric_days=1,
            after_cycle=lambda _: publish_changes(graph, database.connect, writers=1),
            max_retries=0,
            timer=FakeClock(NOW + 300 * cycle),
        )
        return collect_sorted_rows(
            reports.fleet_health(spark, graph, NOW), "media", "num_amostras"
        )

    fleet.measured(1, [10.0])
    fleet.trigger(7, 1)
    fleet.event(1, 7, NOW)
    database.refusal.touch()
    with pytest.raises(Exception, match="refused"):
        run_until(1)
    node_labels = {label for label, *_ in database.take()}
    database.refusal.unlink()
    assert run_until(1) == [(10.0, 1)]
    edge_labels = {
        "TEM",
        "TEM_ITEM",
        "TEM_TRIGGER",
        "GEROU",
        "TEM_VALOR",
        "TEVE_METRICA",
        "REGISTROU",
    }
    assert {label for label, *_ in database.take()} == node_labels | edge_labels

    fleet.unsigned(1, [30])
    assert run_until(2) == [(30.0, 1)]
    published_changes = sorted(row[:2] for row in database.take())
    assert published_changes == [("Host", "changed"), ("Metrica", "changed")]


def test_reconcile_reports_drift_without_modifying_store(spark, fleet, store, tmp_path):
    updated_fleet = FleetBuilder(tmp_path / "later")
    fleet.host(1)
    fleet.item(10, 1)
    updated_fleet.host(1, name="renamed", status=1)
    updated_fleet.item(11, 9)
    sync.sync_cycle(spark, fleet.write(), store)
    assert sync.reconcile_graph(spark, fleet.write(), store, NOW + 60).isEmpty()
    assert collect_sorted_rows(
        sync.reconcile_graph(spark, updated_fleet.write(), store)
    ) == [
        ("Host", "1", "", "", "changed", "name,status,status_txt"),
        ("Item", "10", "", "", "stale", ""),
        ("Item", "11", "", "", "missing", ""),
        ("TEM_ITEM", "1", "10", "", "stale", ""),
    ]
    assert sync.Cursor.stored_in(Graph(spark, store)).cycle == 1


def test_failed_sync_cycle_commits_nothing(spark, fleet, store):
    fleet.measured(1, [10.0])
    source = ParquetSource(spark, fleet.write())
    # Add a corrupt Parquet file so the cycle fails partway through.
    (fleet.folder / "host_items.parquet" / "damaged.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="damaged.parquet"):
        sync.keep_in_sync(
            Graph(spark, store), lambda _: source, last_cycle=1, max_retries=0
        )
    graph = Graph(spark, store)
    assert sync.Cursor.stored_in(graph) is None
    assert graph.read(model.HOST).isEmpty()


def test_problem_stays_active_after_removal_from_source(spark, fleet, store, tmp_path):
    fleet.problem(1, 7, NOW)
    loads.load_problems(spark, fleet.write(), store)
    updated_fleet = FleetBuilder(tmp_path / "later")
    updated_fleet.event(1, 7, NOW)
    stored_df = loads.load_events_and_problems(spark, updated_fleet.write(), store)
    assert collect_sorted_rows(stored_df, "name", "ativo", "value", "triggerid") == [
        ("trouble", True, 1, None)
    ]


def test_snapshot_merge_upserts_without_deleting(spark, fleet, store, tmp_path):
    updated_fleet = FleetBuilder(tmp_path / "later")
    fleet.host(1)
    fleet.item(10, 1, "vanishes")
    fleet.item(11, 1, "moves")
    updated_fleet.host(2)
    updated_fleet.item(11, 2, "moved", units=None)
    updated_fleet.item(12, 3, "orphan")
    assert collect_sorted_rows(
        loads.merge_item_snapshots(spark, [fleet.write(), updated_fleet.write()], store)
    ) == [
        (10, "vanishes", "%", 1, 1),
        (11, "moved", "", 2, 1),
        (11, "moved", "", 2, 2),
        (12, "orphan", "%", 2, None),
    ]


def test_discovered_items_link_only_to_parents_of_expected_type(spark, fleet):
    fleet.host(1)
    for flags, itemids in {
        1: (10, 11),
        2: (20, 21),
        4: (30, 31, 32, 33),
        0: (40,),
    }.items():
        for itemid in itemids:
            fleet.item(itemid, 1 if itemid == 30 else 2, flags=flags)
    links = [
        (20, 11),
        (20, 10),
        (21, 20),
        (30, 20),
        (30, 20),
        (30, 21),
        (31, 5),
        (31, 21),
    ]
    fleet.add("item_discovery", *links, (32, 10), (32, 32), (40, 20), (99, 20))
    enriched_df = loads.discovered_item_enrichment(spark, fleet.write())
    assert collect_sorted_rows(
        enriched_df, "itemid", "prototype_itemid", "rule_itemid", "host"
    ) == [
        (30, 20, 10, "host-1"),
        (31, 21, None, None),
        (32, None, None, None),
        (33, None, None, None),
    ]


def test_latest_item_values_include_samples_without_matching_item(spark, fleet):
    fleet.measured(1, [1.0])
    fleet.unsigned(2, [2])
    latest_df = loads.latest_item_values(spark, fleet.write())
    assert collect_sorted_rows(latest_df, "id", "tipo", "name") == [
        (f"1_{NOW}", "float", "CPU load"),
        (f"2_{NOW}", "uint", None),
    ]


def test_setup_preserves_rows_and_audits_detect_duplicate_keys_and_dangling_edges(
    spark, fleet, store
):
    graph = Graph(spark, store)
    metric_row = (1, 2, NOW, "cpu", 5.0, "%", "", "h", "CPU", False)
    graph.write(
        model.HOST_METRIC, make_df(spark, [metric_row] * 2, **model.HOST_METRIC.columns)
    )
    graph.write(model.HOST_ITEM, make_df(spark, [(1, 2)], **model.HOST_ITEM.columns))
    graph.commit()
    upkeep.setup_store_and_audit_keys(spark, fleet.write(), store)

    keys = {name: table.key for name, table in Graph(spark, store).tables().items()}
    assert keys == {table.name: table.key for table in upkeep.ALL_TABLES}
    assert collect_sorted_rows(upkeep.store_key_violations(spark, store)) == [
        ("MetricaHost", f"1_2_{NOW}", 2)
    ]
    dangling_df = upkeep.store_dangling_edges(spark, store)
    assert collect_sorted_rows(dangling_df.filter("total > 0")) == [("TEM_ITEM", 1)]


def assert_stored_ages(graph, expected_ages):
    """Assert that the metric table and both edge tables have exactly these sample ages, in seconds."""
    for table in (model.HOST_METRIC, *METRIC_EDGES):
        assert (
            sorted(
                NOW - clock
                for (clock,) in collect_sorted_rows(graph.read(table), "clock")
            )
            == expected_ages
        )


def test_overlapping_collections_update_values_and_keep_edges_consistent(
    spark, fleet, store
):
    fleet.measured(1, [10.0, 20.0], step=2 * DAY)
    metrics.collect_host_metrics(spark, fleet.write(), store, days=3)
    fleet.unsigned(1, [4, 5])
    metrics.collect_host_metrics(spark, fleet.write(), store)
    graph = Graph(spark, store)
    assert collect_sorted_rows(graph.read(model.HOST_METRIC), "valor") == [
        (4.0,),
        (5.0,),
        (10.0,),
    ]
    assert_stored_ages(graph, [0, 60, 2 * DAY])


def test_incremental_collection_merges_only_changed_days_and_items(
    spark, fleet, store, monkeypatch
):
    original_merge = metrics.merge_metrics
    merged_keys = []

    def run_collection():
        merged_keys.clear()
        metrics.collect_incremental(
            Graph(spark, store), ParquetSource(spark, fleet.write()), NOW
        )
        return [(itemid, (NOW - clock) // DAY) for itemid, clock in merged_keys]

    def merge_spy(graph, rows, days):
        merged_keys.extend(collect_sorted_rows(rows, "itemid", "clock"))
        original_merge(graph, rows, days)

    monkeypatch.setattr(metrics, "merge_metrics", merge_spy)
    fleet.measured(1, [1.0, 2.0], step=90 * DAY)
    fleet.floats(2, [3.0], last=NOW - 5 * DAY)
    assert run_collection() == [(1, 90), (1, 0)]
    assert run_collection() == []
    fleet.unsigned(1, [7], last=NOW - 90 * DAY)
    fleet.item(2, 1)
    assert run_collection() == [(1, 90), (2, 5)]
    assert collect_sorted_rows(
        Graph(spark, store).read(model.HOST_METRIC), "valor"
    ) == [(2.0,), (3.0,), (7.0,)]


def test_compacting_small_writes_preserves_rows(spark, store):
    graph = Graph(spark, store)
    rows = [(1, NOW), (2, NOW), (3, NOW - DAY)]
    for row in rows:
        graph.write(
            model.ITEM_SAMPLE, make_df(spark, [row], **model.ITEM_SAMPLE.columns)
        )
    graph.commit()
    upkeep.gather_small_writes(spark, store, max_writes=1)
    graph.refresh()
    assert len(graph.listed(model.ITEM_SAMPLE)) == 2
    assert collect_sorted_rows(graph.read(model.ITEM_SAMPLE)) == rows


def test_retention_is_atomic_and_idempotent(spark, fleet, store):
    month = 30 * DAY
    fleet.measured(1, [1.0, 2.0], last=NOW - month, step=1)
    fleet.floats(1, [3.0, 4.0], step=40 * DAY)
    source_dir = fleet.write()
    metrics.load_host_metrics(spark, source_dir, store)
    loads.load_latest_samples(spark, source_dir, store)
    expire_samples(Graph(spark, store), NOW)
    assert_stored_ages(Graph(spark, store), [0, month, month + 1, 40 * DAY])

    assert sum(row.removed for row in metrics.trim_store(spark, store).collect()) == 2
    assert sum(row.removed for row in metrics.trim_store(spark, store).collect()) == 0
    assert_stored_ages(Graph(spark, store), [0, month])

    metrics.trim_store(spark, store, now=NOW + month + 1)
    counts_df = Graph(spark, store).counts(
        [model.SAMPLE, model.ITEM_SAMPLE, model.ITEM]
    )
    assert collect_sorted_rows(counts_df) == [
        ("Item", 1),
        ("Metrica", 0),
        ("TEM_VALOR", 0),
    ]


def test_hourly_trends_can_be_recomputed_from_any_timestamp(spark, fleet, store):
    fleet.measured(1, [1.0, 2.0], step=3 * DAY)
    metrics.hourly_trends(spark, fleet.write(), store)
    fleet.floats(1, [4.0, 9.0], last=NOW + HOUR + 5, step=HOUR)
    trends_df = metrics.hourly_trends(spark, fleet.write(), store, since=NOW + 5)
    assert collect_sorted_rows(trends_df, "clock", "num", "value_avg", "linked") == [
        (NOW - 3 * DAY, 1, 1.0, True),
        (NOW, 2, 3.0, True),
        (NOW + HOUR, 1, 9.0, True),
    ]


def test_sample_with_millisecond_timestamp_is_not_duplicated_or_expired(
    spark, fleet, store
):
    fleet.measured(1, [1.0], last=NOW * 1000)
    source_dir = fleet.write()
    for _ in range(2):
        metrics.collect_host_metrics(spark, source_dir, store)
    metrics.trim_store(spark, store)
    assert_stored_ages(Graph(spark, store), [NOW - NOW * 1000])
