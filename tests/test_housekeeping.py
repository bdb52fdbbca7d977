"""The sync loop limits source reads, enforces retention and compacts the store as it runs."""

import pytest

from fleetlens.functions.clock import DAY, HOUR
from fleetlens.plans import metrics, sync
from fleetlens.sources import ParquetSource
from fleetlens.store import model
from fleetlens.store.graph import Graph
from fleetlens.store.layers import get_table_folders
from fleetlens.store.metrics import (
    METRIC_EDGES,
    expire_samples,
    summarize_metric_changes,
)
from tests.compare import collect_sorted_rows
from tests.fleet import NOW, FakeClock
from tests.writes import WriteTracker


class SpySource(ParquetSource):
    """Parquet source that records the names of the tables it opens."""

    def __init__(self, spark, source_dir, opened_tables):
        super().__init__(spark, source_dir)
        self._opened = opened_tables

    def table(self, name):
        self._opened.add(name)
        return super().table(name)


def test_sync_keeps_cadence_across_restarts_and_applies_retention_each_cycle(
    spark, fleet, store
):
    def restart_and_sync(cycle: int) -> tuple:
        graph, opened_tables = Graph(spark, store), set()
        snapshot = get_table_folders(graph, model.HOST_METRIC)
        sync.keep_in_sync(
            graph,
            lambda _: SpySource(spark, fleet.write(), opened_tables),
            last_cycle=cycle,
            metric_days=1,
            max_retries=0,
            timer=FakeClock(NOW + 300 * cycle),
            housekeeping=sync.HousekeepingConfig(
                cadence=3, retention_days=30, max_writes=1
            ),
        )
        cpu_row, *other_rows = collect_sorted_rows(
            summarize_metric_changes(Graph(spark, store), snapshot)
        )
        assert [row[1:] for row in other_rows] == [(0, 0, 0, None, None)] * 2
        return any(name.startswith("history") for name in opened_tables), *cpu_row[1:4]

    fleet.measured(1, [1.0] * 4, last=NOW - 30 * DAY + 900, step=300)
    metrics.load_host_metrics(spark, fleet.write(), store)
    fleet.floats(1, [2.0] * 3, last=NOW + 900, step=300)
    assert restart_and_sync(1) == (True, 1, 1, 4)
    assert restart_and_sync(2) == (False, 0, 1, 3)
    assert restart_and_sync(3) == (True, 2, 1, 4)
    graph = Graph(spark, store)
    offsets = (900 - 30 * DAY, 300, 600, 900)
    for table in (model.HOST_METRIC, *METRIC_EDGES):
        assert collect_sorted_rows(graph.read(table), "clock") == [
            (NOW + offset,) for offset in offsets
        ]
        assert len(graph.listed(table)) == 2


def test_only_unattended_sync_enables_housekeeping_by_default(
    spark, fleet, store, monkeypatch
):
    configs = []

    def capture_config(*_, housekeeping, **__):
        configs.append(housekeeping)

    monkeypatch.setattr(sync, "keep_in_sync", capture_config)
    sync.sync_unattended(spark, fleet.write(), store)
    sync.sync_loop(spark, fleet.write(), store)
    assert configs == [
        sync.HousekeepingConfig(3, 30),
        sync.HousekeepingConfig(None, None),
    ]
    with pytest.raises(ValueError, match="retention"):
        sync.sync_unattended(spark, fleet.write(), store, retention_days=-1)


def test_frequent_expiry_rewrites_one_hour_instead_of_full_day(spark, store):
    graph = Graph(spark, store)
    writes = WriteTracker(store)
    start = NOW - 10 * HOUR
    graph.write(
        model.SAMPLE,
        spark.range(start, NOW, 60).selectExpr("1 AS itemid", "id AS clock"),
    )
    expire_samples(graph, start + 300)
    writes.take()
    expire_samples(graph, start + 600)
    assert writes.take() == {"Metrica": 50}
    expire_samples(graph, start + 600)
    assert writes.take() == {}
    assert collect_sorted_rows(graph.read(model.SAMPLE), "clock") == [
        (n,) for n in range(start + 600, NOW, 60)
    ]
