"""A metric correction writes a single row and is visible to every reader of the store."""

import pytest

from fleetlens.functions.clock import DAY
from fleetlens.operators import joins
from fleetlens.plans import metrics, reports, reports_sql
from fleetlens.sources import ParquetSource
from fleetlens.store import layers, model
from fleetlens.store.changes import get_changes_since
from fleetlens.store.gathering import compact_tables
from fleetlens.store.graph import Graph
from fleetlens.store.tables import Table
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.fleet import NOW, FleetBuilder, make_df
from tests.plans import get_plan_text

METRIC = model.HOST_METRIC


def assert_reports_match_sql(graph: Graph, source_dir: str) -> None:
    for name in reports.STANDARD_REPORTS:
        report_df = graph.read(graph.tables()[name])
        assert_matches_sql(report_df, getattr(reports_sql, name.upper()), source_dir)


def test_changes_are_tracked_across_corrections_and_compaction(spark, store):
    def upsert_metrics(**values: float) -> None:
        rows = [(1, ord(item), NOW, value) for item, value in values.items()]
        key_schema = dict.fromkeys(METRIC.key, "bigint")
        graph.upsert(METRIC, make_df(spark, rows, **key_schema, valor="double"))

    def poll_changes() -> list[tuple]:
        changes = collect_sorted_rows(
            get_changes_since(graph, METRIC, snapshots[-1]), "itemid", "valor", "change"
        )
        snapshots.append(layers.get_table_folders(graph, METRIC))
        return [(chr(itemid), *rest) for itemid, *rest in changes]

    graph, snapshots = Graph(spark, store), [[]]
    upsert_metrics(a=1.0, b=1.0)
    upsert_metrics(a=2.0, c=1.0)
    assert poll_changes() == [("a", 2.0, "new"), ("b", 1.0, "new"), ("c", 1.0, "new")]
    compact_tables(graph, [METRIC], max_writes=1)
    assert len(graph.listed(METRIC)) == 1 and poll_changes() == []
    upsert_metrics(a=1.0, b=3.0)
    upsert_metrics(b=1.0)
    assert poll_changes() == [("a", 1.0, "changed")]
    upsert_metrics(c=5.0, d=1.0)
    layers.compact_corrections(graph, METRIC)
    assert poll_changes() == [("c", 5.0, "changed"), ("d", 1.0, "new")]


@pytest.mark.parametrize("broadcast_keys", [0, joins.MAX_BROADCAST_KEYS])
def test_prefiltered_anti_join_is_exact(spark, settings, monkeypatch, broadcast_keys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched_df = joins.anti_join_keys(
            spark.range(5_000), spark.range(0, 5_000, 3), "id"
        )
        assert collect_sorted_rows(unmatched_df) == [
            (n,) for n in range(5_000) if n % 3
        ]


def test_upsert_filters_target_table_at_scan_without_auto_broadcast(
    spark, store, settings, monkeypatch
):
    table = Table("things", dict(id="bigint", name="string"), ("id",))
    plans = []
    graph = Graph(spark, store)
    original_apply = Graph._apply

    def spy_apply(self, table, changes_df):
        plans.append(get_plan_text(changes_df, "simple"))
        return original_apply(self, table, changes_df)

    monkeypatch.setattr(Graph, "_apply", spy_apply)
    graph.write(table, spark.range(1_000).selectExpr("id", "'old' AS name"))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        graph.upsert(
            table,
            make_df(spark, [(998, "new"), (1_000, "new")], id="int", name="string"),
        )
    target_plan = plans[0][plans[0].rindex("Exchange hashpartitioning") :]
    assert "LeftSemi, BuildRight" in target_plan.partition("FileScan")[0]
    assert "GreaterThanOrEqual(id,998), LessThanOrEqual(id,1000)" in target_plan
    assert collect_sorted_rows(graph.read(table).groupBy("name").count()) == [
        ("new", 2),
        ("old", 999),
    ]


def test_daily_reports_reflect_inventory_changes(spark, store, tmp_path):
    def run_daily_reports(name: str, changed: bool) -> str:
        fleet = FleetBuilder(tmp_path / name)
        fleet.host(1)
        fleet.host(2, "renamed" if changed else None)
        fleet.host(3, ip="" if changed else "10.0.0.3")
        fleet.item(10, 1, status=int(changed))
        fleet.item(11, 1, "Uptime" if changed else "CPU idle")
        fleet.item(12, 1, "Disk /" if changed else "CPU steal")
        fleet.item(13, 2 if changed else 1)
        fleet.item(14, 2)
        fleet.item(15, 3)
        for itemid in range(10, 16):
            fleet.floats(itemid, [75.0 + itemid] * 3, step=DAY // 2)
        reports.daily_report_run(spark, fleet.write(), store)
        return str(fleet.folder)

    run_daily_reports("first", changed=False)
    changed_dir = run_daily_reports("second", changed=True)
    assert_reports_match_sql(Graph(spark, store), changed_dir)
    restored_dir = run_daily_reports("third", changed=False)
    health_df = reports.fleet_health(spark, Graph(spark, store))
    assert_matches_sql(health_df, reports_sql.FLEET_HEALTH, restored_dir)


def test_incremental_load_pushes_changed_time_range_down_to_scan(
    spark, fleet, store, monkeypatch
):
    fleet.measured(1, [1.0] * 3, step=DAY)
    metrics.collect_incremental(
        Graph(spark, store), ParquetSource(spark, fleet.write()), NOW
    )
    plans = []
    monkeypatch.setattr(
        metrics, "merge_metrics", lambda _, df, __: plans.append(get_plan_text(df))
    )
    fleet.floats(1, [2.0], last=NOW - DAY + 5)
    metrics.collect_incremental(
        Graph(spark, store), ParquetSource(spark, fleet.write()), NOW
    )
    pushed_filters = (
        f"GreaterThanOrEqual(clock,{NOW - DAY}), LessThanOrEqual(clock,{NOW - DAY + 5})"
    )
    assert [plan.count(pushed_filters) for plan in plans] == [2]
