"""Test how much data jobs send through the driver and how often they shuffle large tables."""

import re
from collections import defaultdict
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from fleetlens.functions.clock import DAY
from fleetlens.operators import events, joins, loads
from fleetlens.plans import metrics, sync
from fleetlens.sources import FrameSource, ParquetSource
from fleetlens.store import layers, model
from fleetlens.store.graph import Graph
from fleetlens.store.metrics import expire_samples, summarize_metric_changes
from tests.compare import collect_sorted_rows
from tests.fleet import NOW, make_df
from tests.plans import get_plan_text

# Spark's size estimate for a tiny file is within this threshold, but its uncompressed size is not.
LOW_BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "2k"}


@pytest.fixture
def written(monkeypatch) -> dict[str, list[str]]:
    """Capture write plans, keyed by table name (or shared directory name for staging writes)."""
    plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet
    explain_lock = Lock()

    def parquet_spy(writer, path, *args):
        with explain_lock:
            plans[Path(path).parent.name].append(get_plan_text(writer._df, "simple"))
        return original_parquet(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def broadcast_keys(plans_by_table: dict[str, list[str]]) -> set[str]:
    """Return the broadcast join keys in all plans, excluding size-bounded key filter joins."""
    join_keys = re.findall(
        r"BroadcastHashJoin \[(?!xxhash64)(.*?)\]", str([*plans_by_table.values()])
    )
    return set(re.findall(r"(\w+)#", " ".join(join_keys)))


def test_key_filter_broadcasts_few_rows_for_large_key_set(spark):
    keys_df = spark.range(300_000)
    assert joins._build_key_filter(keys_df, ["id"], 300_000)[0].count() < 4_000
    filtered_df = joins.prefilter_by_keys(spark.range(600_000), keys_df, "id")
    assert filtered_df.filter("id < 300000").count() == 300_000
    assert filtered_df.count() < 310_000


def test_metric_change_summary_avoids_broadcast(spark, store):
    def write_metrics(*rows: tuple) -> None:
        key_schema = dict.fromkeys(model.HOST_METRIC.key, "bigint")
        graph.write(
            model.HOST_METRIC, make_df(spark, rows, **key_schema, tipo="string")
        )

    graph = Graph(spark, store)
    write_metrics((1, 1, NOW - 20, "cpu"), (1, 1, NOW - 10, "cpu"))
    previous_folders = layers.get_table_folders(graph, model.HOST_METRIC)
    write_metrics((1, 2, NOW, "disco"))
    expire_samples(graph, NOW - 15)
    changes_df = summarize_metric_changes(graph, previous_folders)
    assert "Broadcast" not in get_plan_text(changes_df)
    assert collect_sorted_rows(changes_df) == [
        ("cpu", 0, 1, 1, NOW - 10, NOW - 10),
        ("disco", 1, 0, 1, NOW, NOW),
        ("memoria", 0, 0, 0, None, None),
    ]


def test_event_linking_does_not_broadcast_tables_with_underestimated_size(
    spark, fleet, store, settings, written
):
    fleet.event(100, 7, NOW)
    fleet.event(101, 8, NOW)
    graph = Graph(spark, store)
    source = ParquetSource(spark, fleet.write())
    graph.write(model.TRIGGER, make_df(spark, [(7,)], triggerid="bigint"))
    with settings(LOW_BROADCAST_THRESHOLD_SETTINGS):
        graph.merge(loads.sync_events(events.read_trigger_events(source)))
        linked_df = graph.with_edges(model.TRIGGER_EVENT)
        assert not broadcast_keys(written) and "Broadcast" not in get_plan_text(
            linked_df
        )
    assert collect_sorted_rows(linked_df, "eventid", "triggerid") == [
        (100, 7),
        (101, None),
    ]


def test_reprocessing_period_merges_only_new_or_changed_rows(
    spark, fleet, store, monkeypatch
):
    def merge_spy(graph, rows, *args, **kwargs):
        merged_keys.extend(collect_sorted_rows(rows, "itemid", "clock"))
        original_merge(graph, rows, *args, **kwargs)

    for hostid in (1, 2):
        fleet.measured(hostid, [5.0] * 3, last=NOW - 60)
    graph = Graph(spark, store)
    original_merge = metrics.merge_metrics
    merged_keys = []
    metrics.merge_period(graph, ParquetSource(spark, fleet.write()), NOW - DAY, NOW)
    fleet.unsigned(1, [5, 6])
    parquet_source = ParquetSource(spark, fleet.write())
    source = FrameSource(
        spark,
        parquet_source,
        fleet_hosts=parquet_source.hosts.replace("host-2", "renamed"),
    )
    expected_graph = Graph(spark)
    metrics.merge_period(expected_graph, source)
    monkeypatch.setattr(metrics, "merge_metrics", merge_spy)
    for _ in range(2):
        metrics.merge_period(graph, source, NOW - DAY, NOW)
    assert sorted(merged_keys) == [
        (1, NOW - 60),
        (1, NOW),
        *((2, NOW - age) for age in (180, 120, 60)),
    ]
    for table in (model.HOST_METRIC, model.HOST_MEASURED, model.ITEM_MEASURED):
        assert collect_sorted_rows(graph.read(table)) == collect_sorted_rows(
            expected_graph.read(table)
        )


def test_sync_cycle_scans_history_once_for_samples_and_edges(
    spark, fleet, store, written
):
    fleet.measured(1, [1.0, 2.0])
    graph = Graph(spark, store)
    sync.run_cycle(graph, ParquetSource(spark, fleet.write()), NOW)
    assert (
        sum("decimal(20,0)" in plan for plans in written.values() for plan in plans)
        == 1
    )
    assert collect_sorted_rows(graph.read(model.ITEM_SAMPLE)) == [(1, NOW)]


def test_link_check_does_not_shuffle_samples_of_linked_items(spark, store, settings):
    graph = Graph(spark, store)
    keys = [(1, NOW), (2, NOW + 900), (None, NOW + 1800)]
    windows_df = make_df(spark, keys, itemid="bigint", window_start="bigint")
    graph.write(model.ITEM, make_df(spark, [(1,)], itemid="bigint"))
    graph.write(model.WINDOW_SAMPLE, windows_df)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        graph.link_new(model.ITEM_WINDOW_SAMPLE, windows_df)
        flagged_df = graph.with_linked(model.ITEM_WINDOW_SAMPLE)
        first_branch = get_plan_text(flagged_df, "simple").partition("FileScan")[0]
        assert "LeftAnti, BuildRight" in first_branch and "Exchange" not in first_branch
        link_flags = collect_sorted_rows(flagged_df, "window_start", "linked")
    assert link_flags == [(NOW, True), (NOW + 900, False), (NOW + 1800, False)]
    pending_df = graph.read(model.ITEM_WINDOW_SAMPLE.pending)
    assert collect_sorted_rows(pending_df, "window_start") == [
        (NOW + 900,),
        (NOW + 1800,),
    ]


def test_hourly_trend_upsert_uses_single_shuffle(spark, fleet, store, written):
    fleet.measured(1, [1.0, 2.0, 9.0], last=NOW + 60)
    fleet.unsigned(1, [4], last=NOW + 60)
    graph = Graph(spark, store)
    metrics.upsert_hourly_trends(graph, ParquetSource(spark, fleet.write()))
    assert [plan.count("Exchange") for plan in written[model.TREND.name]] == [1]
    expected = [(1, NOW - 3600, 1, 1.0, 1.0, 1.0), (1, NOW, 2, 2.0, 3.0, 4.0)]
    assert collect_sorted_rows(graph.read(model.TREND)) == expected


def test_trigger_sync_does_not_broadcast_tables_with_underestimated_size(
    spark, fleet, store, settings, written
):
    fleet.measured(1, [])
    fleet.trigger(7, 1)
    graph = Graph(spark, store)
    source = ParquetSource(spark, fleet.write())
    with settings(LOW_BROADCAST_THRESHOLD_SETTINGS):
        graph.merge(loads.sync_hosts(source, NOW) + loads.sync_triggers(source))
    assert not broadcast_keys(written) & {"itemid", "triggerid"}
    assert collect_sorted_rows(graph.read(model.HOST_TRIGGER)) == [(1, 7)]


def test_folder_rewrite_does_not_broadcast_changed_keys(
    spark, store, settings, written
):
    graph = Graph(spark, store)
    graph.write(
        model.EVENT, spark.range(8).selectExpr("id AS eventid", "1 AS severity")
    )
    with settings(LOW_BROADCAST_THRESHOLD_SETTINGS):
        graph.upsert(
            model.EVENT, make_df(spark, [(3, 5)], eventid="bigint", severity="int")
        )
    assert not broadcast_keys(written)
    assert collect_sorted_rows(graph.read(model.EVENT).groupBy("severity").count()) == [
        (1, 7),
        (5, 1),
    ]
