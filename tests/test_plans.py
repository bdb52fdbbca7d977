"""Tests for the physical plan properties that determine scalability."""

import re

import pytest

from fleetlens.catalog import JOBS
from fleetlens.functions.clock import DAY
from fleetlens.operators import joins
from fleetlens.plans import capacity, metrics, reports
from fleetlens.store.graph import Graph
from tests.compare import assert_matches_sql
from tests.fleet import NOW
from tests.plans import get_plan_text
from tests.statements import STATEMENTS

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_both_history_scans_push_down_lookback_and_prune_columns(spark, odd_tables):
    plan = get_plan_text(reports.fleet_health(spark, odd_tables))
    assert plan.count(f"GreaterThan(clock,{NOW - DAY})") == 2
    assert "key_" not in plan and "timestamp" not in plan


def test_history_is_filtered_by_item_before_shuffle_for_any_item_count(
    spark, settings, odd_tables, monkeypatch
):
    def get_pre_shuffle_plan() -> str:
        plan = get_plan_text(reports.host_cpu_summary(spark, odd_tables), "simple")
        return plan[plan.index("+- Union") : plan.index("decimal(20,0)")]

    assert get_pre_shuffle_plan().count("LeftSemi, BuildRight") == 2
    with settings(NO_BROADCAST_SETTINGS):
        assert get_pre_shuffle_plan().count("LeftSemi, BuildRight") == 2
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        assert (
            len(re.findall("LeftSemi, BuildRight.*filter_bits", get_pre_shuffle_plan()))
            == 2
        )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    filtered_df = joins.prefilter_by_keys(
        spark.range(100_000), spark.range(5_000), "id", keys=5_000
    )
    assert filtered_df.filter("id < 5000").count() == 5_000
    assert filtered_df.count() < 8_000


def test_breach_runs_shuffle_samples_twice_and_join_only_partial_runs(
    spark, settings, odd_tables
):
    with settings(NO_BROADCAST_SETTINGS):
        plan = get_plan_text(capacity.cpu_breach_runs(spark, odd_tables), "simple")
    samples_plan = plan[plan.index("AS piece#") : plan.index("+- Union")]
    assert samples_plan.count("Exchange") == 2 and "Join" not in samples_plan


def test_trends_join_linked_items_instead_of_sample_edges(spark, odd_tables):
    plan = get_plan_text(metrics.hourly_trends(spark, odd_tables), "simple")
    assert re.search(r"Join \[itemid#\d+L\]", plan) and not re.search(
        r"Join .*clock", plan
    )


def test_adaptive_execution_never_broadcasts_samples(spark, generated):
    report_df = reports.host_cpu_summary(spark, str(generated / "sf0.01"))
    report_df.collect()
    assert "BuildLeft" not in get_plan_text(report_df, "simple")


def test_store_reports_prune_day_partitions_and_avoid_joins(spark, fleet, store):
    fleet.measured(1, [1.0, 2.0], step=5 * DAY)
    metrics.load_host_metrics(spark, fleet.write(), store)
    plan = get_plan_text(
        reports.cpu_timeline(spark, Graph(spark, store), host="host-1")
    )
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2026-03-08", plan)
    assert "EqualTo(tipo,cpu)" in plan and "EqualTo(host,host-1)" in plan
    assert "Join" not in plan
    assert "720, Partial" in plan


@pytest.mark.parametrize(
    "name", ["fleet_health", "host_daily_health", "event_metric_context"]
)
def test_results_match_sql_with_broadcast_disabled(
    spark, settings, odd_tables, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    with settings(NO_BROADCAST_SETTINGS):
        assert_matches_sql(JOBS[name](spark, odd_tables), STATEMENTS[name], odd_tables)
