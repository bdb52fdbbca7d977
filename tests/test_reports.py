"""Test reports against hand-calculated results for small fleets."""

import pytest

from fleetlens.functions import bands
from fleetlens.functions.clock import DAY
from fleetlens.plans import capacity, extracts, reports, reports_sql
from fleetlens.store.graph import Graph
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.fleet import NOW


def listed(df, *columns):
    return [tuple(row[column] for column in columns) for row in df.collect()]


def test_fleet_health_uses_unrounded_mean_and_sorts_by_host(spark, fleet):
    fleet.measured(2, [70.004])
    fleet.measured(1, [60.0, 80.0])
    assert listed(
        reports.fleet_health(spark, fleet.write()), "host", "media", "status"
    ) == [
        ("host-1", 70.0, bands.OK),
        ("host-2", 70.0, bands.ALERT),
    ]


def test_sample_deduplication_prefers_unsigned_then_max_value(spark, fleet):
    fleet.measured(1, [99.0, 10.0, 5.0])
    fleet.floats(1, [float("inf"), 30.0, float("nan")])
    fleet.unsigned(1, [1, None, None])
    timeline_df = reports.cpu_timeline(spark, fleet.write())
    assert listed(timeline_df, "cpu_percent") == [(1.0,), (30.0,), (5.0,)]


def test_cpu_ranking_reports_zero_stddev_for_single_sample(spark, fleet):
    fleet.measured(1, [10.0, 20.0, 30.0])
    fleet.measured(2, [55.0])
    ranking_df = reports.cpu_by_host(spark, fleet.write())
    assert listed(ranking_df, "host", "desvio_padrao") == [
        ("host-2", 0.0),
        ("host-1", 10.0),
    ]


def test_disk_usage_uses_exclusive_thresholds_and_sorts_descending(spark, fleet):
    for hostid, peak in enumerate([70.0, 85.0, 85.01]):
        fleet.measured(hostid, [peak], "Disk /")
    statuses = listed(reports.disk_usage(spark, fleet.write()), "status")
    assert statuses == [(bands.CRITICAL,), ("⚠️ ALERTA",), (bands.OK,)]


def test_host_comparison_sums_items_with_same_timestamp(spark, fleet):
    fleet.measured(1, [40.0])
    fleet.item(2, 1)
    fleet.floats(2, [60.0])
    assert collect_sorted_rows(reports.host_comparison(spark, fleet.write())) == [
        ("host-1", 100.0, 0.0, 0.0)
    ]


def test_sustained_cpu_requires_more_than_thirty_samples_of_any_value(spark, fleet):
    fleet.measured(1, [90.0] * 30)
    fleet.measured(2, [90.0] * 30 + [10.0])
    assert collect_sorted_rows(reports.sustained_cpu(spark, fleet.write())) == [
        ("host-2", 87.42, bands.SUSTAINED_CPU_ALERT, 31)
    ]


def test_executive_summary_counts_peaks_regardless_of_age(spark, fleet):
    fleet.measured(1, [90.0], last=NOW - 3 * DAY)
    summary_df = reports.executive_summary(spark, fleet.write())
    assert collect_sorted_rows(summary_df) == [(0, 0, 1, 0, "2026-03-08T20:00:00")]


def test_summaries_return_zeros_for_empty_input(spark, fleet):
    source_dir = fleet.write()
    assert collect_sorted_rows(reports.executive_summary(spark, source_dir))[0][:4] == (
        0,
        0,
        0,
        0,
    )
    assert collect_sorted_rows(reports.metric_store_stats(spark, source_dir)) == [
        (0, 0, 0)
    ]
    assert collect_sorted_rows(extracts.host_status_counts(spark, source_dir)) == [
        (0, 0)
    ]


def test_cpu_trend_uses_only_first_and_last_samples(spark, fleet):
    fleet.measured(1, [50.0, 90.0, 50.0])
    fleet.measured(2, [20.11, 50.125])
    assert listed(
        reports.cpu_trend(spark, fleet.write()), "diferenca", "tendencia"
    ) == [
        (30.02, bands.RISING),
        (0.0, "➡️ ESTÁVEL"),
    ]


def test_cpu_growth_alert_requires_over_fifty_percent_and_filters_by_host(spark, fleet):
    for hostid, values in enumerate([[20.0, 30.0], [20.0, 31.0], [0.0, 1.0]]):
        fleet.measured(hostid, values)
    source_dir = fleet.write()
    assert collect_sorted_rows(reports.cpu_growth_alert(spark, source_dir), "host") == [
        ("host-1",),
        ("host-2",),
    ]
    assert collect_sorted_rows(
        reports.cpu_growth_alert(spark, source_dir, host="host-1"), "alerta"
    ) == [("⚠️ CPU em crescimento exponencial! De 20.00% para 31.00%",)]
    assert reports.host_daily_health(spark, source_dir, host="unknown").isEmpty()


def test_latest_samples_include_all_items_from_last_ten_minutes(spark, fleet):
    fleet.floats(1, [12.34565], last=NOW - 599)
    fleet.unsigned(11, [7])
    fleet.floats(0, [1.0], last=NOW - 600)
    latest_df = extracts.latest_samples(spark, fleet.write())
    assert collect_sorted_rows(latest_df, "itemid", "value") == [
        (1, 12.3457),
        (11, 7.0),
    ]


def test_breach_run_spans_gaps_and_day_boundaries_but_ends_on_low_sample(spark, fleet):
    fleet.measured(1, [90.0] * 12)
    fleet.measured(2, [90.0] * 5 + [80.0] + [90.0] * 6)
    fleet.measured(3, [90.0] * 11)
    fleet.measured(4, [90.0, 90.0, 10.0, 90.0, 90.0, 90.0], step=2 * DAY)
    assert collect_sorted_rows(capacity.cpu_breach_runs(spark, fleet.write())) == [
        (1, 1, NOW - 660, NOW, 12),
        (4, 4, NOW - 10 * DAY, NOW - 8 * DAY, 2),
        (4, 4, NOW - 4 * DAY, NOW, 3),
    ]


@pytest.fixture(scope="module")
def reported(spark, odd_tables, tmp_path_factory) -> Graph:
    """Return a store where a second run has overwritten an earlier day's reports."""
    output_dir = str(tmp_path_factory.mktemp("reports"))
    reports.daily_report_run(spark, odd_tables, output_dir, NOW - 2 * DAY)
    reports.write_daily_reports(Graph(spark, output_dir), NOW)
    return Graph(spark, output_dir)


@pytest.mark.parametrize("name", reports.STANDARD_REPORTS)
def test_stored_report_matches_reference_sql(reported, odd_tables, name):
    report_df = reported.read(reported.tables()[name])
    assert_matches_sql(report_df, getattr(reports_sql, name.upper()), odd_tables)


def test_host_daily_health_reads_from_store(spark, reported, odd_tables):
    health_df = reports.host_daily_health(spark, reported)
    assert_matches_sql(health_df, reports_sql.HOST_DAILY_HEALTH, odd_tables)
