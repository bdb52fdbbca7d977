"""Test jobs against hand-computed results, with rows on both sides of each boundary."""

import math

import pytest

from fleetlens.functions.clock import DAY, HOUR, WEEK
from fleetlens.plans import alerts, capacity, models, reports
from tests.compare import collect_sorted_rows
from tests.fleet import NOW


def add_monitored_host(fleet, hostid, *triggerids, **host):
    """Add a host, one item with the same ID, and the given triggers on that item."""
    fleet.host(hostid, **host)
    fleet.item(hostid, hostid)
    for triggerid in triggerids:
        fleet.trigger(triggerid, hostid)


def test_incidents_open_once_and_close_at_next_recovery(spark, fleet):
    events = [
        (1, 50, 0),
        (2, 100, 1),
        (3, 110, 1),
        (3, 110, 1),
        (4, 160, 0),
        (5, 170, 0),
    ]
    events += [(6, 200, 1), (7, 200, 0), (8, 200, 1), (9, 300, 2)]
    for eventid, timestamp, value in reversed(events):
        fleet.event(eventid, 7, timestamp, value, severity=eventid % 5)
    assert collect_sorted_rows(alerts.incident_durations(spark, fleet.write())) == [
        (2, 7, 100, 160, 60, 2, 2),
        (6, 7, 200, 200, 0, 1, 1),
        (8, 7, 200, None, None, 3, 1),
    ]


def test_availability_merges_overlapping_incidents_and_clips_to_week(spark, fleet):
    start = NOW - WEEK
    for hostid, triggerids in {1: (10, 11), 2: (20,), 3: (30,), 4: ()}.items():
        add_monitored_host(fleet, hostid, *triggerids)
    events = [
        (10, start - 50, 1),
        (10, start + 100, 0),
        (11, start + 60, 1),
        (11, start + 130, 0),
    ]
    events += [(11, NOW - 1, 1), (20, start - DAY, 1)]
    events += [(30, start - 5, 1), (30, start, 0), (30, NOW, 1)]
    for eventid, event in enumerate(events):
        fleet.event(eventid, *event)
    assert collect_sorted_rows(alerts.host_availability(spark, fleet.write())) == [
        (1, 131, pytest.approx(100 * (WEEK - 131) / WEEK)),
        (2, WEEK, 0.0),
        (3, 0, 100.0),
        (4, 0, 100.0),
    ]


def test_flapping_requires_ten_state_changes_in_under_an_hour(spark, fleet):
    changes = {1: [*range(9), 3599, 9000], 2: [*range(9), 3600], 3: list(range(9))}
    for triggerid, offsets in changes.items():
        for index, offset in enumerate([-10, *offsets]):
            fleet.event(
                100 * triggerid + index, triggerid, NOW + 1800 + offset, index % 2
            )
    fleet.event(399, 3, NOW + 1810, value=1)
    assert collect_sorted_rows(alerts.flapping_triggers(spark, fleet.write())) == [
        (1, 11, 10, NOW + 5399)
    ]


def test_alert_storm_requires_three_triggers_and_ends_at_gap_over_five_minutes(
    spark, fleet
):
    add_monitored_host(fleet, 1, 10, 11, 12)
    events = [
        (10, 0, 1, 2),
        (11, 300, 1, 4),
        (11, 301, 1, 1),
        (12, 601, 1, 3),
        (12, 700, 0, 5),
    ]
    events += [(10, 902, 1, 5), (11, 903, 1, 5), (11, 904, 1, 5), (12, 1205, 1, 5)]
    for eventid, event in enumerate(events):
        fleet.event(eventid, *event)
    assert collect_sorted_rows(alerts.alert_storms(spark, fleet.write())) == [
        (1, 0, 601, 4, 3, 4)
    ]


def test_event_context_uses_latest_sample_within_one_hour_lookback(spark, fleet):
    fleet.trigger(7, 1, 1, 2, 3)
    fleet.event(1, 7, NOW + 5)
    fleet.event(2, 7, NOW + 6, value=0)
    fleet.event(3, 8, NOW + 5)
    fleet.floats(1, [1.0, 2.0, 3.0], last=NOW + 6, step=1)
    fleet.floats(2, [99.0], last=NOW + 5 - 3599)
    fleet.unsigned(2, [4], last=NOW + 5 - 3599)
    fleet.floats(3, [5.0], last=NOW + 5 - 3600)
    assert collect_sorted_rows(alerts.event_metric_context(spark, fleet.write())) == [
        (1, 1, 7, NOW + 5, NOW + 5, 2.0),
        (1, 2, 7, NOW + 5, NOW + 5 - 3599, 4.0),
        (1, 3, 7, NOW + 5, None, None),
    ]


def test_recovery_must_follow_problem_by_timestamp_then_id(spark, fleet):
    for eventid, timestamp in ((10, 90), (19, 100), (21, 100), (30, 200), (2, 201)):
        fleet.problem(eventid, 7, timestamp)
    for eventid, triggerid, timestamp, value in (
        (20, 7, 100, 0),
        (5, 7, 200, 0),
        (40, 8, 300, 0),
    ):
        fleet.event(eventid, triggerid, timestamp, value)
    fleet.event(41, 7, 300, value=1)
    assert collect_sorted_rows(alerts.recovered_problems(spark, fleet.write())) == [
        (10, 7, 90, 20, 100),
        (19, 7, 100, 20, 100),
        (21, 7, 100, 5, 200),
    ]


def test_event_is_late_when_at_least_ten_minutes_behind_high_watermark(spark, fleet):
    for eventid, timestamp in (
        (1, 0),
        (2, 1000),
        (3, 401),
        (4, 400),
        (4, 400),
        (5, 9000),
        (6, 100),
    ):
        fleet.event(eventid, 10 + eventid, timestamp)
    assert collect_sorted_rows(alerts.late_event_audit(spark, fleet.write())) == [
        (4, 14, 400, 1000, 600),
        (6, 16, 100, 9000, 8900),
    ]


def test_anomalies_require_baseline_and_absolute_z_score_above_three(spark, fleet):
    # Mean 50 and a sample standard deviation of exactly 1, over exactly a day.
    baseline = [49.0, 51.0] * 15 + [50.0]
    baseline_kwargs = dict(last=NOW - DAY)
    fleet.measured(1, baseline, step=DAY // 30, **baseline_kwargs)
    fleet.measured(2, baseline, step=DAY // 30 - 1, **baseline_kwargs)
    fleet.measured(3, baseline[:29], step=HOUR, **baseline_kwargs)
    fleet.measured(4, [50.0] * 31, step=HOUR, **baseline_kwargs)
    fleet.measured(5, baseline[:30], step=HOUR, **baseline_kwargs)
    for itemid in range(1, 6):
        fleet.floats(itemid, [52.99, 47.01, 46.99, 54.0])
    assert collect_sorted_rows(models.metric_anomalies(spark, fleet.write())) == [
        (1, NOW - 60, 1, "cpu", 46.99, pytest.approx(-3.01)),
        (1, NOW, 1, "cpu", 54.0, pytest.approx(4)),
        (5, NOW, 5, "cpu", 54.0, pytest.approx(4 / math.sqrt(30 / 29))),
    ]


def test_group_health_weights_by_sample_count_and_counts_hosts_over_threshold(
    spark, fleet
):
    fleet.add("host_groups", (1, "web", 4), (2, "empty", 0))
    fleet.measured(1, [60.0, 80.0, 70.0])
    fleet.measured(2, [0.0, 74.0], last=NOW - DAY + 1, step=1)
    fleet.measured(3, [85.0], "Disk /")
    fleet.measured(4, [80.5], "Memory used")
    fleet.add(
        "host_links", *((hostid, 1, None) for hostid in range(1, 5)), (1, 9, None)
    )
    assert collect_sorted_rows(capacity.group_health(spark, fleet.write())) == [
        (1, "cpu", 2, 4, 71.0, 80.0, 1),
        (1, "disco", 1, 1, 85.0, 85.0, 0),
        (1, "memoria", 1, 1, 80.5, 80.5, 1),
    ]


@pytest.fixture
def troubled(fleet):
    """Write a fleet where hosts 1 and 2 share a problem, 3 has none, and 4 is not monitored."""
    add_monitored_host(fleet, 1, 10)
    add_monitored_host(fleet, 2)
    add_monitored_host(fleet, 3)
    add_monitored_host(fleet, 4, 40, ip="")
    fleet.trigger(12, 1, 2, 2)
    fleet.trigger(30, 3, status=1)
    fleet.problem(1, 12, NOW - 500, severity=2, name="shared")
    fleet.problem(9, 10, NOW - 90, severity=4, name="older")
    fleet.problem(2, 10, NOW - 60, severity=4, name="lower id")
    fleet.problem(3, 10, NOW - 60, severity=4, name="worst")
    fleet.problem(4, 30, NOW, severity=5)
    fleet.problem(5, 40, NOW, severity=5)
    fleet.add("host_groups", (1, "all", 0), (2, "calm", 4), (3, "empty", 0))
    fleet.add(
        "host_links", *((hostid, 1, None) for hostid in range(1, 5)), (3, 2, None)
    )
    return fleet.write()


def test_shared_problem_is_counted_once_per_group(spark, troubled):
    assert collect_sorted_rows(alerts.group_problem_rollup(spark, troubled)) == [
        (1, "all", 3, 2, 4, 4),
        (2, "calm", 1, 0, 0, None),
        (3, "empty", 0, 0, 0, None),
    ]


def test_status_board_selects_worst_problem_by_severity_timestamp_and_id(
    spark, troubled
):
    assert collect_sorted_rows(alerts.host_status_board(spark, troubled)) == [
        (1, "host-1", 2, 4, 3, 4, "worst", 500),
        (2, "host-2", 1, 1, 1, 2, "shared", 500),
        (3, "host-3", 0, 0, None, None, None, None),
    ]


def test_busiest_hosts_ranks_on_rounded_values_and_excludes_inactive_hosts(
    spark, fleet
):
    for hostid, value in {1: 10.0, 2: 49.996, 3: 50.004, 4: 50.005}.items():
        fleet.measured(hostid, [value])
    add_monitored_host(fleet, 5, status=1)
    fleet.floats(5, [99.0])
    fleet.floats(1, [999.0], last=NOW - DAY)
    fleet.add("host_tags", *((hostid, "env", "live") for hostid in (1, 2, 3, 4, 4, 5)))
    fleet.add("host_tags", (1, "env", None), (1, "env", ""))
    assert collect_sorted_rows(
        capacity.busiest_hosts_per_tag(spark, fleet.write())
    ) == [
        ("env", "", 1, 1, 10.0),
        ("env", "live", 1, 4, 50.01),
        ("env", "live", 2, 2, 50.0),
        ("env", "live", 3, 3, 50.0),
    ]


def test_cpu_bands_include_upper_bounds(spark, fleet):
    bands = {
        "Muito ocioso": (-1.0, 19.99),
        "Saudável": (20.0, 50.0),
        "Atenção": (50.01, 80.0),
        "Critico": (80.01, 95.0),
        "Saturado": (95.01, 250.0),
    }
    expected = [(value, band) for band, values in bands.items() for value in values]
    fleet.measured(1, [value for value, _ in expected])
    fleet.item(2, 1, units="s")
    fleet.floats(2, [30.0])
    assert (
        collect_sorted_rows(capacity.cpu_bands(spark, fleet.write()), "valor", "faixa")
        == expected
    )


def test_capacity_bands_classify_by_free_memory_and_used_disk(spark, fleet):
    fleet.measured(1, [29.5, 30.0, 50.0, 50.5], "Available memory")
    fleet.measured(2, [49.5, 50.0, 70.0, 70.5], "Memory used")
    fleet.measured(3, [69.5, 70.0, 85.0, 85.5], "Disk /")
    rows = collect_sorted_rows(
        capacity.capacity_bands(spark, fleet.write()), "itemid", "valor", "faixa"
    )
    assert [band for *_, band in rows] == [
        *("Crítico", "Aceitável", "Aceitável", "Saudável"),
        *("Saudável", "Aceitável", "Aceitável", "Crítico"),
        *("OK", "Limpeza em breve", "Limpeza em breve", "Crítico"),
    ]


def test_load_distribution_groups_by_host_name_and_excludes_lower_bounds(spark, fleet):
    fleet.measured(1, [20.0, 20.5, 40.0, 40.5, 60.0, 60.5, 80.0, 80.5])
    add_monitored_host(fleet, 2, host="host-1")
    fleet.floats(2, [1.0, 70.0], last=NOW - DAY + 1, step=1)
    expected_counts = {"ALTO": 3, "BAIXO": 2, "CRÍTICO": 1, "MÉDIO": 2, "OCIOSO": 1}
    distribution_df = reports.cpu_load_distribution(spark, fleet.write())
    assert collect_sorted_rows(distribution_df) == [
        ("host-1", *entry) for entry in expected_counts.items()
    ]
