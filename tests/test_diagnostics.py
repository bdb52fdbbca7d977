"""Tests for the audits that diagnose missing edges and metrics, using hand-computed cases."""

from fleetlens.functions.clock import DAY
from fleetlens.plans import metrics, upkeep
from tests.compare import collect_sorted_rows
from tests.fleet import NOW


def test_audit_reports_row_count_per_broken_reference(spark, fleet):
    fleet.host(1, status=3, flags=2)
    fleet.item(10, 1, status=1)
    fleet.add("host_links", (1, None, 1), (2, 5, None), (2, None, 3))
    fleet.floats(10, [1.0])
    fleet.floats(11, [None, float("nan"), 1.0, 1.0], step=0)
    fleet.add("alert_events", (1, 0, 0, 7, NOW, 1, 1), (2, 0, 4, 8, NOW, 1, 1))
    fleet.add("alert_problems", (1, 3, 9, NOW, 1, None))
    fleet.add("item_discovery", (10, 12))
    assert collect_sorted_rows(
        upkeep.audit_source_references(spark, fleet.write())
    ) == [
        ("alert_events", "objectid", 7, 1),
        ("history_float", "itemid", 11, 4),
        ("host_links", "groupid", 5, 1),
        ("host_links", "hostid", 2, 2),
        ("host_links", "templateid", 3, 1),
        ("item_discovery", "parent_itemid", 12, 1),
    ]


def test_diagnosis_reports_first_failed_check(spark, fleet):
    fleet.host(1, ip="")
    fleet.item(1, 1)
    fleet.floats(1, [5.0])
    fleet.host(2)
    fleet.host(3)
    fleet.item(3, 3, flags=4)
    fleet.floats(3, [5.0])
    fleet.measured(4, [5.0, None, float("inf")], step=DAY // 2)
    fleet.measured(5, [5.0, 6.0], step=0)
    fleet.unsigned(5, [None, 7])
    fleet.interface(5, "10.0.0.5")
    fleet.host(6, status=3)
    findings_df = metrics.diagnose_missing_metrics(spark, fleet.write())
    assert collect_sorted_rows(
        findings_df.filter("tipo = 'cpu'").drop("tipo", "host")
    ) == [
        (1, 1, 1, 1, 0, "no_address"),
        (2, 0, 0, 0, 0, "no_item"),
        (3, 1, 0, 0, 0, "no_enabled_item"),
        (4, 1, 1, 2, 0, "no_usable_data"),
        (5, 1, 1, 4, 1, "ok"),
    ]
