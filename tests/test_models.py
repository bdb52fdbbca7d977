"""Validate approximate aggregates and trained models against exact values and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from fleetlens.functions.clock import DAY, HOUR, WEEK
from fleetlens.plans import alerts, alerts_sql, capacity, models
from fleetlens.plans.shared_sql import UTC_DAY, VIEWS
from fleetlens.sources import FrameSource, ParquetSource
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.fleet import NOW


@pytest.fixture(scope="module")
def tables(generated) -> str:
    return str(generated / "sf0.01")


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    sql = f"""
    WITH {VIEWS} SELECT hostid, tipo, list(valor) FROM metric WHERE units = '%' GROUP BY ALL
    """
    exact = {
        (hostid, kind): np.sort(values)
        for hostid, kind, values in run_sql(sql, tables)[1]
    }
    rows = collect_sorted_rows(capacity.approx_metric_percentiles(spark, tables))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(v)) for key, v in exact.items()
    )
    for hostid, kind, sample_count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = np.flatnonzero(exact[hostid, kind] == estimate) + 1
            assert (
                np.abs(ranks - quantile * sample_count).min() <= 0.01 * sample_count + 1
            )


def test_approx_coverage_is_within_five_percent(spark, odd_tables):
    sql = f"""
    WITH {VIEWS}, dated AS (SELECT itemid, {UTC_DAY} AS day FROM reading)
    SELECT day, count(*), count(DISTINCT itemid), count(DISTINCT hostid),
           (SELECT count(DISTINCT itemid) FROM dated w WHERE w.day BETWEEN d.day - 6 AND d.day)
    FROM dated d LEFT JOIN host_items USING (itemid) GROUP BY day ORDER BY day
    """
    estimates = collect_sorted_rows(capacity.approx_daily_coverage(spark, odd_tables))
    for estimate, exact in zip(estimates, run_sql(sql, odd_tables)[1], strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_hourly_forecast_beats_mean_baseline_on_held_out_day(spark, tables):
    cpu_cte = f"WITH {VIEWS}, cpu AS (FROM metric WHERE tipo = 'cpu' AND units = '%')"
    baseline_sql = f"""
    SELECT itemid, avg(valor) FROM cpu WHERE clock < {NOW - DAY}
    GROUP BY itemid HAVING count(DISTINCT clock // 3600) >= 72
    """
    actuals_sql = f"""
    {cpu_cte} SELECT itemid, hour_start,
           (SELECT avg(valor) FROM cpu c
            WHERE c.itemid = t.itemid AND clock // 3600 * 3600 = hour_start) AS actual
    FROM (SELECT itemid, unnest(range({NOW - DAY}, {NOW}, 3600)) AS hour_start FROM ({baseline_sql})) t
    """
    forecast_df = models.cpu_hourly_forecast(spark, tables)
    assert assert_matches_sql(forecast_df.drop("predicted"), actuals_sql, tables) > 0
    pdf = forecast_df.toPandas()
    baseline = pdf.itemid.map(dict(run_sql(f"{cpu_cte} {baseline_sql}", tables)[1]))
    assert pdf.predicted.between(0, 100).all()
    mae = (pdf.predicted - pdf.actual).abs().mean()
    assert mae <= 0.7 * (baseline - pdf.actual).abs().mean()


def test_hourly_forecast_fills_missing_hours_without_lookahead(spark, fleet):
    fleet.measured(1, [140.0] * 72, last=NOW - 2 * DAY, step=DAY)
    fleet.measured(2, [50.0] * 71, last=NOW - DAY - 1, step=HOUR)
    for itemid in (1, 2):
        fleet.floats(itemid, [3.0] * 25, step=HOUR)
    forecast_df = models.cpu_hourly_forecast(spark, fleet.write())
    assert collect_sorted_rows(forecast_df) == [
        (1, hour, 100.0, 3.0) for hour in range(NOW - DAY, NOW, HOUR)
    ]


def test_disk_forecast_is_exact_for_linear_growth(spark, fleet):
    fleet.measured(1, [55.0 + step for step in range(11)], "Disk /", step=DAY // 2)
    fleet.measured(2, [40.0] * 10, "Disk /")
    fleet.measured(3, [90.0] * 10, "Disk /")
    fleet.measured(4, [90.0] * 9, "Disk /")
    rows = collect_sorted_rows(
        models.disk_full_forecast(spark, fleet.write()), "itemid", "days_to_critical"
    )
    assert rows == [(1, pytest.approx(10.0)), (2, None), (3, 0.0)]


def test_load_profiles_explain_most_of_the_variance(spark, tables):
    usage_sql = f"""
    WITH {VIEWS}
    SELECT hostid, avg(valor) FILTER (tipo = 'cpu') AS cpu,
           avg(if(measures_free, 100 - valor, valor)) FILTER (tipo = 'memoria') AS memoria,
           avg(valor) FILTER (tipo = 'disco') AS disco
    FROM metric WHERE units = '%' AND clock > {NOW - DAY}
    GROUP BY hostid HAVING count(DISTINCT tipo) = 3
    """
    profiles_df = models.host_load_profiles(spark, tables)
    assert_matches_sql(profiles_df.drop("profile", "distance"), usage_sql, tables)
    pdf = profiles_df.toPandas()
    points = pdf[["cpu", "memoria", "disco"]]
    centroid_dists = np.linalg.norm(
        points - points.groupby(pdf.profile).transform("mean"), axis=1
    )
    assert set(pdf.profile) <= set(range(5))
    assert pdf.distance.to_numpy() == pytest.approx(centroid_dists, abs=1e-6)
    assert (pdf.distance**2).sum() <= 0.5 * ((points - points.mean()) ** 2).sum().sum()


@pytest.mark.parametrize("hosts", [0, 1, 3])
def test_load_profiles_handle_fewer_distinct_hosts_than_clusters(spark, fleet, hosts):
    for hostid in range(hosts):
        fleet.host(hostid)
        for itemid, name in enumerate(["CPU", "Free RAM", "Disk"], start=10 * hostid):
            fleet.item(itemid, hostid, name)
            fleet.floats(itemid, [25.0])
    expected = [(hostid, 25.0, 75.0, 25.0, 0, 0.0) for hostid in range(hosts)]
    assert (
        collect_sorted_rows(models.host_load_profiles(spark, fleet.write())) == expected
    )


def test_firing_risk_predicts_held_out_week_without_data_leakage(spark, tables):
    labels_sql = f"""
    WITH {VIEWS}
    SELECT triggerid, triggerid IN (
        SELECT triggerid FROM trigger_event
        WHERE value = 1 AND clock > {NOW - WEEK} AND clock <= {NOW}
    ) AS fired
    FROM enabled_trigger
    """
    risks_df = models.trigger_firing_risk(spark, tables)
    assert_matches_sql(risks_df.drop("risk"), labels_sql, tables)
    pdf = pd.DataFrame(collect_sorted_rows(risks_df), columns=risks_df.columns)
    positive_count = pdf.fired.sum()
    negative_count = (~pdf.fired).sum()
    roc_auc = (
        pdf.risk.rank()[pdf.fired].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert pdf.risk.between(0, 1).all()
    assert roc_auc >= 0.65

    parquet_source = ParquetSource(spark, tables)
    train_only_source = FrameSource(
        spark,
        alert_events=parquet_source.events.where(
            col("clock") <= NOW - WEEK
        ).repartition(3),
        alert_triggers=parquet_source.triggers.withColumn("value", lit(0)),
    )
    train_only_risks_df = models.trigger_firing_risk(spark, train_only_source)
    assert collect_sorted_rows(
        train_only_risks_df, "triggerid", "risk"
    ) == collect_sorted_rows(risks_df, "triggerid", "risk")


@pytest.mark.parametrize("triggers", [0, 2])
def test_firing_risk_is_low_when_no_trigger_has_fired(spark, fleet, triggers):
    for triggerid in range(triggers):
        fleet.trigger(triggerid)
    risks = models.trigger_firing_risk(spark, fleet.write()).collect()
    assert [0 < row.risk < 0.1 and not row.fired for row in risks] == [True] * triggers


def test_root_causes_rank_all_triggers_in_each_alert_storm(spark, odd_tables):
    causes_df = alerts.alert_root_causes(spark, odd_tables)
    rank_columns = "hostid, start_clock, unnest(range(1, trigger_count + 1))"
    _, expected = run_sql(
        f"SELECT {rank_columns} FROM ({alerts_sql.ALERT_STORMS})", odd_tables
    )
    rows = collect_sorted_rows(causes_df, "hostid", "start_clock", "place", "score")
    assert [row[:3] for row in rows] == sorted(expected)
    assert all(0 <= row[3] <= 1 for row in rows)


def test_root_causes_find_injected_anomaly_that_did_not_fire_first(spark, fleet):
    fleet.host(1)
    for i, last_value in enumerate([20.0, 95.0, 20.0, 20.0]):
        fleet.item(i, 1)
        fleet.floats(i, [19.0, 21.0] * 10 + [last_value], step=HOUR)
        fleet.trigger(i, i)
        fleet.event(i, i, NOW + 30 * i**2)
    # A spike just after its trigger fired cannot be the cause.
    fleet.floats(0, [500.0], last=NOW + 1)
    causes_df = alerts.alert_root_causes(spark, fleet.write()).select(
        "place", "triggerid", "delay_s"
    )
    assert collect_sorted_rows(causes_df) == [
        (1, 1, 30),
        (2, 0, 0),
        (3, 2, 120),
        (4, 3, 270),
    ]
