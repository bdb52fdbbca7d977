"""DuckDB SQL for the expected results of the ``models`` jobs that have a closed-form solution."""

from fleetlens.plans.shared_sql import NOW, VIEWS

DISK_FULL_FORECAST = f"""
WITH {VIEWS}
SELECT itemid, hostid, count(*) AS samples,
       regr_slope(valor, (clock - {NOW}) / 86400) AS slope_per_day,
       regr_intercept(valor, (clock - {NOW}) / 86400) AS level_now,
       CASE WHEN level_now >= 85 THEN 0
            WHEN slope_per_day > 0.01 THEN (85 - level_now) / slope_per_day END AS days_to_critical
FROM metric WHERE tipo = 'disco' AND units = '%' AND clock > {NOW} - 604800
GROUP BY itemid, hostid HAVING count(*) >= 10
"""

METRIC_ANOMALIES = f"""
WITH {VIEWS},
baseline AS (
    SELECT itemid, avg(valor) AS mean, stddev_samp(valor) AS deviation
    FROM metric WHERE clock <= {NOW} - 86400 GROUP BY itemid
    HAVING count(*) >= 30 AND min(valor) < max(valor) AND max(clock) - min(clock) >= 86400
)
SELECT itemid, clock, hostid, tipo, valor, (valor - mean) / deviation AS z_score
FROM metric JOIN baseline USING (itemid) WHERE clock > {NOW} - 86400 AND abs(z_score) > 3
"""
