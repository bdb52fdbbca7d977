"""DuckDB reference SQL for the results of the ``alerts`` streams after all files have arrived."""

from fleetlens.plans import capacity_sql
from fleetlens.plans.shared_sql import VIEWS, round_half_up_sql

STREAM_CAPACITY_ALERTS = capacity_sql.CAPACITY_ALERTS

STREAM_CPU_BREACH_RUNS = capacity_sql.CPU_BREACH_RUNS

STREAM_SUSTAINED_CPU = f"""
WITH {VIEWS}
SELECT window_end, host, {round_half_up_sql("avg(valor)")} AS cpu_media_percent,
       '🔴 ALERTA: CPU ALTA SUSTENTADA!' AS alerta, count(*) AS minutos_com_cpu_alta
FROM (
    SELECT *, unnest(range(ceil(clock / 300)::BIGINT * 300, clock + 3600, 300)) AS window_end
    FROM metric WHERE tipo = 'cpu'
)
GROUP BY window_end, host HAVING count(*) > 30 AND avg(valor) > 70
"""
