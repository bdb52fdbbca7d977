"""DuckDB reference queries for the exact results of ``capacity``."""

from fleetlens.plans.shared_sql import (
    MEAN_THRESHOLD,
    NOW,
    UTC_DAY,
    VIEWS,
    round_half_up_sql,
)

_FREE_PERCENT = "if(measures_free, valor, 100 - valor)"

CPU_BANDS = f"""
WITH {VIEWS}
SELECT hostid, itemid, clock, valor,
       CASE WHEN valor < 20 THEN 'Muito ocioso' WHEN valor <= 50 THEN 'Saudável'
            WHEN valor <= 80 THEN 'Atenção' WHEN valor <= 95 THEN 'Critico'
            ELSE 'Saturado' END AS faixa
FROM metric WHERE tipo = 'cpu' AND units = '%'
"""

CAPACITY_BANDS = f"""
WITH {VIEWS}
SELECT hostid, itemid, clock, tipo, valor,
       CASE WHEN tipo = 'disco' AND valor < 70 THEN 'OK'
            WHEN tipo = 'disco' AND valor <= 85 THEN 'Limpeza em breve'
            WHEN tipo = 'disco' OR {_FREE_PERCENT} < 30 THEN 'Crítico'
            WHEN {_FREE_PERCENT} <= 50 THEN 'Aceitável' ELSE 'Saudável' END AS faixa
FROM metric WHERE tipo <> 'cpu' AND units = '%'
"""

CAPACITY_ALERTS = f"""
WITH {VIEWS}
SELECT itemid, clock, host, item_name, tipo, valor FROM metric
WHERE units = '%' AND (tipo = 'memoria' AND {_FREE_PERCENT} < 30 OR tipo = 'disco' AND valor > 85)
"""

CPU_BREACH_RUNS = f"""
WITH {VIEWS}
SELECT hostid, itemid, min(clock) AS start_clock, max(clock) AS end_clock, count(*) AS amostras
FROM (
    SELECT *, count(*) FILTER (valor <= 80) OVER (PARTITION BY itemid ORDER BY clock) AS run
    FROM metric WHERE tipo = 'cpu' AND units = '%'
)
WHERE valor > 80 GROUP BY hostid, itemid, run HAVING max(clock) - min(clock) > 600
"""

GROUP_HEALTH = f"""
WITH {VIEWS},
recent AS (
    SELECT *, avg(valor) OVER (PARTITION BY hostid, tipo) > {MEAN_THRESHOLD} AS in_alert
    FROM metric WHERE units = '%' AND clock > {NOW} - 86400
)
SELECT groupid, tipo, count(DISTINCT hostid) AS hosts, count(*) AS samples,
       avg(valor) AS mean_value, max(valor) AS max_value,
       count(DISTINCT hostid) FILTER (in_alert) AS hosts_in_alert
FROM recent JOIN group_edge USING (hostid) GROUP BY groupid, tipo
"""

BUSIEST_HOSTS_PER_TAG = f"""
WITH {VIEWS},
level AS (
    SELECT hostid, {round_half_up_sql("avg(valor)")} AS cpu_media FROM metric
    WHERE tipo = 'cpu' AND units = '%' AND clock > {NOW} - 86400 GROUP BY hostid
)
SELECT chave, valor, (row_number() OVER ranking)::INT AS place, hostid, cpu_media
FROM tag_edge JOIN level USING (hostid)
WINDOW ranking AS (PARTITION BY chave, valor ORDER BY cpu_media DESC, hostid)
QUALIFY place <= 3
"""

SILENT_ITEMS = f"""
WITH {VIEWS}, heard AS (SELECT itemid, max(clock) AS last_clock FROM reading GROUP BY itemid)
SELECT itemid, hostid, host, i.name AS item_name, last_clock, {NOW} - last_clock AS silent_seconds
FROM enabled_item i JOIN monitored h USING (hostid) LEFT JOIN heard USING (itemid)
WHERE h.status = 0 AND value_type IN (0, 3) AND (last_clock IS NULL OR last_clock <= {NOW} - 86400)
"""

APPROX_FLOODING_ITEMS = f"""
WITH {VIEWS}
SELECT *, (sum(item_rows) OVER (PARTITION BY day))::BIGINT AS day_rows
FROM (SELECT {UTC_DAY} AS day, itemid, count(*) AS item_rows FROM raw_history GROUP BY ALL)
QUALIFY 100 * item_rows >= day_rows
"""
