"""DuckDB SQL for the expected results of ``reports``."""

from fleetlens.plans.shared_sql import (
    MEAN_THRESHOLD,
    NOW,
    VIEWS,
    round_half_up_sql,
    utc_timestamp_sql,
)

_MEAN = round_half_up_sql("avg(valor)")
_LEAST = round_half_up_sql("min(valor)")
_GREATEST = round_half_up_sql("max(valor)")
_DEVIATION = round_half_up_sql("coalesce(stddev_samp(valor), 0)")
_ENDPOINTS = """
first(valor ORDER BY clock, itemid) AS primeira, last(valor ORDER BY clock, itemid) AS ultima
"""

FLEET_HEALTH = f"""
WITH {VIEWS}
SELECT host, tipo, {_MEAN} AS media, {_LEAST} AS minimo, {_GREATEST} AS maximo,
       count(*) AS num_amostras, if(avg(valor) > {MEAN_THRESHOLD}, '🔴 ALERTA', '✅ OK') AS status
FROM metric WHERE clock > {NOW} - 86400 GROUP BY host, tipo
"""

CPU_BY_HOST = f"""
WITH {VIEWS}
SELECT host, {_MEAN} AS cpu_media_percent, {_LEAST} AS cpu_minima, {_GREATEST} AS cpu_maxima,
       {_DEVIATION} AS desvio_padrao, count(*) AS amostras
FROM metric WHERE tipo = 'cpu' AND clock > {NOW} - 86400 GROUP BY host
"""

CPU_PEAKS = f"""
WITH {VIEWS}
SELECT host, {utc_timestamp_sql("clock")} AS horario, valor AS cpu_percent, item_name AS metrica, itemid
FROM metric WHERE tipo = 'cpu' AND valor > 80 ORDER BY clock DESC, itemid LIMIT 30
"""

DISK_USAGE = f"""
WITH {VIEWS}
SELECT host, item_name AS particao, {_MEAN} AS uso_medio_percent, {_GREATEST} AS uso_maximo_percent,
       CASE WHEN max(valor) > 85 THEN '🔴 CRÍTICO' WHEN max(valor) > 70 THEN '⚠️ ALERTA'
            ELSE '✅ OK' END AS status
FROM metric WHERE tipo = 'disco' AND clock > {NOW} - 86400 GROUP BY host, item_name
"""

CPU_TREND = f"""
WITH {VIEWS}
SELECT hostid, host, {round_half_up_sql("primeira")} AS cpu_inicial, {round_half_up_sql("ultima")} AS cpu_final,
       {round_half_up_sql("ultima - primeira")} AS diferenca,
       CASE WHEN ultima > primeira THEN '📈 CRESCENTE' WHEN ultima < primeira THEN '📉 DECRESCENTE'
            ELSE '➡️ ESTÁVEL' END AS tendencia
FROM (
    SELECT hostid, host, {_ENDPOINTS}
    FROM metric WHERE tipo = 'cpu' AND clock > {NOW} - 21600 GROUP BY hostid, host
)
"""

HOST_COMPARISON = f"""
WITH {VIEWS}
SELECT host, coalesce(max(level) FILTER (tipo = 'cpu'), 0) AS cpu_media,
       coalesce(max(level) FILTER (tipo = 'memoria'), 0) AS mem_media,
       coalesce(max(level) FILTER (tipo = 'disco'), 0) AS disco_media
FROM (
    SELECT host, tipo, {round_half_up_sql("sum(valor) / count(DISTINCT clock)")} AS level
    FROM metric WHERE clock > {NOW} - 86400 GROUP BY host, tipo
)
GROUP BY host
"""

CPU_TIMELINE = f"""
WITH {VIEWS}
SELECT host, itemid, {utc_timestamp_sql("clock")} AS horario, valor AS cpu_percent, item_name AS metrica
FROM metric WHERE tipo = 'cpu' AND clock > {NOW} - 43200
QUALIFY row_number() OVER (PARTITION BY host ORDER BY clock, itemid) <= 720
"""

SUSTAINED_CPU = f"""
WITH {VIEWS}
SELECT host, {_MEAN} AS cpu_media_percent, '🔴 ALERTA: CPU ALTA SUSTENTADA!' AS alerta,
       count(*) AS minutos_com_cpu_alta
FROM metric WHERE tipo = 'cpu' AND clock > {NOW} - 3600
GROUP BY host HAVING count(*) > 30 AND avg(valor) > 70
"""

EXECUTIVE_SUMMARY = f"""
WITH {VIEWS}
SELECT count(DISTINCT hostid) FILTER (clock > {NOW} - 86400) AS total_hosts_monitorados,
       count(*) FILTER (clock > {NOW} - 86400) AS total_metricas_24h,
       count(*) FILTER (tipo = 'cpu' AND valor > 80) AS picos_cpu_acima_80,
       count(DISTINCT hostid) FILTER (tipo = 'disco' AND valor > 85) AS hosts_com_disco_critico,
       '2026-03-08T20:00:00' AS timestamp
FROM metric
"""

CPU_LOAD_DISTRIBUTION = f"""
WITH {VIEWS}
SELECT host,
       CASE WHEN valor > 80 THEN 'CRÍTICO' WHEN valor > 60 THEN 'ALTO' WHEN valor > 40 THEN 'MÉDIO'
            WHEN valor > 20 THEN 'BAIXO' ELSE 'OCIOSO' END AS categoria,
       count(*) AS quantidade
FROM metric WHERE tipo = 'cpu' AND clock > {NOW} - 86400 GROUP BY ALL
"""

HOST_CPU_SUMMARY = f"""
WITH {VIEWS}
SELECT host, avg(valor) AS cpu_media, min(valor) AS cpu_minima, max(valor) AS cpu_maxima,
       count(*) AS num_amostras
FROM metric WHERE tipo = 'cpu' GROUP BY host
"""

CPU_VARIABILITY = f"""
WITH {VIEWS}
SELECT host, avg(valor) AS media, {_DEVIATION} AS desvio_padrao
FROM metric WHERE tipo = 'cpu' AND clock > {NOW} - 86400 GROUP BY host
"""

MEMORY_BY_ITEM = f"""
WITH {VIEWS}
SELECT host, item_name, count(*) AS num_amostras, avg(valor) AS media_valor
FROM metric WHERE tipo = 'memoria' GROUP BY host, item_name
"""

CPU_LAST_HOUR = f"""
WITH {VIEWS}
SELECT host, itemid, {utc_timestamp_sql("clock")} AS timestamp, valor
FROM metric WHERE tipo = 'cpu' AND clock > {NOW} - 3600
QUALIFY row_number() OVER (PARTITION BY host ORDER BY clock DESC, itemid) <= 60
"""

HOST_DAILY_HEALTH = f"""
SELECT tipo, media, minimo, maximo, status FROM ({FLEET_HEALTH}) WHERE host = 'core-hub-01'
"""

CPU_GROWTH_ALERT = f"""
WITH {VIEWS}
SELECT *, '⚠️ CPU em crescimento exponencial! De '
          || primeira::VARCHAR::DECIMAL(38, 2) || '% para '
          || ultima::VARCHAR::DECIMAL(38, 2) || '%' AS alerta
FROM (
    SELECT host, {_ENDPOINTS}
    FROM metric WHERE tipo = 'cpu' AND clock > {NOW} - 14400 GROUP BY host
)
WHERE ultima > 1.5 * primeira
"""

METRIC_STORE_STATS = f"""
WITH {VIEWS}
SELECT count(*) AS total, count(DISTINCT tipo) AS tipos, count(DISTINCT host) AS hosts FROM metric
"""

METRIC_PREVIEW = f"""
WITH {VIEWS}
SELECT host, tipo, valor, units, {utc_timestamp_sql("clock")} AS timestamp
FROM metric ORDER BY hostid, itemid, clock LIMIT 3
"""

DAILY_REPORT_RUN = f"""
SELECT 'fleet_health' AS report, count(*) AS row_count FROM ({FLEET_HEALTH})
UNION ALL SELECT 'cpu_by_host', count(*) FROM ({CPU_BY_HOST})
UNION ALL SELECT 'cpu_peaks', count(*) FROM ({CPU_PEAKS})
UNION ALL SELECT 'disk_usage', count(*) FROM ({DISK_USAGE})
UNION ALL SELECT 'cpu_trend', count(*) FROM ({CPU_TREND})
UNION ALL SELECT 'host_comparison', count(*) FROM ({HOST_COMPARISON})
UNION ALL SELECT 'cpu_timeline', count(*) FROM ({CPU_TIMELINE})
UNION ALL SELECT 'sustained_cpu', count(*) FROM ({SUSTAINED_CPU})
UNION ALL SELECT 'executive_summary', count(*) FROM ({EXECUTIVE_SUMMARY})
UNION ALL SELECT 'cpu_load_distribution', count(*) FROM ({CPU_LOAD_DISTRIBUTION})
"""
